"""Source mixing, shard placement and the pipeline's stages."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyedflow.llm import mixing
from keyedflow.llm.mixing import CIRCLE, GOLDEN, mix_sources, slot_counts, target_sizes, word_count
from keyedflow.llm.sharding import lookup_table, place_on_shards


def test_targets_share_the_excess_by_weight():
    assert target_sizes([100, 10, 10], [1, 2, 3], 3).tolist() == [60.0, 30.0, 30.0]
    assert target_sizes([100, 100, 100], [1, 2, 3], 3).tolist() == [50.0, 100.0, 150.0]
    assert target_sizes([0, 0], [1, 2], 3).tolist() == [0.0, 0.0]


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "w " * (i % 90), "abc"[min(2, i % 5)]) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, word_count(F.col("text")), keep=["source"])
    first = sorted(map(tuple, got.collect()))
    assert first == sorted(map(tuple, got.collect())) and len(first) == 1500
    for name in "abc":
        own = [r for r in got.collect() if r["source"] == name]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in own)


def test_slot_counts_equal_a_plain_count():
    targets = [700.0, 0.0, 3.0, 296.5, 0.5]
    ends = np.cumsum(targets) / sum(targets)
    sources = [int(np.searchsorted(ends, i * GOLDEN % CIRCLE / CIRCLE, "right")) for i in range(1000)]
    assert slot_counts(targets) == np.bincount(sources, minlength=5).tolist()
    assert slot_counts([]) == [] and slot_counts([0.0, 0.0]) == [0, 0]


def test_small_sources_meet_their_targets_beside_a_huge_one(spark):
    rows = [(i, 48_000_000, "huge") for i in range(100)]
    rows += [(1000 + 10 * k + i, 200, f"small{k}") for k in range(20) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, words long, source string")
    got = mix_sources(docs, F.col("words"), keep=["source"], shuffle_by=()).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.min("taken").alias("least"), F.first("target").alias("target")).collect()
    assert len(got) == 21
    assert all(abs(r["taken"] - r["target"]) <= 10 and r["least"] > 0 for r in got)


def test_mix_equals_a_plain_schedule_however_the_input_is_split(spark, tmp_path):
    """Slot by slot, each source hands out the words of its shuffled documents."""
    rows = [(i, " ".join(["w"] * (i * 7 % 31)), "abc"[min(2, i % 5)]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = {r[0]: r[1] for r in docs.select("doc_id", F.xxhash64(F.lit(7), "doc_id", "text")).collect()}
    shuffled = {s: [i for i, text, own in sorted(rows, key=lambda r: order[r[0]]) if own == s for _ in text.split()]
                for s in "abc"}
    targets = target_sizes([len(shuffled[s]) for s in "abc"], [1, 2, 3], 3)
    taken = {r[0]: 0 for r in rows}
    for s, slots in zip("abc", slot_counts(targets), strict=True):
        for k in range(min(slots, 3 * len(shuffled[s]))):
            taken[shuffled[s][k % len(shuffled[s])]] += 1
    for parts in (1, 7):
        path = str(tmp_path / f"docs{parts}")
        docs.repartition(parts).write.parquet(path)
        got = mix_sources(spark.read.parquet(path), word_count(F.col("text"))).collect()
        assert {r["doc_id"]: r["taken"] for r in got} == taken


def test_documents_stand_in_the_schedule_where_their_source_has_its_slots(spark, monkeypatch):
    """Each source's slots, listed one by one, take the words of its shuffled documents in turn."""
    monkeypatch.setattr(mixing, "BLOCK", 1 << 9)
    rows = [(i, i * 7 % 31, "abc"[min(2, i % 5)]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, words long, source string")
    got = mix_sources(docs, F.col("words"), keep=["source"], shuffle_by=()).collect()
    order = {r[0]: r[1] for r in docs.select("doc_id", F.xxhash64(F.lit(7), "doc_id")).collect()}
    targets = [next(r["target"] for r in got if r["source"] == s) for s in "abc"]
    ends = np.cumsum(targets) / sum(targets)
    slots = np.array([np.searchsorted(ends, i * GOLDEN % CIRCLE / CIRCLE, "right") for i in range(round(sum(targets)))])
    for no, name in enumerate("abc"):
        own, begin = np.flatnonzero(slots == no), 0
        for r in sorted((r for r in got if r["source"] == name), key=lambda r: order[r["doc_id"]]):
            assert r["first_slot"] == (own[begin] if r["taken"] else None)
            begin += r["size"]


def test_mix_of_odd_rows(odd_docs, no_docs):
    got = mix_sources(odd_docs, word_count(F.col("text"))).collect()
    assert len(got) == odd_docs.count()
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    assert mix_sources(no_docs, word_count(F.col("text"))).collect() == []


def test_lookup_table_is_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    before, after = lookup_table(names, 10_007), lookup_table(names[:-1], 10_007)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    moved = (before != after) & (before != 9)
    assert moved.mean() < 0.1
    with pytest.raises(ValueError):
        lookup_table(names, 100)


def test_shards_equal_a_plain_lookup(spark):
    docs = spark.range(500).selectExpr("id AS doc_id", "'old' AS shard", "1 AS slot", "'t' AS text")
    hashes = [r[0] for r in docs.select(F.xxhash64("doc_id")).collect()]
    owners = lookup_table(["a", "b", "c"], 101)
    got = place_on_shards(docs, ["a", "b", "c"], slots=101)
    assert got.columns == ["doc_id", "text", "slot", "shard"]
    assert [(r["slot"], r["shard"]) for r in got.orderBy("doc_id").collect()] == [
        (h % 101, "abc"[owners[h % 101]]) for h in hashes]


def test_every_row_gets_a_shard(odd_docs, no_docs):
    got = place_on_shards(odd_docs, ["a", "b", "c"]).collect()
    assert len(got) == odd_docs.count() and {r["shard"] for r in got} <= {"a", "b", "c"}
    assert len({r["shard"] for r in got if r["doc_id"] == 7}) == 1
    assert place_on_shards(no_docs, ["a"]).collect() == []


def test_pipeline_stages_take_odd_rows(spark, odd_docs):
    from corpus_pipeline import STAGES

    clashing = ["n_words", "kept", "removed_lines", "shard", "size", "taken"]
    columns = ["doc_id", "text", "lang", "source", "n_chars", *clashing]
    story = " ".join(f"the word{i} of the day" for i in range(40))
    good = spark.createDataFrame([(100, story, "en", "a", 1), (101, story, None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    odd = odd_docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang"), "source",
                          F.lit(None).cast("long").alias("n_chars"))
    for docs in (odd, odd.unionByName(good), odd.limit(0)):
        docs = docs.select("*", *[F.lit(1).alias(c) for c in clashing])
        for _, stage in STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == columns
        packed = STAGES[-1][1](spark, docs, "")
        assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns)
        packed.count()


def test_pipeline_keeps_documents_without_an_id(spark):
    from corpus_pipeline import STAGES

    texts = [" ".join(f"the {name}{i} of the {name}{i * i}" for i in range(40)) for name in ("river", "stone", "cloud")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (2 ** 63 - 1, texts[2])]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, "")
    assert sorted((r["text"], r["doc_id"]) for r in docs.collect()) == sorted(
        [(texts[0], None), (texts[1], None), (texts[2], 2 ** 63 - 1)])
