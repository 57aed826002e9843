"""Word counts: golden cases, laws, and DuckDB statements of the results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import word_count as wc
from keyedflow.plans.sql import load
from keyedflow.sources.tables import read_topic_table

from .helpers import  raw_topic

# (partition, offset, ts_ms, key, value); offset 3 arrives late, the record at
# offset 4 is a landing copy of offset 3, and offset 5 has a null value.
LINES = [
    (0, 0, 1000, "k", "Hello, hello world"),
    (0, 1, 1400, "k", "world!"),
    (0, 2, 3200, "k", " again"),
    (0, 3, 2900, "k", "hello"),
    (0, 3, 2900, "k", "hello"),
    (1, 0, 1500, "k", "hello"),
    (1, 1, -1, "k", "ignored because the producer sent -1"),
    (1, 2, 2100, "k", None),
]


@pytest.fixture()
def records(spark):
    return wc.text_records(raw_topic(spark, LINES))


def ms(v):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)


def test_global_counts(records):
    got = {r["word"]: r["count"] for r in wc.word_count(records).collect()}
    assert got == {"hello": 4, "world": 2, "again": 1, "": 1}


def test_counts_per_partition(records):
    got = {(r["partition"], r["word"]): r["count"]
           for r in wc.word_count_by_partition(records).collect()}
    assert got == {(0, "hello"): 3, (0, "world"): 2, (0, "again"): 1, (0, ""): 1,
                   (1, "hello"): 1}


def test_changelog_for_hello(records):
    log = wc.word_count_changelog(records).where("word = 'hello'").orderBy("count").collect()
    assert [(r["count"], r["ts"]) for r in log] == [
        (1, ms(1000)), (2, ms(1000)), (3, ms(1500)), (4, ms(2900))]


def test_changelog_spread_over_small_chunks_matches(records):
    wide = wc.word_count_changelog(records, chunk_ms=1_000_000)
    narrow = wc.word_count_changelog(records, chunk_ms=100)
    assert sorted(map(tuple, wide.collect())) == sorted(map(tuple, narrow.collect()))


def test_snapshots_golden(spark):
    recs = wc.text_records(raw_topic(spark, LINES), keep_null_values=True)
    got = {}
    for r in wc.word_count_snapshots(recs).collect():
        got.setdefault((r["partition"], r["tick_ts"]), {})[r["word"]] = r["count"]
    assert got == {
        (0, ms(1000)): {"hello": 2, "world": 1},
        (0, ms(3200)): {"hello": 2, "world": 2, "again": 1, "": 1},
        (1, ms(1500)): {"hello": 1},
        (1, ms(2100)): {"hello": 1},
    }


def test_top_words_rank_and_ties(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1)], "word string, count long")
    got = [tuple(r) for r in wc.top_words(counts, n=2).collect()]
    assert got == [(1, "a", 3), (2, "b", 3)]


def test_encoded_counts_round_trip(records):
    from keyedflow.functions.text import bytes_to_long
    enc = wc.encode_counts(wc.word_count(records))
    back = {bytes(r["key"]).decode(): r["n"]
            for r in enc.select("key", bytes_to_long("value").alias("n")).collect()}
    assert back == {"hello": 4, "world": 2, "again": 1, "": 1}


def test_approx_top_words_error_bound(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    recs = wc.text_records(read_topic_table(spark, tables, "word_topic"))
    exact = {r["word"]: r["count"] for r in wc.word_count(recs).collect()}
    n = sum(exact.values())
    est = {r["word"]: r["est_count"]
           for r in wc.approx_top_words(recs, n=100, capacity=200).collect()}
    bound = n / 201
    assert len(est) == min(100, len(exact))
    for word, e in est.items():
        assert exact[word] - bound <= e <= exact[word]
    # Words that lead the 101st by more than the error can't be missed.
    ranked = sorted(exact.values(), reverse=True)
    limit = ranked[100] + bound if len(ranked) > 100 else 0
    assert {w for w, c in exact.items() if c > limit} <= est.keys()


def test_by_partition_sums_to_global(spark, data_dir):
    recs = wc.text_records(read_topic_table(spark, str(data_dir / "odd"), "word_topic"))
    summed = (wc.word_count_by_partition(recs).groupBy("word")
              .agg(F.sum("count").alias("count")))
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, wc.word_count(recs).collect()))
