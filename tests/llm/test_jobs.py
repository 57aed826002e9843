"""Each corpus job over whole small tables, against plain versions of what it promises."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyedflow.llm import jobs
from tests.llm.test_lexical_search import _plain_ranks, _rows

_SPACE = re.compile(r"[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def texts(spark, tables) -> list[tuple[int | None, str]]:
    return [(r[0], r[1] or "") for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]


@pytest.fixture(scope="module")
def token_ids(texts, tokenizer) -> dict[int, np.ndarray]:
    found = Tokenizer.from_file(tokenizer).encode_batch_fast([t for _, t in texts], add_special_tokens=False)
    return {i: np.array([*e.ids, 0], "<u4") for (i, _), e in zip(texts, found, strict=True)}


def test_token_files_hold_every_document(spark, tables, token_ids):
    start = 0
    rows = jobs.document_token_files(spark, tables).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == sorted(token_ids)
    for r in rows:
        ids = token_ids[r["doc_id"]]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packed_pieces_are_whole_documents(spark, tables, token_ids):
    rows = jobs.packed_documents(spark, tables).orderBy("doc_id", "piece").collect()
    ends = dict.fromkeys(token_ids, 0)
    for r in rows:
        ids = token_ids[r["doc_id"]]
        assert r["start"] == ends[r["doc_id"]]
        ends[r["doc_id"]] += r["length"]
        assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
    assert ends == {i: len(ids) for i, ids in token_ids.items()}


def test_exact_copies(spark, tables, texts):
    groups = {}
    for i, text in sorted(texts):
        groups.setdefault(_SPACE.sub(" ", text), []).append(i)
    want = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    got = jobs.document_copies(spark, tables).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert set(map(tuple, got.collect())) == want


def test_scores_never_see_held_out_labels(spark, data_dir, tmp_path):
    source = data_dir / "sf0.01"
    os.symlink(source / "documents.parquet", tmp_path / "documents.parquet")
    labels = spark.read.parquet(str(source / "labels.parquet"))
    held_out = "crc32(cast(doc_id AS string)) % 3 = 1"
    labels.selectExpr("doc_id", f"IF({held_out}, 1 - toxic, toxic) AS toxic").write.parquet(str(tmp_path / "labels.parquet"))
    got = {r["doc_id"]: r for r in jobs.document_toxicity(spark, str(source)).collect()}
    other = {r["doc_id"]: r for r in jobs.document_toxicity(spark, str(tmp_path)).collect()}
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in got.items())
    assert all(abs(r["score"] - other[i]["score"]) < 1e-6 for i, r in got.items())
    judged = [(r["toxic"], got[r["doc_id"]]["predicted"]) for r in labels.where(held_out).where("toxic >= 0").collect()]
    assert sum(a == b for a, b in judged) >= 0.95 * len(judged)


def test_benchmark_matches(spark, tables, texts):
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()]
    assert _rows(jobs.benchmark_matches(spark, tables)) == sorted(_plain_ranks(texts, items), key=repr)


@pytest.mark.parametrize(("job", "table", "columns"), [
    (jobs.page_texts, "pages", {"page_id", "url", "text", "n_chars"}),
    (jobs.document_quality, "documents", {"doc_id", "n_words", "base_failed", "kept"}),
    (jobs.documents_without_repeats, "documents", {"doc_id", "text", "removed_lines"}),
    (jobs.document_mix, "documents", {"doc_id", "size", "source_size", "target", "taken"}),
    (jobs.document_shards, "documents", {"doc_id", "text", "slot", "shard"}),
    (jobs.document_near_copies, "documents", {"doc_id", "fingerprint", "component_id"}),
    (jobs.document_token_counts, "documents", {"doc_id", "n_bytes", "n_tokens", "over_limit"}),
])
def test_one_row_for_every_row(spark, tables, job, table, columns):
    got = job(spark, tables)
    assert columns <= set(got.columns)
    assert got.count() == spark.read.parquet(f"{tables}/{table}.parquet").count()
