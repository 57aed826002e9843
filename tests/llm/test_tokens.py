"""Token ids, token files and packed sequences: exact round trips."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyedflow.llm import rans
from keyedflow.llm.packing import Capacity, best_fit, pack_documents
from keyedflow.llm.token_files import read_token_files, write_token_files
from keyedflow.llm.tokens import encoder


def _ids(tokenizer, text):
    return [*Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids, 0]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(alphabet="ab' .,\n\t\r\x00\x01\x1c\x85\xa0　éж中1２²!$s<|endoftext|>", max_size=14), max_size=8))
def test_column_encoding_equals_the_tokenizer(tokenizer, texts):
    texts = [*texts, None, "a<|endoftext|>b"]
    plain = Tokenizer.from_file(tokenizer)
    with encoder(tokenizer) as own:
        ids, ends = own.encode_column(pa.array(texts, pa.string()))
    assert [p.tolist() for p in np.split(ids, ends[:-1])] == [
        plain.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("n", [0, 1, 65_536, 150_000])
def test_range_coder_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50_257).astype("<u4")
    data = rans.encode(ids)
    assert np.array_equal(rans.decode(data), ids)
    if n > 2 * 65_536:
        assert np.array_equal(rans.decode(data, 1, 2), ids[65_536:2 * 65_536])
        broken = bytearray(data)
        broken[-200_000] ^= 1
        with pytest.raises(rans.DamagedSegment):
            rans.decode(bytes(broken))


def test_range_coder_takes_any_ids():
    for ids in (np.full(70_000, 2 ** 32 - 1, "<u4"), np.arange(70_000, dtype="<u4") * 60_000):
        assert np.array_equal(rans.decode(rans.encode(ids)), ids)


def test_token_files_of_odd_rows(spark, odd_docs, odd_texts, no_docs, tokenizer, tmp_path):
    write_token_files(odd_docs, str(tmp_path / "t"), tokenizer)
    got = sorted(read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in odd_texts), key=lambda i: -1 if i is None else i)
    start, known = 0, {i: t for i, t, _ in odd_texts if i is not None}
    for r in got:
        assert r["start"] == start
        start += r["n_tokens"]
        if r["doc_id"] is not None:
            ids = np.array(_ids(tokenizer, known[r["doc_id"]]), "<u4")
            assert (r["n_tokens"], r["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes()))
    write_token_files(no_docs, str(tmp_path / "none"), tokenizer)
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_packed_pieces_fill_sequences_without_gaps(odd_docs, odd_texts, no_docs, tokenizer):
    got = pack_documents(odd_docs, tokenizer).collect()
    total = sum(len(_ids(tokenizer, t)) for _, t, _ in odd_texts)
    assert sum(r["length"] for r in got) == total
    sequences = {}
    for r in got:
        assert r["piece"] == 0 or r["length"] == 2048
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) == -(-total // 2048)
    assert pack_documents(no_docs, tokenizer).collect() == []


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 300, 3000)
    limit = Capacity(tokens=1000, documents=5, cost=300_000, weights=(1, 1, 1))
    sequence, _ = best_fit(lengths, limit)
    for weight, most in ((lengths, 1000), (np.ones(3000), 5), (lengths.astype(float) ** 2, 300_000)):
        assert np.bincount(sequence, weight).max() <= most
