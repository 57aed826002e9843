"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from keyedflow.llm.piece_counts import TokenCounter, count_tokens, vocabulary


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@settings(max_examples=1500, deadline=None)
@given(text=st.one_of(st.text(alphabet="abehint rs  ▁\n", max_size=60),
                      st.text(alphabet="ahno ", max_size=200), st.text(max_size=30)),
       stretch=st.integers(1, 40))
def test_counts_equal_the_library(model_file, library, text, stretch):
    assert TokenCounter(vocabulary(model_file)).count([text, None, text + "b"], stretch).tolist() == [
        len(library.encode(t)) for t in (text, "", text + "b")]


@pytest.mark.parametrize("text", ["a" * 5001, "ha" * 3000, "hahat" * 2000, " " * 5000, "=-" * 3000, "<s></s><unk><0x0A>",
                                  "\x00a\x00", "banana" * 500, "世界" * 3000])
def test_long_runs_without_spaces(model_file, library, text):
    assert TokenCounter(vocabulary(model_file), max_bytes=0).count([text]).tolist() == [len(library.encode(text))]


def test_odd_documents(odd_docs, odd_texts, no_docs, model_file, library):
    got = count_tokens(odd_docs, model_file, limit=100, keep=("id", "doc_id")).collect()
    assert len(got) == len(odd_texts)
    for r in got:
        doc_id, text, _ = odd_texts[r["id"]]
        n = len(library.encode(text or ""))
        assert (r["doc_id"], r["n_bytes"], r["n_tokens"], r["over_limit"]) == (
            doc_id, len((text or "").encode()), n, n > 100)
    assert count_tokens(no_docs, model_file).collect() == []
