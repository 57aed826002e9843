"""Odd rows that every operator must take."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None, str | None]]:
    """(id, text, source) with nulls, empty and long texts, ties and repeated rows."""
    story = "the cat sat on the mat and then it saw a small grey mouse under the old table "
    return [(1, None, "a"), (2, "", "a"), (3, " \t\n ", None), (4, story * 3, "b"), (5, story * 3, "b"),
            (6, story.replace(" ", "  \n") * 3, "a"), (7, "word", None), (7, "word", None), (None, "no id", "b"),
            (None, None, None), (8, "é世界 😀\x00 don't 's x " * 40, "a"), (9, "long text " * 30_000, "b")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd rows, with extra columns whose names operators could use inside."""
    rows = [(*r, i, "x") for i, r in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id int, size string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
