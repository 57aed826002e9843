"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from keyedflow.llm.lexical_search import rank_documents

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in _TERM.findall(text or "")]


def _plain_ranks(docs, queries, top=10):
    """Rows (query id, rank, document id, score) by the scoring formula, document by document."""
    found = [(i, _terms(text)) for i, text in docs]
    found = [(i, len(t), Counter(t)) for i, t in found if t]
    total = sum(n for _, n, _ in found)
    df = Counter(t for _, _, tf in found for t in tf)
    rows = []
    for query, text in queries:
        scored = []
        for i, n, tf in found:
            m = 10 + 90 * n * len(found) // total
            score = sum(math.floor(1000 * math.log((2 * len(found) + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in set(_terms(text)) if tf[t])
            if score > 0:
                scored.append((-score, i is None, i or 0))
        rows += [(query, rank, None if no_id else i, -score)
                 for rank, (score, no_id, i) in enumerate(sorted(scored)[:top], 1)]
    return rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("tree_docs", [40, 10_000])
def test_ranks_equal_plain_scoring(spark, tree_docs):
    pick = random.Random(3)
    words = [f"w{int(pick.paretovariate(0.6)) % 400}" for _ in range(20_000)]
    docs = [(i, " ".join(pick.choices(words, k=pick.choice([1, 5, 40, 90])))) for i in range(500)]
    docs += [(500 + i, docs[7][1]) for i in range(100)]  # many equal scores
    docs += [(600 + i, " ".join(f"w{k}" for k in range(i))) for i in range(250)]  # each goes on where the last ended
    queries = [(i, " ".join(pick.choices(words, k=12))) for i in range(30)]
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(2),
                         spark.createDataFrame(queries, "item_id int, text string"), block=20, tree_docs=tree_docs)
    assert _rows(got) == sorted(_plain_ranks(docs, queries), key=repr)


def test_odd_documents_and_queries(spark, odd_docs, odd_texts, no_docs):
    queries = [(1, "The CAT, the mouse!"), (1, "id don't É世界"), (None, "long"), (2, None), (3, "?! "), (4, "unseen")]
    asked = spark.createDataFrame(queries, "query int, text string")
    got = rank_documents(odd_docs, asked, query_id_col="query")
    assert got.columns == ["query", "rank", "doc_id", "score"]
    assert _rows(got) == sorted(_plain_ranks([r[:2] for r in odd_texts], queries), key=repr)
    assert rank_documents(no_docs, asked, query_id_col="query").collect() == []
    assert rank_documents(odd_docs, asked.limit(0), query_id_col="query").collect() == []
