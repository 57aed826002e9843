"""Periodic runs against a plain search over all starts and periods."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from keyedflow.llm.periodic_runs import collapse, detect_runs, find_runs


def _plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    # The smallest period of a stretch comes first; its multiples are no runs of their own.
    return sorted((start, length, period) for (start, length), period in found.items())


_phrases = st.lists(st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=5),
                              st.integers(1, 7)), max_size=6)


@settings(max_examples=1500, deadline=None)
@given(_phrases)
def test_runs_equal_a_plain_search(phrases):
    words = [w for phrase, times in phrases for w in phrase * times]
    runs = _plain_runs(words)
    assert find_runs(words) == runs
    kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
    assert collapse(words, runs) == kept


def test_a_long_periodic_text():
    phrase = [b"%d" % i for i in range(5000)]
    assert find_runs([b"x", *phrase * 8, *phrase[:3]]) == [(1, 40_003, 5000)]


def test_odd_documents(odd_docs, odd_texts, no_docs):
    got = detect_runs(odd_docs, keep=("id", "doc_id"), with_text=True).collect()
    assert len(got) == len(odd_texts)
    for r in got:
        words = (odd_texts[r["id"]][1] or "").encode().split()
        runs = _plain_runs(words) if len(words) < 5000 else [(0, 60_000, 2)]
        assert r["doc_id"] == odd_texts[r["id"]][0] and r["n_runs"] == len(runs)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert r["runs_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert r["collapsed"] == b" ".join(collapse(words, runs)).decode()
        assert r["collapsed_sha256"] == hashlib.sha256(r["collapsed"].encode()).hexdigest()
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None,) * 3)
        assert (r["start"], r["length"], r["period"]) == best
        assert r["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
    assert detect_runs(no_docs).collect() == []
