"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from keyedflow.llm import simhash
from keyedflow.llm.components import connected_components
from keyedflow.llm.exact_dedup import find_exact_copies
from keyedflow.llm.line_dedup import line_chunks, remove_repeated_chunks
from keyedflow.llm.simhash import fingerprint, link_fingerprints, near_duplicates


def test_exact_copies_of_odd_rows(odd_docs, odd_texts):
    # Blocks of five characters give the long text 17 levels of names.
    got = find_exact_copies(odd_docs, block_chars=5).collect()
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t, _ in odd_texts]
    assert len(got) == len(odd_texts)
    expected = []
    for (i, _, _), text in zip(odd_texts, norm, strict=True):
        ids = [j for (j, _, _), other in zip(odd_texts, norm, strict=True) if other == text]
        known = [j for j in ids if j is not None]
        expected.append((i, min(known, default=None), len(ids), hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(repr, expected)) == sorted(repr((r[0], r[1], r[2], r[4])) for r in got)
    assert sum(r["kept"] for r in got) == len(set(norm))


def test_exact_copies_of_nothing(no_docs):
    assert find_exact_copies(no_docs).collect() == []


def test_fingerprint_matches_its_definition():
    text = "One two  three\nfour FIVE six é"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("A b") == xxhash.xxh64_intdigest(b"a b", 42)


def _groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("dealt_levels", [0, 9])
def test_trie_join_links_what_brute_force_links(spark, monkeypatch, dealt_levels):
    monkeypatch.setattr(simhash, "_prefix_bits", lambda n: dealt_levels)
    random.seed(3)
    prints = {random.getrandbits(64) for _ in range(3000)}
    for base in list(prints)[:300]:  # neighbours at 1 to 6 bits, in chains
        for _ in range(4):
            for bit in random.sample(range(64), random.randint(1, 6)):
                base ^= 1 << bit
            prints.add(base)
    values = np.array(sorted(prints), dtype=np.uint64).view(np.int64)
    edges = link_fingerprints(spark.createDataFrame([(int(v),) for v in values], "fp long"))
    pairs = [(int(a), int(b)) for i, a in enumerate(values)
             for b in values[i + 1:][np.bitwise_count((values[i + 1:] ^ a).view(np.uint64)) <= 4]]
    expected = _groups(pairs, values.tolist())
    got = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert {v for v, r in expected.items() if r != v} <= set(got)
    together = {}
    for node, root in got.items():
        together.setdefault(root, set()).add(expected[node])
    assert all(len(v) == 1 for v in together.values())
    assert len(together) == len({expected[n] for n in got})


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    got = near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    group = {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None}
    assert group[1] == group[2] == group[3] == 1 and group[4] == group[5] == group[6] == 4 and group[7] == 7
    assert near_duplicates(no_docs).collect() == []


def test_repeated_passages_go_but_their_first_copy_stays(spark):
    passage = "\n".join(f"shared line {i} " + "with some words " * 4 for i in range(12))
    long_line = " ".join(f"w{i}" for i in range(60))
    own = [f"{n} own start\n{n} own second line" for n in range(4)]
    texts = [(n, f"{own[n]}\n{passage}\n{long_line}\n{n} own end") for n in range(3)]
    texts += [(3, f"{own[3]}\nshort\nshort"), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "k") for i, t in texts], "doc_id long, text string, hash string")
    got = {r["doc_id"]: r for r in remove_repeated_chunks(docs).collect()}
    for i in (0, 3, 4, 5):
        assert got[i]["text"] == dict(texts)[i] and got[i]["removed_lines"] == 0 and got[i]["hash"] == "k"
    for i in (1, 2):
        assert got[i]["text"] == f"{own[i]}\n{i} own end" and got[i]["removed_lines"] == 13


def test_chunks_are_the_fewest_lines_with_enough_words():
    rng = random.Random(3)
    for _ in range(200):
        counts = [rng.choice((0, 0, 1, 2, 5, 9)) for _ in range(rng.randrange(1, 12))]
        text = "\n".join(" ".join("w" * n) for n in counts)
        runs = [(a, b) for a in range(len(counts)) for b in range(a + 1, len(counts) + 1)
                if counts[a] and counts[b - 1] and sum(counts[a:b]) >= 6]
        expected = [(a, b) for a, b in runs if sum(counts[a:b - 1]) < 6 or sum(counts[a + 1:b]) < 6]
        assert [(a, b) for a, b, _ in line_chunks(text, 6)] == expected


def test_short_passages_are_found_wherever_they_begin(spark):
    passage = "\n".join(" ".join(f"p{i}w{j}" for j in range(18)) for i in range(3))
    texts = [f"{'own words of ' * n}{n}\n" * n + passage + f"\nend {n}" for n in range(12)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in remove_repeated_chunks(rows).collect()}
    assert got[0] == texts[0]
    assert all("p0w0" not in got[n] and "p2w17" not in got[n] and f"end {n}" in got[n] for n in range(1, 12))


def test_repeated_passages_of_odd_rows(odd_docs, no_docs):
    assert remove_repeated_chunks(odd_docs).count() == odd_docs.count()
    assert remove_repeated_chunks(no_docs).collect() == []
