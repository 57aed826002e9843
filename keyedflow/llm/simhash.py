"""Near-duplicate detection on 64-bit SimHash fingerprints by a binary trie self-join.

Two fingerprints link if they differ in few bits. The distinct fingerprints form
a binary trie, which is joined with itself: pairs of nodes go down together, add
up the bits in which their paths differ and stop once those exceed the budget.
The top of the trie is cut into node pairs that Spark deals to tasks.

One third of two linked fingerprints differs in at most a third of the bits, so
the trie is built three times, once from each third on, with a third of the budget
for the first 21 levels. With 4 bits that leaves one differing bit at the top, so a
fingerprint goes to few node pairs: three for each level above them, and three more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import map_rows, ship_library, stored
from keyedflow.llm.components import connected_components

_SEED = 42
_LEAF_PAIRS = 64  # node pairs with at most so many fingerprint pairs are compared outright
_AT_ONCE = 2_000_000
_THIRD = 21  # bits


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text's word shingles, case of A-Z ignored; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *ends[:n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts, stops, strict=True)], dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def _rotated(values: np.ndarray, bits: int) -> np.ndarray:
    """The values with their first ``bits`` moved to the end."""
    return values << np.uint64(bits % 64) | values >> np.uint64(-bits % 64)


def linked_pairs(left: np.ndarray, right: np.ndarray, depth: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs from two sorted arrays within ``max_bits``, in batches.

    Each array holds the fingerprints below one trie node at ``depth``. Of the
    first 21 bits at most a third of ``max_bits`` may differ.
    """
    if not len(left) or not len(right):
        return
    first = int(left[0] ^ right[0]) >> (64 - depth) if depth else 0
    nodes = np.array([[0], [len(left)], [0], [len(right)], [first.bit_count()]])
    for level in range(depth, 65):
        budget = max_bits // 3 if level <= _THIRD else max_bits
        nodes = nodes[:, nodes[4] <= budget]
        size = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
        leaf = size <= _LEAF_PAIRS if level < 64 else size >= 0
        yield from _compare(left, right, nodes[:, leaf], max_bits)
        nodes = nodes[:, ~leaf]
        if level == 64 or not nodes.shape[1]:
            return
        # In a node, values with a 0 at this level come before those with a 1.
        bit = np.uint64(63 - level)
        ones = [np.r_[0, np.cumsum(values >> bit & np.uint64(1), dtype=np.int64)] for values in (left, right)]
        a0, a1, b0, b1, distance = nodes
        a = a1 - (ones[0][a1] - ones[0][a0])
        b = b1 - (ones[1][b1] - ones[1][b0])
        nodes = np.concatenate([np.stack([a0, a, b0, b, distance]), np.stack([a, a1, b, b1, distance]),
                                np.stack([a0, a, b, b1, distance + 1]), np.stack([a, a1, b0, b, distance + 1])], axis=1)
        nodes = nodes[:, (nodes[0] < nodes[1]) & (nodes[2] < nodes[3])]


def _compare(left: np.ndarray, right: np.ndarray, nodes: np.ndarray, max_bits: int,
             ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs below the given node pairs, a bounded number of comparisons at a time."""
    # One row for each left position of a node pair, so that no single step grows with its square.
    counts = nodes[1] - nodes[0]
    row = np.repeat(np.arange(nodes.shape[1]), counts)
    i = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + nodes[0][row]
    width = (nodes[3] - nodes[2])[row]
    done = np.cumsum(width)
    at = 0
    while at < len(i):
        to = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + _AT_ONCE, "right")))
        w = width[at:to]
        x = np.repeat(i[at:to], w)
        y = np.arange(len(x)) - np.repeat(np.cumsum(w) - w, w) + np.repeat(nodes[2][row[at:to]], w)
        near = np.bitwise_count(left[x] ^ right[y]) <= max_bits
        yield x[near], y[near]
        at = to


def _join_roots(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Union of the linked positions: each position's root is the smallest it reaches."""
    while True:
        a, b = root[x], root[y]
        apart = a != b
        if not apart.any():
            return root
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up


def _prefix_bits(n: int) -> int:
    """Levels of the trie above the node pairs that tasks get: about 4,000 values below a node."""
    return min(20, max(0, (n // 4000).bit_length()))


def link_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges ``a``, ``b`` that connect all values of the long column ``fp`` within ``max_bits``.

    Each task returns a spanning forest of the links it finds, never all pairs.
    ``fp`` must be distinct.
    """
    depth, spread = _prefix_bits(prints.count()), max_bits // 3
    masks = np.array([sum(1 << b for b in bits) for k in range(min(spread, depth) + 1)
                      for bits in combinations(range(depth), k)], dtype=np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            step = max(1, _AT_ONCE // len(masks))
            for batch in (whole.slice(i, step) for i in range(0, whole.num_rows, step)):
                values = batch.column(0).to_numpy().view(np.uint64)
                for turn in range(3):
                    own = _rotated(values, turn * _THIRD)
                    node = (own >> np.uint64(64 - depth)).astype(np.int64) if depth else np.zeros(len(own), np.int64)
                    other = (node[:, None] ^ masks).ravel()
                    node = np.repeat(node, len(masks))
                    pair = np.minimum(node, other) << 22 | np.maximum(node, other) << 2 | turn
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(pair), pa.array(np.repeat(own, len(masks)).view(np.int64))], names=["pair", "fp"])

    def join(table: pa.Table) -> pa.Table:
        pair = table.column("pair")[0].as_py()
        values = np.unique(table.column("fp").to_numpy().view(np.uint64))
        node = (values >> np.uint64(64 - depth)).astype(np.int64) if depth else np.zeros(len(values), np.int64)
        low, high = pair >> 22, pair >> 2 & (1 << 20) - 1
        at = [np.searchsorted(node, [n, n + 1]) for n in (low, high)]
        (a0, a1), (b0, b1) = at
        root = np.arange(len(values))
        for x, y in linked_pairs(values[a0:a1], values[b0:b1], depth, max_bits):
            root = _join_roots(root, x + a0, y + b0)
        found = np.flatnonzero(root != np.arange(len(values)))
        values = _rotated(values, -(pair & 3) * _THIRD)
        return pa.table({"a": values[found].view(np.int64), "b": values[root[found]].view(np.int64)})

    ship_library(prints.sparkSession)
    return (map_rows(prints.select("fp"), deal, "pair long, fp long")
            .groupBy("pair").applyInArrow(join, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: the id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    differing bits reach. Texts without words, null ones too, have fingerprint
    zero and link like any other. Null ids are passed over in the minimum.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fp"])

    rows = stored(map_rows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                           hashed, f"id {kind}, fp long"), "fingerprints")
    prints = stored(rows.groupBy("fp").agg(F.min("id").alias("least")), "distinct_fingerprints")
    roots = connected_components(link_fingerprints(prints, max_bits)).withColumnRenamed("node", "fp")
    labelled = stored(prints.join(roots, "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("root")),
                      "labelled_fingerprints")
    smallest = stored(labelled.groupBy("root").agg(F.min("least").alias("component_id")), "components")
    components = stored(labelled.join(smallest, "root").select("fp", "component_id"), "fingerprint_components")
    return rows.join(components, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
