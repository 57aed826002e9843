"""Periodic runs of words: stretches that repeat one phrase over and over.

The distinct phrases of a text form the suffix-link tree of its suffix
automaton. Words are appended in turn. Each one visits the path from its prefix
to the root, as a link-cut tree does, and recolours it with its own position.
The path then falls into segments, each with the position where its phrases
last ended. Where that lies closer than the segment's longest phrase is long,
the phrase and its last occurrence overlap or touch: a square, whose period is
the distance. Squares that the next word doesn't continue are extended to runs.

Only stretches where word triples recur close by can hold a run, so the
automaton is built for those.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import map_rows

MIN_WORDS = 6
MIN_REPEATS = 4  # a shortest run is this many periods long


def _suffix_tree(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest phrase of each automaton state, and the state of each prefix.

    State 1 is the root and has link 0.
    """
    link, length, follow = [0, 0], [0, 0], [{}, {}]
    prefixes, last = [], 1
    for n, word in enumerate(words, 1):
        state = len(link)
        link.append(1)
        length.append(n)
        follow.append({})
        at = last
        while at and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at:
            found = follow[at][word]
            if length[found] == length[at] + 1:
                link[state] = found
            else:
                # Only the shorter phrases of the found state also end here: they get their own.
                split = len(link)
                link.append(link[found])
                length.append(length[at] + 1)
                follow.append(follow[found].copy())
                while at and follow[at].get(word) == found:
                    follow[at][word] = split
                    at = link[at]
                link[found] = link[state] = split
        prefixes.append(state)
        last = state
    return link, length, prefixes


class _LastEnds:
    """The suffix-link tree with the position where each state's phrases last ended.

    Each visit leaves one path with one position. Paths are splay trees ordered
    by depth; ``up`` leads to the parent in the splay tree or, from its top, to
    the tree node that the path hangs on. The position is kept at the top.
    """

    def __init__(self, link: list[int]):
        self.up = link[:]
        self.above = [0] * len(link)
        self.below = [0] * len(link)
        self.end = [-1] * len(link)

    def _to_top(self, node: int) -> None:
        up, above, below = self.up, self.above, self.below
        old_top = node
        while True:
            parent = up[node]
            if not parent or above[parent] != node and below[parent] != node:
                break
            grand = up[parent]
            if not grand or above[grand] != parent and below[grand] != parent:
                old_top = parent
                self._rotate(node)
                break
            old_top = grand
            self._rotate(parent if (above[grand] == parent) == (above[parent] == node) else node)
            self._rotate(node)
        self.end[node] = self.end[old_top]

    def _rotate(self, node: int) -> None:
        up, above, below = self.up, self.above, self.below
        parent = up[node]
        grand = up[parent]
        if above[parent] == node:
            moved = above[parent] = below[node]
            below[node] = parent
        else:
            moved = below[parent] = above[node]
            above[node] = parent
        if moved:
            up[moved] = parent
        up[parent] = node
        up[node] = grand
        if above[grand] == parent:
            above[grand] = node
        elif below[grand] == parent:
            below[grand] = node

    def visit(self, node: int, position: int) -> Iterator[tuple[int, int]]:
        """Recolour the path from ``node`` to the root; yields each segment's deepest state and last end."""
        deeper = 0
        while node:
            self._to_top(node)
            end = self.end[node]
            if end >= 0:
                yield node, end
            rest = self.below[node]
            if rest:
                self.end[rest] = end
            self.below[node] = deeper
            deeper = node
            node = self.up[node]
        self.end[deeper] = position


def runs_in(words: Sequence[int]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run in ``words``, by where it ends."""
    link, length, prefixes = _suffix_tree(words)
    ends, found, n = _LastEnds(link), [], len(words)
    for i, state in enumerate(prefixes):
        for deepest, last in ends.visit(state, i):
            period = i - last
            size = length[deepest] + period
            if (size >= MIN_REPEATS * period and size >= MIN_WORDS
                    and (i + 1 == n or words[i + 1] != words[i + 1 - period])):
                found.append((i + 1 - size, size, period))
    return found


def _stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Parts of the text outside which no run can lie.

    In a run of period p and length n, each of the n - p - 2 word triples after
    the first period occurred at most p words before, and n - p >= 3p.
    """
    if len(words) < MIN_WORDS:
        return []
    mixed = words.astype(np.uint64) + np.uint64(1)
    # Equal hashes of unequal triples only add stretches to search.
    triple = (mixed[:-2] * np.uint64(0x9E3779B97F4A7C15) + mixed[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + mixed[2:]
    order = np.argsort(triple, kind="stable")
    again = np.flatnonzero(triple[order[1:]] == triple[order[:-1]])
    at, distance = order[again + 1], order[again + 1] - order[again]
    order = np.argsort(at)
    at, distance = at[order], distance[order]
    while len(at):
        begins = np.diff(at, prepend=-2) != 1
        sizes = np.diff(np.flatnonzero(begins), append=len(at))
        stays = np.repeat(np.where(sizes >= MIN_REPEATS - 1, (sizes + 2) // (MIN_REPEATS - 1), 0), sizes) >= distance
        if stays.all():
            break
        at, distance = at[stays], distance[stays]
    if not len(at):
        return []
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    sizes = np.diff(first, append=len(at))
    begin = np.maximum(0, at[first] - (sizes + 2) // (MIN_REPEATS - 1))
    parts: list[tuple[int, int]] = []
    for a, b in zip(begin.tolist(), (at[first] + sizes + 2).tolist(), strict=True):
        if parts and a <= parts[-1][1]:
            a, b = min(a, parts[-1][0]), max(b, parts.pop()[1])
        parts.append((a, b))
    return parts


def find_runs(words: Sequence[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of the text, by start, then period."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    return sorted((a + start, length, period) for a, b in _stretches(ids)
                  for start, length, period in runs_in(ids[a:b].tolist()))


def collapse(words: Sequence[bytes], runs: Sequence[tuple[int, int, int]]) -> list[bytes]:
    """The words without all repeats in runs: each run keeps its first period, unless another run drops it."""
    if not runs:
        return list(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def _digest(parts: Sequence[bytes], between: bytes = b"") -> str:
    return hashlib.sha256(between.join(parts)).hexdigest()


def detect_runs(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                with_text: bool = False) -> DataFrame:
    """One row per document: ``keep`` and what its periodic runs are.

    Words lie between ASCII white space. A run is a stretch of at least six words
    and four periods that no neighbour continues. ``n_runs`` counts them;
    ``start``, ``length``, ``period`` and ``exponent_milli`` describe the one with
    the most repeats, null without one; ``runs_sha256`` digests the whole list
    and ``collapsed_sha256`` the text without the repeats, which ``with_text``
    adds as ``collapsed``.

    Null, empty and blank texts have no runs. Texts of any length are searched
    whole; the automaton takes about half a kilobyte for each word of a periodic
    stretch. Equal rows give equal rows, and an empty table an empty one.
    """
    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(len(keep)):
                # Splitting bytes cuts at ASCII white space alone.
                words = (text.as_py() or "").encode().split()
                runs = find_runs(words)
                top = None
                for run in runs:
                    if top is None or run[1] * top[2] > top[1] * run[2]:
                        top = run
                kept = collapse(words, runs)
                rows.append((len(runs), *(top or (None,) * 3), top and 1000 * top[1] // top[2],
                             _digest([b"%d,%d,%d\n" % r for r in runs]), _digest(kept, b" "),
                             *([b" ".join(kept).decode()] if with_text else [])))
            types = [pa.int64()] * 5 + [pa.string()] * (2 + with_text)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [
                pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=names)

    new = ["n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256",
           *(["collapsed"] if with_text else [])]
    names = [*keep, *new]
    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    fields += [f"{c} {'long' if i < 5 else 'string'}" for i, c in enumerate(new)]
    return map_rows(docs.select(*keep, F.col(text_col).alias("_text")), detect, ", ".join(fields))
