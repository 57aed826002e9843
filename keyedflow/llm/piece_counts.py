"""Token counts of texts by merging pre-tokens as numpy arrays, in step.

A byte-pair vocabulary merges the neighbours whose piece ranks lowest until no
pair is left. Here all new pre-tokens of a batch lie behind one another in one
ragged array. In each step every sequence merges its own lowest-ranked pair, all
sequences at once, and what survives is counted. Texts repeat their words, so
each distinct pre-token is merged once per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import map_rows, slices

_SPACE = "▁"  # stands for a space in pieces
_NONE = np.iinfo(np.int32).max


class PieceVocabulary:
    """The merges of a ``sentencepiece`` BPE model with byte fallback.

    Symbols are the pieces, and the characters that only occur inside pieces.
    Characters outside the vocabulary count as their UTF-8 bytes.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        if not any(map(model.is_byte, ids)) or any(map(model.is_unused, ids)):
            raise ValueError(f"{model_file} needs byte fallback and no unused pieces")
        self.normalize = model.normalize
        score = {model.id_to_piece(i): model.get_score(i) for i in ids
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        ranks = {s: rank for rank, s in enumerate(sorted(set(score.values()), reverse=True))}
        symbols = {p: i for i, p in enumerate([*score, *({c for p in score for c in p} - score.keys())], 1)}
        self._size = len(symbols) + 1
        self._rank = np.array([_NONE, *(ranks[s] for s in score.values()),
                               *[_NONE] * (len(symbols) - len(score))], dtype=np.int32)
        self._symbol_of = np.zeros(0x110000, dtype=np.int32)
        for c in symbols:
            if len(c) == 1:
                self._symbol_of[ord(c)] = symbols[c]
        pairs = sorted((symbols[p[:i]] * self._size + symbols[p[i:]], symbols[p]) for p in score
                       for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols)
        self._pairs, self._merged = (np.array(x, dtype=np.int64) for x in zip(*pairs, strict=True))
        # Characters that no piece holds side by side are never merged across.
        self._beside = np.unique([symbols[a] * self._size + symbols[b] for p in score for a, b in zip(p, p[1:])])
        # Where no piece goes on with a space after another character, spaces begin pre-tokens.
        spaced = any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in score)
        self.pre_token = re.compile(".+" if spaced else f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+", re.DOTALL)
        self.next_pre_token = re.compile(r"\Z" if spaced else f"(?<!{_SPACE}){_SPACE}|\\Z")

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair merges into and its rank, or 0 and no rank."""
        key = left.astype(np.int64) * self._size + right
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        merged = np.where(self._pairs[at] == key, self._merged[at], 0).astype(np.int32)
        return merged, self._rank[merged]

    def count(self, pre_tokens: Sequence[str]) -> np.ndarray:
        """How many tokens each pre-token gives; none may be empty."""
        points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), dtype="<u4")
        symbol = self._symbol_of[points]
        # A piece is one token, any other character one for each of its bytes.
        tokens = np.where(self._rank[symbol] != _NONE, 1,
                          1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)).astype(np.int32)
        ends = np.cumsum(np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens)))
        owner = np.repeat(np.arange(len(pre_tokens)), np.diff(ends, prepend=0))
        counts = np.zeros(len(pre_tokens), dtype=np.int64)

        begins = np.ones(len(symbol), dtype=bool)
        begins[1:] = (np.diff(owner) != 0) | ~np.isin(
            symbol[:-1].astype(np.int64) * self._size + symbol[1:], self._beside)
        # Position i holds the pair of symbols i and i + 1; the last of a sequence has none.
        merged, rank = np.zeros_like(symbol), np.full(len(symbol), _NONE, dtype=np.int32)
        inner = np.flatnonzero(~begins) - 1
        merged[inner], rank[inner] = self._ranked(symbol[inner], symbol[inner + 1])
        while len(symbol):
            starts = np.flatnonzero(begins)
            sizes = np.diff(starts, append=len(symbol))
            lowest = np.minimum.reduceat(rank, starts)
            if (lowest == _NONE).any():
                going = np.repeat(lowest != _NONE, sizes)
                counts += np.bincount(owner[~going], tokens[~going], len(counts)).astype(np.int64)
                symbol, tokens, owner, begins, merged, rank = (
                    a[going] for a in (symbol, tokens, owner, begins, merged, rank))
                sizes, lowest = sizes[lowest != _NONE], lowest[lowest != _NONE]
                if not len(symbol):
                    break
            sequence = np.repeat(np.arange(len(sizes)), sizes)
            chosen = self._in_order(np.flatnonzero(rank == lowest[sequence]), sequence, symbol, merged, rank, begins)
            symbol[chosen], tokens[chosen] = merged[chosen], 1
            stay = np.ones(len(symbol), dtype=bool)
            stay[chosen + 1] = False
            place = np.cumsum(stay) - 1
            symbol, tokens, owner, begins, merged, rank = (
                a[stay] for a in (symbol, tokens, owner, begins, merged, rank))
            touched = np.zeros(len(symbol), dtype=bool)
            touched[place[chosen]] = True
            touched[:-1] |= touched[1:]
            changed = np.flatnonzero(touched)
            last = np.append(begins[1:], True)[changed]
            rank[changed[last]], merged[changed[last]] = _NONE, 0
            changed = changed[~last]
            merged[changed], rank[changed] = self._ranked(symbol[changed], symbol[changed + 1])
        return counts

    def _in_order(self, hits: np.ndarray, sequence: np.ndarray, symbol: np.ndarray, merged: np.ndarray,
                  rank: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Those of a step's lowest-ranked pairs that merging from left to right would take next.

        Of overlapping pairs the first is taken. Where a merge makes a pair that
        ranks as low or lower, that pair comes first, so later ones wait.
        """
        new_run = np.diff(hits, prepend=-2) != 1
        run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hits)), 0))
        hits = hits[(np.arange(len(hits)) - run_start) % 2 == 0]
        of = sequence[hits]
        later = np.append(of[1:] == of[:-1], False)  # another pair follows in the same sequence
        if not later.any():
            return hits
        at = hits[later]
        own, made = rank[at], merged[at]
        taken = np.zeros(len(symbol) + 1, dtype=bool)
        taken[hits] = True
        before = np.where(taken[at - 2] & (at >= 2), merged[at - 2], symbol[at - 1])
        lowered = (self._ranked(before, made)[1] <= own) & ~begins[at]
        lowered |= self._ranked(made, symbol[at + 2])[1] <= own  # a later pair follows, so there is a symbol
        waits = np.zeros(len(hits), dtype=np.int64)
        waits[np.flatnonzero(later) + 1] = lowered
        total = np.cumsum(waits)
        first = np.maximum.accumulate(np.where(np.append(True, of[1:] != of[:-1]), np.arange(len(hits)), 0))
        return hits[total == total[first]]


@lru_cache(maxsize=1)
def vocabulary(model_file: str) -> PieceVocabulary:
    """This process's copy of the vocabulary, a few megabytes."""
    return PieceVocabulary(model_file)


class TokenCounter:
    """Counts tokens of texts; remembers pre-tokens in about ``max_bytes`` of memory."""

    def __init__(self, words: PieceVocabulary, max_bytes: int = 64 << 20):
        self._words, self._max = words, max_bytes
        self._known: dict[str, int] = {}
        self._held = 0

    def _learn(self, pre_tokens: set[str]) -> None:
        part, held = [], 0
        for p in pre_tokens:
            part.append(p)
            held += len(p)
            if held > 200_000:
                self._known.update(zip(part, self._words.count(part).tolist(), strict=True))
                part, held = [], 0
        if part:
            self._known.update(zip(part, self._words.count(part).tolist(), strict=True))
        self._held += sum(map(len, pre_tokens)) * 2 + len(pre_tokens) * 160

    def count(self, texts: Iterable[str | None], stretch: int = 1 << 20) -> np.ndarray:
        """Tokens of each whole text; about ``stretch`` characters are merged at a time."""
        counts, cut, held = [], [], 0
        for row, text in enumerate(texts):
            counts.append(0)
            text, at = self._words.normalize(text or ""), 0
            while at < len(text):
                end = self._words.next_pre_token.search(text, min(len(text), at + stretch)).start()
                cut.append((row, self._words.pre_token.findall(text, at, end)))
                held, at = held + end - at, end
                if held >= stretch:
                    self._add(counts, cut)
                    cut, held = [], 0
        self._add(counts, cut)
        return np.array(counts, dtype=np.int64)

    def _add(self, counts: list[int], cut: list[tuple[int, list[str]]]) -> None:
        if self._held > self._max:
            self._known, self._held = {}, 0
        self._learn(set().union(*(found for _, found in cut)) - self._known.keys())
        for row, found in cut:
            counts[row] += sum(map(self._known.__getitem__, found))


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, text_col: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: ``keep``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Counts equal those of the ``sentencepiece`` library without begin and end
    tokens; strings of special tokens in a text are ordinary text. A null or
    empty text has no tokens. Texts of any length are counted whole, equal rows
    give equal rows, an empty table gives an empty one, and columns not in
    ``keep`` are ignored. ``model_file`` must be readable on the executors.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary(model_file))
        for batch in batches:
            for part in slices(batch, "_text"):
                texts = part.column(len(keep))
                tokens = counter.count(t.as_py() for t in texts)
                n_bytes = pc.cast(pc.fill_null(pc.binary_length(texts), 0), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], n_bytes, pa.array(tokens), pa.array(tokens > limit)],
                    names=[*keep, "n_bytes", "n_tokens", "over_limit"])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return map_rows(docs.select(*keep, F.col(text_col).alias("_text")), count,
                    ", ".join([*fields, "n_bytes long", "n_tokens long", "over_limit boolean"]))
