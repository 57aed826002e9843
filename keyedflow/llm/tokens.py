"""Token ids of whole texts, through the ``tokenizers`` library.

Natural text repeats its words, while the library splits and merges every
occurrence anew. For byte-level BPE vocabularies each text is therefore cut
where the tokenizer always cuts, and each distinct piece is encoded once per
Python worker; the ids of a text are the joined ids of its pieces. Tokenizers
of any other kind encode whole texts directly.

``TextEncoder.encode_column`` is the entry for Arrow columns. It splits a whole
column at spaces, encodes the distinct words and puts the ids together again,
all as array operations.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as the byte-level split pattern sees it; Latin letters (U+0041 to U+024F);
# ASCII digits and punctuation.
_WS = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_WS_RE2 = re.sub(r"\\u(\w{4})", r"\\x{\1}", _WS)
_LATIN = "A-Za-z\\u00c0-\\u00d6\\u00d8-\\u00f6\\u00f8-\\u024f"
_ASCII = "!-@\\[-`{-~"
# Every piece ends where the tokenizer cuts: a word before white space or ASCII punctuation;
# digits and punctuation before white space or a word, unless an apostrophe could start a
# contraction; else all up to the next white space; white space as the split pattern leaves it.
_PIECE = re.compile(
    f" ?[{_LATIN}]++(?![^{_WS}{_ASCII}])"
    f"| ?[{_ASCII}]++(?![^{_WS}{_LATIN}])(?!(?<=')[{_LATIN}])"
    f"| ?[^{_WS}]+"
    f"|[{_WS}]+(?![^{_WS}])|[{_WS}]+")

_WORD = re.compile(f" ?[{_LATIN}]+")


@lru_cache(maxsize=1)
def _loaded(path: str) -> TextEncoder:
    return TextEncoder(path)


@contextmanager
def encoder(path: str) -> Iterator[TextEncoder]:
    """An encoder for the tokenizer file ``path`` while a task needs it.

    Tasks of one worker share the tokenizer. The pieces that a task has met are
    forgotten with it, so that idle workers hold little memory.
    """
    own = _loaded(path)
    try:
        yield own
    finally:
        own.forget()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``max_bytes`` bounds the memory of the piece table, which starts afresh
    when full; it never changes a result.
    """

    def __init__(self, path: str, max_bytes: int = 96 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self._tokenizer = Tokenizer.from_file(path)
        self._max = max_bytes
        self.forget()
        spec = json.loads(self._tokenizer.to_str())
        pre = spec.get("pre_tokenizer") or {}
        self._special = [t["content"] for t in spec.get("added_tokens") or []]
        newline = self._direct(["\n"])[0]
        self._newline = int.from_bytes(newline[:4], "little")
        self._by_piece = (spec["model"]["type"] == "BPE" and spec.get("normalizer") is None
                          and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
                          and not pre.get("add_prefix_space") and len(newline) == 4)
        if self._by_piece:
            # A word is one unit to the model: the same model behind a plain split encodes it.
            split = self._tokenizer.pre_tokenizer.pre_tokenize_str
            self._letters = {c: "".join(p for p, _ in split(chr(c))) for c in range(0x20, 0x250)}
            self._words = Tokenizer(self._tokenizer.model)
            self._words.pre_tokenizer = CharDelimiterSplit("\n")
            self._mark = "\n" + "".join(p for p, _ in split("\n")) + "\n"

    def forget(self) -> None:
        """Free the piece table."""
        self._pieces: dict[str, bytes] = {}
        self._held = 0
        pa.default_memory_pool().release_unused()

    def _direct(self, texts: Sequence[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces many at a time, with a line feed's id between them."""
        words, others, blank = [], [], []
        for p in pieces:
            (words if _WORD.fullmatch(p) else blank if p.isspace() else others).append(p)
        self._pieces.update(zip(blank, self._direct(blank), strict=True))
        for i in range(0, len(words), 500):
            part = words[i:i + 500]
            joined = self._mark.join(map(str.translate, part, repeat(self._letters)))
            self._keep(part, self._words.encode_batch_fast([joined], add_special_tokens=False)[0].ids)
        for i in range(0, len(others), 500):
            part = others[i:i + 500]
            self._keep(part, self._tokenizer.encode_batch_fast(
                ["\n".join(part)], add_special_tokens=False)[0].ids)

    def _keep(self, part: list[str], found: list[int]) -> None:
        ids = np.array(found, dtype="<u4")
        ends = [*np.flatnonzero(ids == self._newline).tolist(), len(ids)]
        if len(ends) != len(part):  # a piece holds white space of its own
            self._pieces.update(zip(part, self._direct(part), strict=True))
            return
        packed, start = ids.tobytes(), 0
        for piece, end in zip(part, ends, strict=True):
            self._pieces[piece] = packed[4 * start:4 * end]
            start = end + 1

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column, and the position in them where each row's ids end."""
        texts = pc.fill_null(texts, "")
        if not self._by_piece or not len(texts):
            return _joined(self.encode(texts.to_pylist()))
        # Words carry how they began: \x01 at the start of a text, \x00 after a line feed,
        # otherwise after a space.
        marked = pc.binary_join_element_wise("\x01", pc.replace_substring(texts, "\n", " \x00"), "")
        split = pc.split_pattern(marked, " ")
        words = split.flatten().dictionary_encode()
        at, last = words.indices.to_numpy(), split.offsets.to_numpy()[1:] - split.offsets[0].as_py() - 1
        # White space of two or more characters is cut by what follows it, so texts that
        # have it before a word are encoded on their own, as are those that hold a special
        # token or one of the two marks.
        ends_blank = _flags(pc.match_substring_regex(words.dictionary, f"^$|[{_WS_RE2}\\x00]$"))
        loose = ends_blank | _flags(pc.starts_with(words.dictionary, "\x01"))
        blank = ends_blank[at]
        blank[last] = False
        order = np.argsort(loose, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        ids, ends = self._encode_words(words.dictionary.filter(pa.array(~loose)))
        rest, rest_ends = _joined(self.encode([
            w[1:] if w[:1] == "\x01" else "\n" + w[1:] if w[:1] == "\x00" else " " + w
            for w in words.dictionary.filter(pa.array(loose)).to_pylist()]))
        ids, ends = np.concatenate([ids, rest]), np.concatenate([ends, len(ids) + rest_ends])
        odd = np.zeros(len(texts), dtype=bool)
        odd[np.searchsorted(last, np.flatnonzero(blank))] = True
        for mark in ("\x00", "\x01", *self._special):
            odd |= _flags(pc.match_substring(texts, mark))
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids))
        got = lists.take(pa.array(place[at]))
        ids, row_ends = got.flatten().to_numpy(), got.offsets.to_numpy()[last + 1] - got.offsets[0].as_py()
        if not odd.any():
            return ids, row_ends
        parts = [p.tobytes() for p in np.split(ids, row_ends[:-1])]
        rows = np.flatnonzero(odd).tolist()
        for i, own in zip(rows, self.encode(texts.take(pa.array(rows)).to_pylist()), strict=True):
            parts[i] = own
        return _joined(parts)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of marked words that end without white space: one text with a cut before each."""
        text = "".join(f" {w}" for w in words.to_pylist()).replace(" \x00", "\n")
        pieces = _PIECE.findall(text)
        got = self._look_up([pieces])[0]
        piece_ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        id_ends = np.cumsum(np.fromiter(map(len, got), np.int64, len(got))) // 4
        after_feed = _flags(pc.starts_with(words, "\x00"))
        word_ends = np.cumsum(pc.utf8_length(words).to_numpy() + 1 - after_feed, dtype=np.int64)
        return np.frombuffer(b"".join(got), dtype="<u4"), id_ends[np.searchsorted(piece_ends, word_ends)]

    def _look_up(self, cut: list[list[str]]) -> list[list[bytes]]:
        """The ids of each piece; new pieces are encoded first."""
        if self._held > self._max:
            self.forget()
        table = self._pieces
        found = [list(map(table.get, pieces)) for pieces in cut]
        gaps = [[i for i, ids in enumerate(got) if ids is None] if None in got else () for got in found]
        new = {pieces[i] for pieces, at in zip(cut, gaps, strict=True) for i in at}
        self._learn(new)
        self._held += 250 * len(new) + 4 * sum(map(len, new))
        for pieces, got, at in zip(cut, found, gaps, strict=True):
            for i in at:
                got[i] = table[pieces[i]]
        return found

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as bytes, four for each id; none for a null text."""
        texts = [t or "" for t in texts]
        if not self._by_piece:
            return self._direct(texts)
        special = [any(s in t for s in self._special) for t in texts]
        found = self._look_up([[] if own else _PIECE.findall(t)
                               for t, own in zip(texts, special, strict=True)])
        return [self._direct([t])[0] if own else b"".join(got)
                for t, own, got in zip(texts, special, found, strict=True)]


def _flags(found: pa.Array) -> np.ndarray:
    return found.to_numpy(zero_copy_only=False)


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum([len(p) // 4 for p in parts], dtype=np.int64)
    return np.frombuffer(b"".join(parts), dtype="<u4"), ends
