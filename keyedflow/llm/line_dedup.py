"""Removal of passages that many documents share.

From every line on, and back from every line, the fewest lines that hold 50 words
form a chunk. Its bounds depend on its own lines only, so text put before or after
a passage moves none of them. A rolling hash over the hashes of the lines names
each chunk, and the chunks whose names repeat anywhere in the corpus mark out the
shared passages. The first copy of each stays; the others go once the bytes of
the chunks have been compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import map_rows, slices, stored

# The rolling hash is a polynomial in _BASE over line hashes, modulo a Mersenne prime.
_PRIME = 2**127 - 1
_BASE = 2**89 - 1


def line_chunks(text: str, min_words: int = 50, seed: int = 0) -> list[tuple[int, int, bytes]]:
    """Every chunk as (first line, line after the last, rolling hash), in text order.

    A chunk starts and ends with a line that has a word, and would hold fewer than
    ``min_words`` words without its first line or without its last one.
    """
    lines = text.split("\n")
    words, rolled = [0], [0]  # before each line
    for line in lines:
        words.append(words[-1] + len(line.split()))
    if words[-1] < min_words:
        return []
    for line in lines:
        rolled.append((rolled[-1] * _BASE + xxhash.xxh3_128_intdigest(line, seed)) % _PRIME)
    bounds = set()
    end = 0
    for first in range(len(lines)):
        while end < len(lines) and words[end] - words[first] < min_words:
            end += 1
        if words[end] - words[first] < min_words:
            break
        if words[first + 1] > words[first]:
            bounds.add((first, end))
    first = 0
    for end in range(1, len(lines) + 1):
        while words[end] - words[first + 1] >= min_words:
            first += 1
        if words[end] > words[end - 1] and words[end] - words[first] >= min_words:
            bounds.add((first, end))
    return [(a, b, ((rolled[b] - rolled[a] * pow(_BASE, b - a, _PRIME)) % _PRIME).to_bytes(16, "big"))
            for a, b in sorted(bounds)]


def _key(id_col: str, text: Column) -> list[Column]:
    return [F.col(id_col).alias("_id"), F.xxhash64(text).alias("_of")]


def _repeated_places(docs: DataFrame, id_col: str, text_col: str, min_words: int, seed: int) -> DataFrame:
    """_id, _of and _places of each text with a repeated chunk: (first, end, hash, goes)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                rows = [(i, *chunk) for i, text in enumerate(part.column(2).to_pylist())
                        for chunk in line_chunks(text, min_words, seed)]
                at, first, end, name = zip(*rows, strict=True) if rows else ((), (), (), ())
                ids = part.select([0, 1]).take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*ids.columns, pa.array(first, pa.int32()), pa.array(end, pa.int32()),
                     pa.array(name, pa.binary())], names=["_id", "_of", "first", "end", "hash"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.where(F.col(text_col).isNotNull()).select(*_key(id_col, F.col(text_col)),
                                                           F.col(text_col).alias("_text"))
    chunks = map_rows(texts, cut, f"_id {id_type}, _of long, first int, end int, hash binary")
    place = F.struct("_id", "_of", "first")
    # One row for each chunk and task crosses the network, whatever the number of copies.
    repeated = stored(chunks.groupBy("hash").agg(F.min(place).alias("stays"), F.max(place).alias("last"))
                      .where(F.col("stays") != F.col("last")).select("hash", "stays"), "repeated_chunks")
    goes = (place != F.col("stays")).alias("goes")
    return (chunks.join(repeated, "hash").groupBy("_id", "_of")
            .agg(F.sort_array(F.collect_set(F.struct("first", "end", "hash", goes))).alias("_places")))


def _hashes_clash(marked: DataFrame) -> bool:
    """Whether two repeated chunks share a hash though their bytes differ."""
    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = set()
                for text, places in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    lines = text.split("\n")
                    found |= {(p["hash"], "\n".join(lines[p["first"]:p["end"]])) for p in places}
                names, texts = zip(*found, strict=True) if found else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(texts, pa.string())],
                                                 names=["hash", "body"])

    compared = map_rows(marked, bodies, "hash binary, body string").groupBy("hash").agg(
        F.min("body").alias("least"), F.max("body").alias("greatest"))
    return not compared.where("least != greatest").isEmpty()


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = 50, count_col: str | None = "removed_lines") -> DataFrame:
    """All rows and columns of ``docs``, repeated chunks cut from the text, plus the number of lines cut.

    That number, named ``count_col``, takes the place of a column of that name.

    The copy in the row with the smallest id stays (nulls first; in one text,
    the earliest). Null texts stay null, and texts without a repeat are
    unchanged. Rows equal in id and text count as one and are cut alike.
    """
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("_row")
    for seed in count():
        places = _repeated_places(docs, id_col, text_col, min_words, seed).select(
            F.col("_id").alias("_place_id"), F.col("_of").alias("_place_of"), "_places")
        # The places grow with the corpus, so they are never broadcast. Whole texts cross
        # the network in this join only.
        marked = stored(
            docs.select(row, *_key(id_col, F.col(text_col))).join(
                places.hint("merge"),
                F.col("_id").eqNullSafe(F.col("_place_id")) & (F.col("_of") == F.col("_place_of")), "left")
            .select("_row", "_places"), "marked_texts")
        if not _hashes_clash(marked.where("_places IS NOT NULL").select(
                F.col("_row")[text_col].alias("text"), "_places")):
            break

    @F.pandas_udf("text string, removed int")
    def without(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        def one(text: str, found: list) -> tuple[str, int]:
            lines, kept, at = text.split("\n"), [], 0
            for place in found:
                if place["goes"]:
                    kept += lines[at:place["first"]]
                    at = max(at, place["end"])
            kept += lines[at:]
            return "\n".join(kept), len(lines) - len(kept)
        cut = [(t, 0) if t is None or p is None else one(t, p) for t, p in zip(texts, places, strict=True)]
        return pd.DataFrame(cut, columns=["text", "removed"])

    text = F.col("_row")[text_col]
    cut = marked.select("_row", without(text, F.col("_places")).alias("_cut"))
    return cut.select(*[F.col("_cut.text").alias(c) if c == text_col else F.col("_row")[c].alias(c)
                        for c in docs.columns if c != count_col],
                      *([F.col("_cut.removed").alias(count_col)] if count_col else []))
