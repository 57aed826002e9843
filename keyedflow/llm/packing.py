"""Packing of tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths). Each piece, longest first, goes to the open sequence
that has room in all three and is left with the smallest weighted residual.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import map_rows, slices, stored
from keyedflow.llm.token_files import with_end_ids
from keyedflow.llm.tokens import encoder


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each unused share counts against a placement.

    The default document and cost capacities admit whatever fits by tokens.
    """

    tokens: int = 2048
    documents: int = 2048
    cost: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of every text's ids and ``end_id``: doc_id, piece, start, length, ids_crc32.

    Only documents of more than ``max_tokens`` ids are cut, so that all pieces
    but the first are full. A null or empty text is one piece of one id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(tokenizer) as own:
            for batch in batches:
                for rows in slices(batch, "text", 4 << 20):
                    ids, ends = with_end_ids(*own.encode_column(rows.column("text")), end_id)
                    lengths = np.diff(ends, prepend=0)
                    n = -(-lengths // max_tokens)
                    row = np.repeat(np.arange(len(n)), n)
                    piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                    first = lengths - (n - 1) * max_tokens
                    start = np.where(piece == 0, 0, first[row] + (piece - 1) * max_tokens)
                    length = np.where(piece == 0, first[row], max_tokens)
                    data = memoryview(ids.astype("<u4", copy=False)).cast("B")
                    at = (ends - lengths)[row] + start
                    crc = [zlib.crc32(data[4 * a:4 * b])
                           for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                         pa.array(length), pa.array(crc, pa.int64())],
                        names=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(rows, cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, numbered from 0, and its offset there.

    ``lengths`` must not exceed the token capacity. Ties go to the sequence opened first.
    """
    limits = np.array([capacity.tokens, capacity.documents, capacity.cost], dtype=np.float64)
    weights = np.array(capacity.weights)[:, None] / limits[:, None] ** 2
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    shortest = int(lengths.min()) if len(lengths) else 0
    room = np.empty((3, 1024))  # of open sequences
    number = np.empty(1024, dtype=np.int64)
    n_open = made = 0
    for i, size in zip(order.tolist(), lengths[order].tolist(), strict=True):
        need = np.array([[size], [1.0], [float(size) * size]])
        left = room[:, :n_open] - need
        score = np.where((left >= 0).all(axis=0), (weights * left * left).sum(axis=0), np.inf)
        at = int(score.argmin()) if n_open else -1
        if at < 0 or score[at] == np.inf:
            if n_open == room.shape[1]:
                room = np.concatenate([room, np.empty_like(room)], axis=1)
                number = np.concatenate([number, np.empty_like(number)])
            at, n_open = n_open, n_open + 1
            room[:, at], number[at] = limits, made
            made += 1
        sequence[i], offset[i] = number[at], capacity.tokens - room[0, at]
        room[:, at] -= need[:, 0]
        if room[0, at] < shortest or room[1, at] < 1 or room[2, at] < shortest * shortest:
            n_open -= 1  # full: the last open one takes its place
            room[:, at], number[at] = room[:, n_open], number[n_open]
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity(), length_col: str = "length",
                pieces_per_task: int = 20_000) -> DataFrame:
    """All rows and columns of ``pieces`` plus ``sequence_id`` and ``offset``.

    Rows are dealt evenly to tasks of about ``pieces_per_task``, each packed on
    its own, so no key or source can fill one task. Each task leaves a few
    sequences partly empty. An empty table gives an empty table.
    """
    pieces = stored(pieces, "token_pieces")
    tasks = max(1, round(pieces.count() / pieces_per_task))
    at = pieces.columns.index(length_col)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        sequence, offset = best_fit(table.column(at).to_numpy(), capacity)
        first = TaskContext.get().partitionId() << 32
        packed = (table.append_column("sequence_id", pa.array(first + sequence))
                  .append_column("offset", pa.array(offset)))
        yield from packed.to_batches(max_chunksize=50_000)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    return map_rows(pieces.repartition(tasks), pack, ", ".join([*fields, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: Capacity = Capacity(), end_id: int = 0) -> DataFrame:
    """Tokenize every text and pack its pieces: ``token_pieces`` followed by ``pack_pieces``."""
    return pack_pieces(token_pieces(docs, tokenizer, id_col, text_col, capacity.tokens, end_id), capacity)
