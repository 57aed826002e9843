"""Token-id files: whole texts as ids in ascending document order, entropy coded.

A file is a Parquet part whose rows are segments. Each segment holds the ids of
consecutive documents, coded with one frequency table (see ``rans``), and the
documents' ids and lengths. Segments decode on their own, so a reader works in
parallel and can begin anywhere. Spark writes and reads the files, which may lie
in any store it knows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm import rans
from keyedflow.llm.common import map_rows, slices
from keyedflow.llm.tokens import encoder

SEGMENT_TOKENS = 2_000_000
_SEGMENT = ("part int, segment int, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
            "payload binary")


def with_end_ids(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every document; the ids and the new ends."""
    return np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0) -> None:
    """Write every text's ids, then ``end_id``, in ascending order of the integer ``id_col``.

    A null or empty text is one ``end_id``. Rows without an id come first; rows
    with equal ids follow one another, ordered by a hash of the text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, count = TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        tokens = 0

        def segment() -> pa.RecordBatch:
            nonlocal held, tokens, count
            ids = np.concatenate([h[1] for h in held])
            row = [pa.array([x], t) for x, t in (
                (part, pa.int32()), (count, pa.int32()), (len(ids), pa.int64()),
                (pa.concat_arrays([h[0] for h in held]).to_pylist(), pa.list_(pa.int64())),
                (np.concatenate([h[2] for h in held]), pa.list_(pa.int64())),
                (rans.encode(ids), pa.binary()))]
            held, tokens, count = [], 0, count + 1
            return pa.RecordBatch.from_arrays(
                row, names=["part", "segment", "n_tokens", "doc_ids", "doc_lengths", "payload"])

        with encoder(tokenizer) as own:
            for batch in batches:
                for rows in slices(batch, "text"):
                    ids, ends = with_end_ids(*own.encode_column(rows.column("text")), end_id)
                    held.append((rows.column("id"), ids, np.diff(ends, prepend=0)))
                    tokens += len(ids)
                    if tokens >= SEGMENT_TOKENS:
                        yield segment()
        if held:
            yield segment()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange("id", tie).sortWithinPartitions("id", tie)
    map_rows(ordered, encode, _SEGMENT).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, decoded from the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it. A damaged segment fails the read.
    """
    segments = spark.read.schema(_SEGMENT).parquet(path)
    # Positions come from token counts alone: first over parts, then inside each part.
    sizes = segments.select("part", "segment", "n_tokens")
    by_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    in_part = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(by_part), F.lit(0)).alias("part_start"))
    starts = sizes.join(parts, "part").select(
        "part", "segment",
        (F.col("part_start") + F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0))).alias("start"))
    # The join sees one narrow row per document; payloads are decoded where they are read.
    found = map_rows(segments.drop("n_tokens"), _documents,
                     "part int, segment int, doc_id long, ahead long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("start") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, segment, doc_ids, lengths, payload = (c[row] for c in batch.columns)
            data = memoryview(rans.decode(payload.as_py())).cast("B")
            n = lengths.values.to_numpy()
            ends = np.cumsum(n)
            crc = [zlib.crc32(data[4 * (e - k):4 * e]) for e, k in zip(ends.tolist(), n.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(part, len(n)), pa.repeat(segment, len(n)), doc_ids.values,
                 pa.array(ends - n), pa.array(n), pa.array(crc, pa.int64())],
                names=["part", "segment", "doc_id", "ahead", "n_tokens", "ids_crc32"])
