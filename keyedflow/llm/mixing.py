"""Mixing sources to target weights by a low-discrepancy schedule.

The schedule is a row of slots, one for each unit (such as a word) of the mix.
Slot i maps the golden-ratio point frac(i * phi) through the cumulative weights
to a source, so every stretch of the schedule holds the sources in nearly their
target shares. Each source's documents are shuffled; its slots take their units
in turn and start over when they run out.

Spark lays the schedule out in blocks of slots, many at a time. A source's slots
are ranked across the blocks, and each document finds its own among them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.llm.common import SPACE_CLASS, map_rows, stored
from keyedflow.operators.scan import running_agg

# The golden ratio's fraction in units of 1 / CIRCLE. Unsigned 64-bit products wrap around this circle,
# which keeps the points exact in long schedules.
CIRCLE = 1 << 64
GOLDEN = (isqrt(5 * CIRCLE ** 2) - CIRCLE) // 2

# Slots that are laid out at once.
BLOCK = 1 << 20


def word_count(text: Column) -> Column:
    """Words between white space; 0 for a null text."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), f"{SPACE_CLASS}+"), lambda w: w != "")
    return F.size(words).cast("long")


def target_sizes(sizes: Sequence[int], weights: Sequence[float], max_passes: float) -> np.ndarray:
    """Shares of the sum of ``sizes`` by weight, none above ``max_passes`` times its own size.

    What a source can't take is shared among the others by weight, until none is above.
    """
    size, weight = np.array(sizes, dtype=np.float64), np.array(weights, dtype=np.float64)
    limit, target = max_passes * size, np.zeros(len(size))
    free, left = np.ones(len(size), dtype=bool), float(size.sum())
    while free.any():
        target[free] = left * weight[free] / weight[free].sum()
        above = free & (target > limit)
        if not above.any():
            break
        target[above] = limit[above]
        free &= ~above
        left = float(size.sum()) - target[~free].sum()
    return target


def source_ends(targets: Sequence[float]) -> np.ndarray:
    """Where each source but the last ends on the circle; those that end with it are left out."""
    upto = list(accumulate(map(float, targets)))
    ends = [int(u / upto[-1] * CIRCLE) for u in upto[:-1]]
    return np.array([e for e in ends if e < CIRCLE], dtype=np.uint64)


def slot_sources(ends: np.ndarray, first: int, last: int) -> np.ndarray:
    """The source of each slot from ``first`` to ``last - 1``."""
    points = np.arange(first, last, dtype=np.uint64) * np.uint64(GOLDEN)
    return np.searchsorted(ends, points, "right")


def slot_counts(targets: Sequence[float], first: int = 0, last: int | None = None) -> list[int]:
    """How many slots each source has, in all of the schedule or from ``first`` to ``last - 1``.

    The schedule is as long as the sum of ``targets``.
    """
    n_slots = round(sum(targets))
    if not n_slots:
        return [0] * len(targets)
    sources = slot_sources(source_ends(targets), first, n_slots if last is None else min(last, n_slots))
    return np.bincount(sources, minlength=len(targets)).tolist()


def lay_out(spark: SparkSession, targets: Sequence[float]) -> DataFrame:
    """source_no, block, slots: how many slots of each block of the schedule go to each source."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0).to_pylist():
                slots = np.array(slot_counts(targets, block * BLOCK, (block + 1) * BLOCK))
                held = np.flatnonzero(slots)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held, pa.int32()), pa.array(np.full(len(held), block)), pa.array(slots[held])],
                    names=["source_no", "block", "slots"])

    return map_rows(spark.range(-(-round(sum(targets)) // BLOCK)), count, "source_no int, block long, slots long")


def _find_slots(targets: Sequence[float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the slot of each row: number ``nth`` of its source in its block. Rows come block by block."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends, n_slots, laid = source_ends(targets), round(sum(targets)), -1
        for batch in batches:
            blocks = batch.column("block").fill_null(-1).to_numpy()
            source, nth = batch.column("source_no").to_numpy(), batch.column("nth").fill_null(0).to_numpy()
            slots = np.full(len(blocks), -1)
            for block in np.unique(blocks[blocks >= 0]).tolist():
                if block != laid:
                    sources = slot_sources(ends, block * BLOCK, min(n_slots, (block + 1) * BLOCK))
                    by_source, laid = np.argsort(sources, kind="stable"), block
                    begins = np.searchsorted(sources[by_source], np.arange(len(targets)))
                own = np.flatnonzero(blocks == block)
                slots[own] = block * BLOCK + by_source[begins[source[own]] + nth[own]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(slots, mask=slots < 0)],
                                             names=[*batch.schema.names, "first_slot"])
    return find


def _with_first_slot(rows: DataFrame, blocks: DataFrame, targets: Sequence[float], chunk_bits: int) -> DataFrame:
    """Add ``first_slot``: where in the schedule unit number ``begin`` of the row's source stands.

    It is null for rows that aren't taken. Chunks of 2 ** ``chunk_bits`` units are searched side by side.
    """
    # Each source's slots are ranked: a block begins with the slot after those of earlier blocks.
    ranked = running_agg(blocks.withColumn("chunk", F.shiftright("block", 10)), ["source_no"], ["block"], "chunk",
                         "slots", "sum", "begin", inclusive=False)
    # Blocks and documents stand in one line by rank, so a document's block is the last one before it.
    starts = ranked.select("source_no", "begin", F.lit(-1).cast("long").alias("row"),
                           F.struct("block", "begin").alias("_from"))
    line = rows.unionByName(starts, allowMissingColumns=True).withColumn("chunk", F.shiftright("begin", chunk_bits))
    joined = running_agg(line, ["source_no"], ["begin", "row"], "chunk", "_from", "max", "_block").where("row >= 0")
    taken = F.col("taken") > 0
    found = joined.select(
        *rows.columns, F.when(taken, F.col("_block.block")).alias("block"),
        F.when(taken, F.col("begin") - F.col("_block.begin")).alias("nth"))
    # Rows without a slot can go anywhere.
    dealt = found.repartition(F.coalesce("block", -F.xxhash64("row"))).sortWithinPartitions("block")
    schema = T.StructType([*dealt.schema.fields, T.StructField("first_slot", T.LongType())])
    return map_rows(dealt, _find_slots(targets), schema)


def mix_sources(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
                weights: Sequence[float] = (1, 2, 3), max_passes: int = 3, seed: int = 7,
                keep: Sequence[str] = (), shuffle_by: Sequence[str] = ("text",)) -> DataFrame:
    """One row per document: id, ``keep`` columns, size, source_size, target, taken and first_slot.

    ``size`` measures a document. Sources in code-point order, null last, get
    ``weights`` in turn. ``taken`` is how much of the document the schedule
    takes, repeats counted, and ``first_slot`` the slot of its first unit (null if
    none is taken): in this order the documents are mixed. A source misses its target by a few units at most,
    however small it is beside the others. Documents of size 0 are never taken.
    The driver holds one row per source.

    Documents are shuffled by a hash of the id and the ``shuffle_by`` columns, so
    a result doesn't depend on how the input is split or ordered. Rows equal in
    these, source and size are interchangeable and may be taken unequally often.
    An empty table gives an empty one, and very long texts are measured whole.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_col), *shuffle_by)
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                              size.cast("long").alias("size"), order.alias("order"),
                              *[F.col(c).alias(f"_{c}") for c in keep])
                  .withColumn("row", F.monotonically_increasing_id()), "document_sizes")
    totals = sorted(rows.groupBy("source").agg(F.sum("size"), F.count("*")).collect(),
                    key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in totals]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(totals))], max_passes)
    targets = targets.tolist()
    blocks = stored(lay_out(docs.sparkSession, targets), "mix_schedule")
    slots = dict(blocks.groupBy("source_no").agg(F.sum("slots")).collect())
    # Full passes over a source, and how far the last one gets.
    passes = [divmod(min(slots.get(i, 0), int(max_passes * of)), max(1, of)) for i, of in enumerate(sizes)]
    sources = docs.sparkSession.createDataFrame(
        [(i, r[0], r[1], float(t), *p) for i, (r, t, p) in enumerate(zip(totals, targets, passes, strict=True))],
        "source_no int, source string, source_size long, target double, passes long, rest long")
    rows = rows.join(F.broadcast(sources), rows["source"].eqNullSafe(sources["source"])).drop("source")

    # Shuffled order within a source: by hash. Its leading bits cut the order into chunks of
    # some 10,000 rows, so that a large source is added up by many tasks.
    bits = min(40, max(0, (sum(r[2] for r in totals) // 10_000).bit_length()))
    shuffled = rows.withColumn("chunk", F.shiftright("order", 63 - bits))
    begins = running_agg(shuffled, ["source_no"], ["order", "size", "row"], "chunk", "size", "sum", "begin", inclusive=False)
    in_last_pass = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("begin")))
    taken = begins.withColumn("taken", (F.col("passes") * F.col("size") + in_last_pass).cast("long"))
    placed = _with_first_slot(taken.drop("chunk", "order", "passes", "rest"), blocks, targets,
                              max(0, sum(sizes).bit_length() - bits))
    return placed.select(F.col("id").alias(id_col), *[F.col(f"_{c}").alias(c) for c in keep],
                         "size", "source_size", "target", "taken", "first_slot")
