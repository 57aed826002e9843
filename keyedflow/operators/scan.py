"""Running aggregates that stay parallel when one key holds most of the rows.

A running aggregate over ``Window.partitionBy(key).orderBy(...)`` puts each key
in one task. When a key (a hot word, a busy topic partition) holds a large
share of the data, that task does all the work. Here the rows of each key are
cut into chunks by a column that rises with the order (a time bucket or an
offset range). Each chunk is scanned on its own, in parallel; a small table of
per-chunk totals gives each chunk what came before it, and one join adds the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def running_agg(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                chunk: str, value: str, kind: str, out: str,
                inclusive: bool = True) -> DataFrame:
    """Add ``out``: the ``kind`` (sum, max or min) of ``value`` over earlier rows.

    Rows are ordered by ``order`` within each ``by`` group; the order must be
    unique. ``chunk`` is a column that never decreases along that order. With
    ``inclusive`` the current row counts, otherwise only strictly earlier rows.
    Null values are ignored; a max or min over no value is null, a sum is 0.

    The chunk totals are read off the windowed rows (the running value at each
    chunk's last row), so the input is shuffled once and both branches of the
    final join share that shuffle.
    """
    agg = _AGGS[kind]
    w = Window.partitionBy("_part").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (_with_part(df, by, chunk).withColumn("_incl", agg(value).over(upto))
             .withColumn("_rn", F.row_number().over(w)))
    if inclusive:
        local = local.withColumn("_local", F.col("_incl"))
    else:
        local = local.withColumn(
            "_local", agg(value).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    per_chunk = local.groupBy("_part").agg(F.max_by("_incl", "_rn").alias("_chunk_total"))
    before_w = _chunks_of(by, chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select("_part", agg("_chunk_total").over(before_w).alias("_carry"))
    joined = _join_chunks(local, carry, [*by, chunk])
    return joined.withColumn(out, _combine(kind, F.col("_carry"), F.col("_local"))) \
                 .drop("_incl", "_rn", "_local", "_carry")


def _with_part(df: DataFrame, by: Sequence[str], chunk: str) -> DataFrame:
    """Add the chunk's keys as ``_part``, unless an earlier scan with the same keys left it there."""
    return df if "_part" in df.columns else df.withColumn("_part", F.struct(*by, chunk))


def _chunks_of(by: Sequence[str], chunk: str) -> WindowSpec:
    """The chunks of each ``by`` group in order."""
    return Window.partitionBy(*[F.col("_part")[k] for k in by]).orderBy(F.col("_part")[chunk])


def _join_chunks(rows: DataFrame, carry: DataFrame, keys: Sequence[str], keep_part: bool = False) -> DataFrame:
    """Join each row to its chunk's carry row, null keys included.

    ``_part`` holds the keys in a struct, which is never null and equals another
    with nulls in the same places. So the rows stay where the running values were
    computed, and only the carry rows move. There may be nearly as many of these
    as rows, so they are never sent to every task.
    """
    renamed = carry.withColumnRenamed("_part", "_carry_part")
    joined = rows.join(renamed.hint("merge"), F.col("_part") == F.col("_carry_part"))
    # The keys are read from the struct, so that they are shuffled once.
    return joined.select(*[F.col("_part")[c].alias(c) if c in keys else F.col(c)
                           for c in joined.columns if c != "_carry_part" and (keep_part or c != "_part")])


def previous_row(df: DataFrame, by: Sequence[str], order: Sequence[str],
                 chunk: str, cols: Sequence[str], out: str, keep_part: bool = False) -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the previous row of the ``by`` group.

    The previous row is the nearest earlier row in ``order``; null for the
    first row of a group. The first row of each chunk takes the last row of the
    nearest earlier non-empty chunk. With ``keep_part`` a running aggregate by the
    same keys can follow without another shuffle of the rows.
    """
    row = F.struct(*[F.col(c) for c in cols])
    w = Window.partitionBy("_part").orderBy(*order)
    local = (_with_part(df, by, chunk).withColumn("_prev_local", F.lag(row).over(w))
             .withColumn("_rn", F.row_number().over(w)))
    last = local.groupBy("_part").agg(F.max_by(row, "_rn").alias("_last"))
    carry = last.select("_part", F.lag("_last").over(_chunks_of(by, chunk)).alias("_carry"))
    joined = _join_chunks(local, carry, [*by, chunk], keep_part)
    return joined.withColumn(
        out, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev_local"))
    ).drop("_prev_local", "_rn", "_carry")
