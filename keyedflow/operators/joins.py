"""Joins of two keyed record streams by time: interval join and as-of join.

The interval join is the batch form of a windowed stream-stream join: every pair of records with equal
keys whose timestamps differ by at most ``within_ms`` (both bounds inclusive).
A plain equi-join on the key plus a range filter compares every pair of a key,
which is quadratic for a hot key. Here time is cut into buckets of
``within_ms``; each left record is copied to the buckets its window touches
(at most three) and the join key is ``(key, bucket)``, so each candidate pair
meets exactly once and only nearby records are compared.

The as-of join looks up what was true at a moment: for each left record, the
latest right record of its key up to then, however old. Both sides are merged
into one timeline per key and scanned once, so no pairs are formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.text import epoch_millis
from keyedflow.operators.scan import running_agg
from keyedflow.session import materialize

# Time buckets that spread one key's timeline over tasks.
TIMELINE_CHUNK_MS = 60 * 60 * 1000


def interval_join(left: DataFrame, right: DataFrame, within_ms: int,
                  left_key: str = "key", right_key: str = "key",
                  left_ts: str = "ts_ms", right_ts: str = "ts_ms") -> DataFrame:
    """All pairs with equal keys and ``|left_ts - right_ts| <= within_ms``.

    Column names of the two sides must not clash except for the keys, which are
    kept as ``left_key``. Null keys never match. The output keeps all columns of
    both sides.
    """
    w = F.lit(within_ms)
    lb = left.withColumn("_bucket", F.explode(F.sequence(
        F.floor((F.col(left_ts) - w) / w), F.floor((F.col(left_ts) + w) / w))))
    rb = right.withColumn("_bucket", F.floor(F.col(right_ts) / w))
    if right_key != left_key:
        cond = (lb[left_key] == rb[right_key]) & (lb["_bucket"] == rb["_bucket"])
    else:
        rb = rb.withColumnRenamed(right_key, "_rkey")
        cond = (lb[left_key] == rb["_rkey"]) & (lb["_bucket"] == rb["_bucket"])
    # Landed topics are compressed well, so Spark takes a side for smaller than it is. Neither
    # side is sent to every task.
    joined = lb.join(rb.hint("merge"), cond).where(
        F.abs(lb[left_ts] - rb[right_ts]) <= w)
    out = joined.drop(lb["_bucket"]).drop(rb["_bucket"])
    if right_key == left_key:
        out = out.drop("_rkey")
    return out


def asof_join(left: DataFrame, right: DataFrame, by: str, order: Sequence[str],
              cols: Sequence[str], out: str, chunk_ms: int = TIMELINE_CHUNK_MS) -> DataFrame:
    """Add ``out`` to ``left``: a struct of ``cols`` from the latest ``right`` row of its key.

    Both sides have the key ``by`` and the ``order`` columns, which start with a
    timestamp and order each side's rows of a key uniquely. The latest row is the
    last one in that order whose timestamp is at or before the left row's. Every
    left row is kept once; ``out`` is null if its key is null or has no such row.
    """
    found = F.struct(*order, F.struct(*cols).alias("_cols")).alias("_found")
    known = right.where(F.col(by).isNotNull()).select(
        F.col(by).alias("_by"), *order, F.lit(0).alias("_asks"), found)
    asked = left.select(F.col(by).alias("_by"), *order, F.lit(1).alias("_asks"),
                        F.struct(*left.columns).alias("_row"))
    timeline = materialize(known.unionByName(asked, allowMissingColumns=True).withColumn(
        "_chunk", F.floor(epoch_millis(order[0]) / F.lit(chunk_ms))))
    # At equal times the right rows come first, so that they count.
    latest = running_agg(timeline, by=["_by"], order=[order[0], "_asks", *order[1:]], chunk="_chunk",
                         value="_found", kind="max", out="_latest")
    return latest.where("_asks = 1").select("_row.*", F.col("_latest._cols").alias(out))
