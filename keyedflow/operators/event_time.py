"""Stream time, lateness and stream-time ticks in batch form.

Stream time of a topic partition is the largest timestamp seen so far in
offset order. It drives lateness (a record behind it) and periodic snapshots
(emitted when it enters a new interval). Both are running maxima per
partition, computed with the chunked scan so that a busy partition does not
run in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.functions.text import from_millis
from keyedflow.operators.scan import running_agg

# Offsets per chunk when a partition's running values are computed in parallel.
OFFSET_CHUNK = 1 << 20

# Ticks that snapshots are joined with at once.
TICK_BLOCK = 256


def with_stream_time(df: DataFrame, by: Sequence[str] = ("topic", "partition"),
                     order: Sequence[str] = ("offset",), ts_ms: str = "ts_ms",
                     out: str = "stream_time_ms", inclusive: bool = False,
                     offset_chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Add the partition's stream time in ms: the max timestamp of earlier records.

    With ``inclusive`` the record's own timestamp counts too. The first record
    of a partition has a null stream time when ``inclusive`` is false.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(order[0]) / F.lit(offset_chunk)))
    return running_agg(chunked, by=list(by), order=list(order), chunk="_chunk",
                       value=ts_ms, kind="max", out=out, inclusive=inclusive).drop("_chunk")


def late_records(df: DataFrame, grace_ms: int = 0,
                 by: Sequence[str] = ("topic", "partition"), ts_ms: str = "ts_ms",
                 offset_chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Records whose timestamp is more than ``grace_ms`` behind their stream time.

    Input: records with ``offset``, ``timestamp`` and ``ts_ms``; records with a
    negative time should be removed first, as they do not move stream time.
    Output adds ``stream_time`` and ``lateness_ms``.
    """
    timed = with_stream_time(df, by=by, ts_ms=ts_ms, offset_chunk=offset_chunk)
    late = timed.where(F.col(ts_ms) < F.col("stream_time_ms") - F.lit(grace_ms))
    return late.select(*df.columns,
                       from_millis("stream_time_ms").alias("stream_time"),
                       (F.col("stream_time_ms") - F.col(ts_ms)).alias("lateness_ms"))


def mark_ticks(records: DataFrame, interval_ms: int, by: Sequence[str] = ("partition",),
               ts_ms: str = "ts_ms", offset_chunk: int = OFFSET_CHUNK,
               order: Sequence[str | Column] = ("offset",)) -> DataFrame:
    """Mark the records at which stream time enters a new interval.

    Per ``by`` group in offset order, stream time is the running max timestamp
    including the record. A record ticks if it is the group's first or if
    ``floor(stream time / interval)`` grew. ``snapshot_no`` is the first tick
    whose snapshot includes the record: 1 + the number of ticks before it.
    Adds ``stream_time_ms``, ``is_tick``, ``tick_no`` (for ticks) and ``snapshot_no``.
    ``order`` starts with ``offset`` and must order each group's records uniquely.
    """
    chunked = records.withColumn("_chunk", F.floor(F.col("offset") / F.lit(offset_chunk)))
    st = running_agg(chunked, by=list(by), order=list(order), chunk="_chunk",
                     value=ts_ms, kind="max", out="_prev_st", inclusive=False)
    st = st.withColumn("stream_time_ms", F.greatest("_prev_st", ts_ms))
    interval = F.lit(interval_ms)
    ticked = st.withColumn(
        "is_tick",
        F.col("_prev_st").isNull()
        | (F.floor(F.col("stream_time_ms") / interval) > F.floor(F.col("_prev_st") / interval)))
    ticked = ticked.withColumn("_t", F.col("is_tick").cast("int"))
    counted = running_agg(ticked, by=list(by), order=list(order), chunk="_chunk",
                          value="_t", kind="sum", out="_ticks_before", inclusive=False)
    return (counted
            .withColumn("snapshot_no", (F.col("_ticks_before") + 1).cast("long"))
            .withColumn("tick_no", F.when(F.col("is_tick"), F.col("snapshot_no")))
            .drop("_chunk", "_prev_st", "_t", "_ticks_before"))


def periodic_snapshots(marked: DataFrame, items: DataFrame, by: Sequence[str] = ("partition",),
                       item: str = "token", out: str = "count") -> DataFrame:
    """Every item's running count per ``by`` group, emitted in full at each tick.

    ``marked`` comes from :func:`mark_ticks` (one row per record); ``items`` has
    one row per counted item with the ``by`` columns, ``snapshot_no`` of its
    record and ``item``. Items unchanged since the last tick are emitted
    again; records after the last tick are counted by nobody yet.
    Output: ``by`` columns, ``tick_ts``, ``item``, ``out``.
    """
    by = list(by)
    ticks = marked.where("is_tick").select(*by, "tick_no",
                                           from_millis("stream_time_ms").alias("tick_ts"))
    last_tick = ticks.groupBy(*by).agg(F.max("tick_no").alias("_last_tick"))
    per_snap = items.groupBy(*by, item, "snapshot_no").agg(F.count(F.lit(1)).alias("_n"))
    per_snap = per_snap.join(last_tick, by).where(F.col("snapshot_no") <= F.col("_last_tick"))
    w = Window.partitionBy(*by, item).orderBy("snapshot_no")
    running = (per_snap
               .withColumn(out, F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding,
                                                               Window.currentRow)))
               .withColumn("_until", F.coalesce(F.lead("snapshot_no").over(w) - 1,
                                                F.col("_last_tick"))))
    # Most items keep their count over many ticks, so the join is with blocks of ticks, not with single ones.
    size = F.lit(TICK_BLOCK)
    blocks = ticks.groupBy(*by, F.floor((F.col("tick_no") - 1) / size).alias("_block")).agg(
        F.array_sort(F.collect_list(F.struct("tick_no", "tick_ts")))["tick_ts"].alias("_times"))
    stood = running.select(*by, item, F.col(out).cast("long").alias(out), "snapshot_no", "_until", F.explode(F.sequence(
        F.floor((F.col("snapshot_no") - 1) / size), F.floor((F.col("_until") - 1) / size))).alias("_block"))
    first = F.greatest(F.col("snapshot_no") - F.col("_block") * size, F.lit(1))
    last = F.least(F.col("_until") - F.col("_block") * size, size)
    times = F.slice("_times", first.cast("int"), (last - first + 1).cast("int"))
    return stood.join(blocks, [*by, "_block"]).select(*by, F.explode(times).alias("tick_ts"), item, out)
