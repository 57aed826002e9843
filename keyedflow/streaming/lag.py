"""Consumer lag kept current from the commit log and the topics, all read as streams.

Each topic partition has its own state: ranges of the offsets that have
arrived, in blocks, and the latest commit of each group. A micro-batch only
touches the partitions, blocks and groups that it has rows of, so its cost
doesn't grow with what came before.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from keyedflow.session import ship_library_for_streams
from keyedflow.streaming.common import OFFSET_BLOCK, add_offsets, batch_writer, run_until_caught_up

COMMIT_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()), T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("committed_offset", T.LongType()),
    T.StructField("leader_epoch", T.IntegerType()), T.StructField("metadata", T.StringType()),
    T.StructField("commit_ts", T.TimestampType()), T.StructField("member_id", T.StringType())])

_LAG_ROWS = ("group_id string, topic string, partition int, committed_offset long, commit_us long, "
             "log_end_offset long, lag long, records_behind long")


class _PartitionLag(StatefulProcessor):
    def init(self, handle: Any) -> None:
        self._ranges = handle.getMapState("offsets", "block long", "first array<bigint>, last array<bigint>")
        self._sizes = handle.getMapState("blocks", "block long", "records long, last long")
        self._commits = handle.getMapState("commits", "group_id string", "commit_us long, committed_offset long")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        for part in rows:
            is_record = part["group_id"].isna()
            self._add_records(part.loc[is_record, "offset"].to_numpy())
            self._add_commits(part[~is_record])
        yield from self._report(*key)

    def _add_records(self, offsets: np.ndarray) -> None:
        blocks = offsets // OFFSET_BLOCK
        for block in np.unique(blocks).tolist():
            held = self._ranges.getValue((block,)) or ((), ())
            fresh, first, last = add_offsets(*held, offsets[blocks == block])
            if fresh.any():
                self._ranges.updateValue((block,), (first.tolist(), last.tolist()))
                self._sizes.updateValue((block,), (int((last - first + 1).sum()), int(last[-1])))

    def _add_commits(self, commits: pd.DataFrame) -> None:
        latest = commits.sort_values(["commit_us", "offset"]).drop_duplicates("group_id", keep="last")
        for group, *commit in zip(latest["group_id"], latest["commit_us"].tolist(), latest["offset"].tolist(),
                                  strict=True):
            held = self._commits.getValue((group,))
            if held is None or tuple(held) < tuple(commit):
                self._commits.updateValue((group,), tuple(commit))

    def _report(self, topic: str, partition: int) -> Iterator[pd.DataFrame]:
        sizes = {block[0]: tuple(size) for block, size in self._sizes.iterator()}
        end = max((last for _, last in sizes.values()), default=None)
        tails: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        found = []
        for (group,), (commit_us, committed) in list(self._commits.iterator()):
            own = committed // OFFSET_BLOCK
            behind = sum(n for block, (n, _) in sizes.items() if block > own)
            if own in sizes:
                if own not in tails:
                    tails[own] = tuple(map(np.array, self._ranges.getValue((own,))))
                first, last = tails[own]
                behind += int(np.maximum(0, last - np.maximum(first, committed) + 1).sum())
            found.append((group, topic, partition, committed, commit_us, end if end is None else end + 1,
                          end if end is None else end + 1 - committed, behind))
        if found:
            columns = [f.split()[0] for f in _LAG_ROWS.split(", ")]
            yield pd.DataFrame(found, columns=columns).astype({"log_end_offset": "Int64", "lag": "Int64"})

    def close(self) -> None:
        pass


def lag_updates(commits: DataFrame, topics: dict[str, DataFrame]) -> DataFrame:
    """Streaming lag of every group on the partitions that a micro-batch touches."""
    ship_library_for_streams(commits.sparkSession)
    events = commits.select("topic", "partition", F.col("committed_offset").alias("offset"), "group_id",
                            F.unix_micros("commit_ts").alias("commit_us"))
    for name, stream in topics.items():
        events = events.unionByName(stream.select(
            F.lit(name).alias("topic"), "partition", "offset", F.lit(None).cast("string").alias("group_id"),
            F.lit(0).cast("long").alias("commit_us")))
    return (events.groupBy("topic", "partition")
            .transformWithStateInPandas(_PartitionLag(), _LAG_ROWS, "update", "none")
            .withColumn("commit_ts", F.timestamp_micros("commit_us")))


def start_lag_monitor(commits: DataFrame, topics: dict[str, DataFrame], out_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Write changed lags to ``out_dir/batch_id=N``; ``topics`` maps topic names to their streams."""
    writer = lag_updates(commits, topics).writeStream.outputMode("update").foreachBatch(batch_writer(out_dir))
    return run_until_caught_up(writer, checkpoint, available_now)


def current_lag(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last written lag of each group, topic and partition."""
    values = ["committed_offset", "commit_ts", "log_end_offset", "lag", "records_behind"]
    latest = spark.read.parquet(out_dir).groupBy("group_id", "topic", "partition").agg(
        F.max_by(F.struct(*values), "batch_id").alias("_last"))
    return latest.select("group_id", "topic", "partition", "_last.*")
