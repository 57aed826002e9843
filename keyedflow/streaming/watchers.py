"""Topics watched continuously with user code: silent feeds and flapping orgs.

Both are small examples of the hooks in ``keyedflow.streaming.keyed``: a keyed
processor with a store and a stream-time callback, and an ordered fold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyedflow.functions.text import utf8_text
from keyedflow.operators.stateful import KeyedProcessor, Record
from keyedflow.streaming.common import batch_writer, distinct_stream_records, run_until_caught_up, with_ts_ms
from keyedflow.streaming.inverted_index import accepted_pairs
from keyedflow.streaming.keyed import fold_by_key_stream, process_keyed_stream

SILENCE_MS = 24 * 3600 * 1000
_EPOCH = dt.datetime.fromtimestamp(0, dt.timezone.utc)

ALARM_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("feed", T.StringType()),
    T.StructField("last_offset", T.LongType()), T.StructField("last_seen", T.TimestampType()),
    T.StructField("raised_at", T.TimestampType())])

MOVES_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("org", T.StringType()),
    T.StructField("pkc", T.StringType()), T.StructField("records", T.LongType()),
    T.StructField("moves", T.LongType())])
MOVES_STATE = "struct<pkc: string, records: bigint, moves: bigint>"


class SilentFeeds(KeyedProcessor):
    """Raises an alarm once a feed of the partition has been silent for ``SILENCE_MS`` of stream time.

    The store holds, for each feed without an open alarm, the offset of its last
    record and the stream time at which it came. As stream time never falls, the
    feeds stay in the order in which they fall silent.
    """

    def init(self, key: Any, store: dict) -> None:
        super().init(key, store)
        self._waiting = dict(sorted(store.items(), key=lambda e: (e[1][1], e[1][0])))

    def _alarm(self, feed: str) -> Record:
        offset, seen = self._waiting.pop(feed)
        del self.store[feed]
        return {"partition": self.key, "feed": feed, "last_offset": offset,
                "last_seen": _EPOCH + dt.timedelta(milliseconds=seen),
                "raised_at": _EPOCH + dt.timedelta(milliseconds=self.stream_time_ms)}

    def process(self, record: Record) -> Iterable[Record]:
        feed, now = record["feed"], self.stream_time_ms
        if feed is None:
            return
        if feed in self._waiting and now >= self._waiting[feed][1] + SILENCE_MS:
            yield self._alarm(feed)
        self._waiting.pop(feed, None)
        self._waiting[feed] = self.store[feed] = [record["offset"], now]

    def on_stream_time(self, stream_time_ms: int) -> Iterable[Record]:
        while self._waiting:
            feed, (_, seen) = next(iter(self._waiting.items()))
            if stream_time_ms < seen + SILENCE_MS:
                return
            yield self._alarm(feed)


def feed_records(recs: DataFrame) -> DataFrame:
    """Records with the feed that sent them; null for records without one, which still move stream time."""
    return with_ts_ms(recs).where("ts_ms >= 0").select("partition", "offset", "ts_ms", utf8_text("key").alias("feed"))


def start_silent_feeds(stream: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append an alarm to ``out_dir`` for each feed of a partition that falls silent for a day."""
    recs = feed_records(distinct_stream_records(stream, ["partition", "offset", "timestamp", "key"]))
    alarms = process_keyed_stream(recs, key="partition", order=["offset"], ts_ms="ts_ms", make_processor=SilentFeeds,
                                  schema=ALARM_SCHEMA, store_types=("string", "array<bigint>"), interval_ms=1)
    writer = alarms.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return run_until_caught_up(writer, checkpoint, available_now)


def no_moves() -> tuple[None, int, int]:
    return None, 0, 0


def count_move(acc: tuple[str | None, int, int], record: Record) -> tuple[str, int, int]:
    """Last pkc, records and moves after one more record of an org."""
    pkc, records, moves = acc
    return record["pkc"], records + 1, moves + (pkc is not None and pkc != record["pkc"])


def moves_row(key: tuple[int, str], acc: tuple[str, int, int]) -> Record:
    return dict(zip(MOVES_SCHEMA.fieldNames(), (*key, *acc), strict=True))


def start_flapping_orgs(stream: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Count how often each org moves between pkcs; changed counts go to ``out_dir/batch_id=N``."""
    counts = fold_by_key_stream(accepted_pairs(stream), keys=["partition", "org"], order=["offset"], init=no_moves,
                                step=count_move, finish=moves_row, schema=MOVES_SCHEMA, state_type=MOVES_STATE)
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir))
    return run_until_caught_up(writer, checkpoint, available_now)


def current_moves(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last written counts of every org in every partition."""
    last = F.max_by(F.struct("pkc", "records", "moves"), "batch_id").alias("_last")
    return (spark.read.parquet(out_dir).groupBy("partition", "org").agg(last)
            .select("partition", "org", "_last.*"))
