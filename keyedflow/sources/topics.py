"""Topics landed as tables: reading, de-duplicating, decoding and publishing.

A landed topic has the columns of a streaming topic source: ``key`` and
``value`` as bytes, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestamp_type`` and optional ``headers``. A landing process may write a
record twice; copies agree in every column, so one row per
``(partition, offset)`` is the record.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from keyedflow.functions.text import (
    bytes_to_long,
    epoch_millis,
    long_to_bytes,
    utf8_bytes,
    utf8_text,
)
from keyedflow.operators.records import map_values, rekey
from keyedflow.operators.scan import running_agg
from keyedflow.streaming.tables import read_before, versions, write_version

HEADER_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))

RAW_TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("headers", HEADER_TYPE),
])

# Publish order of a topic: producer time, then source position.
PUBLISH_ORDER = ("timestamp", "partition", "offset")

# Time buckets used to spread running counts of one target partition over tasks.
PUBLISH_CHUNK_MS = 60_000


def _split_file_path(path: str) -> tuple[str, str | None]:
    """A folder and a file-name filter for ``path`` (a folder or one file)."""
    if path.endswith(".parquet") and not os.path.isdir(path):
        folder, name = path.rsplit("/", 1)
        return folder, name
    return path, None


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic with its fixed record schema."""
    return spark.read.schema(RAW_TOPIC_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic folder (or one file) as a stream with the fixed record schema."""
    return read_table_stream(spark, path, RAW_TOPIC_SCHEMA, max_files_per_trigger)


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Any Parquet table folder (or one file) as a stream with a fixed schema."""
    folder, name = _split_file_path(path)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_kafka_stream(spark: SparkSession, bootstrap: str, topic: str,
                      starting_offsets: str = "earliest",
                      options: dict[str, str] | None = None) -> DataFrame:
    """A live topic through the Kafka source; it yields the same record columns.

    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select("key", "value", "topic", "partition", "offset",
                                "timestamp", F.col("timestampType").alias("timestamp_type"))


def kafka_offsets(topic: str, partitions: int, positions: dict[int, int]) -> str:
    """Start positions of a batch read: committed offsets, the earliest where there are none."""
    return json.dumps({topic: {str(p): positions.get(p, -2) for p in range(partitions)}})


def read_kafka_batch(spark: SparkSession, bootstrap: str, topic: str, partitions: int, commits: DataFrame,
                     group_id: str, options: dict[str, str] | None = None) -> DataFrame:
    """A live topic from a group's latest committed offsets to its current end.

    ``commits`` is a commit log with ``group_id``, ``topic``, ``partition``,
    ``committed_offset`` and ``commit_ts``; the driver reads one row of it for
    each partition. Needs the Kafka connector on the classpath.
    """
    mine = commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    latest = mine.groupBy("partition").agg(
        F.max(F.struct("commit_ts", "committed_offset"))["committed_offset"].alias("offset"))
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("subscribe", topic)
            .option("startingOffsets", kafka_offsets(topic, partitions, dict(latest.collect())))
            .options(**(options or {})).load()
            .select("key", "value", "topic", "partition", "offset", "timestamp",
                    F.col("timestampType").alias("timestamp_type")))


def kafka_stream_writer(records: DataFrame, bootstrap: str, topic: str, output_mode: str = "append",
                        options: dict[str, str] | None = None) -> DataStreamWriter:
    """A sink that sends ``key`` and ``value`` of a stream or changelog to a live topic.

    Start it with ``keyedflow.streaming.common.run_until_caught_up``. After a
    failure the last micro-batch may be sent twice. Needs the Kafka connector on
    the classpath.
    """
    return (records.select("key", "value").writeStream.format("kafka").outputMode(output_mode)
            .option("kafka.bootstrap.servers", bootstrap).option("topic", topic).options(**(options or {})))


def write_kafka(records: DataFrame, bootstrap: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Send ``key`` and ``value`` of each record to a live topic, in batch.

    Needs the Kafka connector on the classpath.
    """
    (records.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
     .option("topic", topic).options(**(options or {})).save())


def distinct_records(raw: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per delivered record: landing copies of a (partition, offset) collapse.

    ``cols`` narrows the columns first, so that the shuffle that brings copies
    together carries only what the job reads.
    """
    df = raw.select(*cols) if cols else raw
    return df.dropDuplicates(["partition", "offset"])


def records_with_copies(raw: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct records with ``copies``, the number of landed rows of each.

    Columns: topic, partition, offset, copies and ``cols``.
    """
    firsts = [F.first(c).alias(c) for c in cols if c not in ("topic", "partition", "offset")]
    return raw.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), *firsts)


def with_millis(df: DataFrame, ts: str = "timestamp", out: str = "ts_ms") -> DataFrame:
    return df.withColumn(out, epoch_millis(ts))


def decoded(raw: DataFrame, keep_negative: bool = True) -> DataFrame:
    """Distinct records with key and value decoded as UTF-8 text.

    Columns: topic, partition, offset, timestamp, ts_ms, key, value.
    """
    recs = distinct_records(raw, ["key", "value", "topic", "partition", "offset", "timestamp"])
    out = recs.select("topic", "partition", "offset", "timestamp",
                      epoch_millis("timestamp").alias("ts_ms"),
                      utf8_text("key").alias("key"), utf8_text("value").alias("value"))
    if not keep_negative:
        out = out.where(F.col("ts_ms") >= 0)
    return out


def encode_records(records: DataFrame, value_type: str = "string") -> DataFrame:
    """Typed records back to wire form: key as UTF-8 bytes, value as bytes.

    ``value_type`` is ``string`` (UTF-8) or ``long`` (8 bytes, big-endian).
    Other columns are kept.
    """
    value = utf8_bytes("value") if value_type == "string" else long_to_bytes("value")
    return rekey(map_values(records, value), utf8_bytes("key"))


def decode_records(raw: DataFrame, value_type: str = "string") -> DataFrame:
    """Wire-form records to typed ones: key as text, value as text or a long."""
    value = utf8_text("value") if value_type == "string" else bytes_to_long("value")
    return rekey(map_values(raw, value), utf8_text("key"))


def decode_topic(raw: DataFrame) -> DataFrame:
    """Typed records: partition, offset, timestamp, key and value as text."""
    return decoded(raw).select("partition", "offset", "timestamp", "key", "value")


def assign_partitions(records: DataFrame, partitions: int, key: str = "key") -> DataFrame:
    """Target partition per record: equal keys share one; null keys spread by position."""
    spread = F.pmod(F.xxhash64(F.col("partition"), F.col("offset")), F.lit(partitions))
    by_key = F.pmod(F.xxhash64(F.col(key)), F.lit(partitions))
    return records.withColumn(
        "target_partition",
        F.when(F.col(key).isNull(), spread).otherwise(by_key).cast("int"))


def publish(records: DataFrame, partitions: int, key: str = "key",
            order: tuple[str, ...] = PUBLISH_ORDER,
            chunk_ms: int = PUBLISH_CHUNK_MS) -> DataFrame:
    """Assign each record a target partition and a dense offset 0..n-1 in it.

    Records are published in ``order`` (producer time first). The offset is a
    running count per target partition, computed in time buckets so that a hot
    partition is still spread over many tasks.

    Input needs ``key``, ``value``, ``timestamp``, ``partition``, ``offset``;
    output has ``key``, ``value``, ``timestamp``, ``partition``, ``offset`` in
    the new topic.
    """
    parted = assign_partitions(records, partitions, key)
    parted = parted.withColumn("_chunk", F.floor(epoch_millis("timestamp") / F.lit(chunk_ms)))
    parted = parted.withColumn("_one", F.lit(1))
    counted = running_agg(parted, by=["target_partition"], order=list(order),
                          chunk="_chunk", value="_one", kind="sum", out="_n")
    return counted.select(key, "value", "timestamp",
                          F.col("target_partition").alias("partition"),
                          (F.col("_n") - 1).cast("long").alias("offset"))


def write_topic(published: DataFrame, path: str, topic: str | None = None) -> None:
    """Write published records to a topic folder partitioned by partition number."""
    out = published
    if topic is not None:
        out = out.withColumn("topic", F.lit(topic))
    out.write.mode("overwrite").partitionBy("partition").parquet(path)


END_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("end", T.LongType())])


def append_batch(spark: SparkSession, records: DataFrame, path: str, batch: int, partitions: int) -> None:
    """Publish ``records`` after the last offsets of the topic at ``path``; older records stay as they are.

    Batch numbers must rise. The batch lands in ``records/batch=N``, and the topic's next
    offsets in ``ends/v=N``. The last batch may be given again, say after a failure: it is
    written anew into its own folder.
    """
    done = versions(spark, f"{path}/ends")
    if done and done[-1] > batch:
        raise ValueError(f"batch {batch} comes after batch {done[-1]}, which the topic already holds")
    # One row for each partition of the topic.
    ends = read_before(spark, f"{path}/ends", batch, END_SCHEMA)
    landed = f"{path}/records/batch={batch}"
    (publish(records, partitions).join(F.broadcast(ends), "partition", "left")
     .withColumn("offset", F.col("offset") + F.coalesce("end", F.lit(0))).drop("end")
     .write.mode("overwrite").parquet(landed))
    added = spark.read.parquet(landed).groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    write_version(ends.unionByName(added).groupBy("partition").agg(F.max("end").alias("end")).coalesce(1),
                  f"{path}/ends", batch)


def read_published(spark: SparkSession, path: str,
                   from_offsets: DataFrame | None = None) -> DataFrame:
    """Read a topic folder from its earliest offsets, or from committed positions.

    ``from_offsets`` has ``partition`` and ``offset`` (the next offset to read);
    partitions without a position are read from their earliest offset.
    """
    df = spark.read.parquet(path)
    if from_offsets is None:
        return df
    pos = from_offsets.select("partition", F.col("offset").alias("_from"))
    return (df.join(pos, "partition", "left")
            .where(F.col("_from").isNull() | (F.col("offset") >= F.col("_from")))
            .drop("_from"))


def reader_positions(read: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Offsets a reader commits after reading: one past the last offset read per partition."""
    return (read.groupBy("partition")
            .agg((F.max("offset") + 1).alias("committed_offset"))
            .select(F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"),
                    "partition", "committed_offset",
                    F.current_timestamp().alias("commit_ts")))
