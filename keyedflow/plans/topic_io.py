"""Moving records between topics: decode, publish, read back.

* decode a landed topic into typed records (one row per record);
* publish keyed records to a topic folder with a fixed number of partitions,
  equal keys to one partition and dense offsets per partition;
* append each day's arrivals to a topic that already holds records;
* round trip: publish, read back from the earliest offsets as a new consumer
  group, and commit the reader's positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.event_time import with_stream_time
from keyedflow.session import job_dir
from keyedflow.sources.files import list_names
from keyedflow.sources.tables import read_topic_table
from keyedflow.sources.topics import (
    append_batch,
    decode_topic,
    decoded,
    distinct_records,
    publish,
    read_published,
    reader_positions,
    write_topic,
)

SOURCE_TOPIC = "org_pkc_topic"
PUBLISH_PARTITIONS = 6
APPENDED_SCHEMA = "batch int, key string, value string, timestamp timestamp, partition int, offset long"
DAY_MS = 24 * 60 * 60 * 1000


def publish_records(raw: DataFrame, partitions: int = PUBLISH_PARTITIONS) -> DataFrame:
    """Decoded records published to ``partitions`` partitions: key, value, timestamp, partition, offset."""
    recs = decoded(raw).select("key", "value", "timestamp", "partition", "offset")
    return publish(recs, partitions)


def round_trip_input(raw: DataFrame) -> DataFrame:
    """Records with key and value as bytes, unchanged: key, value, timestamp, partition, offset."""
    return distinct_records(raw, ["key", "value", "timestamp", "partition", "offset"])


def append_daily(records: DataFrame, path: str, partitions: int = PUBLISH_PARTITIONS) -> None:
    """Append the records to the topic at ``path``, one batch for each UTC day of arrival.

    A record arrives when its partition's stream time stands at the greatest timestamp
    so far. Batches are numbered by days since 1970.
    """
    spark = records.sparkSession
    timed = with_stream_time(records, by=("partition",), inclusive=True)
    day = F.floor(F.col("stream_time_ms") / F.lit(DAY_MS)).cast("int")
    staged = job_dir(spark, "arrivals")
    (timed.select("key", "value", "timestamp", "partition", "offset", day.alias("day"))
     .write.partitionBy("day").parquet(staged))
    for number in sorted(int(name[4:]) for name in list_names(spark, staged) if name.startswith("day=")):
        append_batch(spark, spark.read.parquet(f"{staged}/day={number}"), path, number, partitions)


def decode_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the text topic and write the typed records to a table."""
    path = job_dir(spark, "decoded_topic")
    decode_topic(read_topic_table(spark, tables_dir, "word_topic")) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the decoded org-to-pkc records to a topic folder partitioned by target partition."""
    path = job_dir(spark, "published_topic")
    write_topic(publish_records(read_topic_table(spark, tables_dir, SOURCE_TOPIC)), path)
    return spark.read.parquet(path).select("key", "value", "timestamp", "partition", "offset")


def topic_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the topic's records to a new topic, read it back from the start, commit."""
    base = job_dir(spark, "round_trip")
    published = publish(round_trip_input(read_topic_table(spark, tables_dir, SOURCE_TOPIC)),
                        PUBLISH_PARTITIONS)
    write_topic(published, f"{base}/topic")
    read = read_published(spark, f"{base}/topic").select(
        "key", "value", "timestamp", "partition", "offset")
    reader_positions(read, "round-trip-reader", "round_trip") \
        .write.mode("overwrite").parquet(f"{base}/commits")
    return read.select("key", "value", "timestamp", F.col("partition").cast("int"), "offset")


def append_to_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the decoded org-to-pkc records day by day to one topic and read all of it."""
    path = job_dir(spark, "appended_topic")
    append_daily(decoded(read_topic_table(spark, tables_dir, SOURCE_TOPIC)), path)
    return spark.read.schema(APPENDED_SCHEMA).parquet(f"{path}/records").select(
        F.date_from_unix_date("batch").alias("batch"), "key", "value", "timestamp", "partition", "offset")
