"""Health of landed topics: lateness, record problems, partition stats, skew.

These reports read the raw landed rows of any number of topic tables and
describe what the keyed jobs will meet: out-of-order records, repeats, null
and undecodable ids, negative producer times, producer retries and hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.text import epoch_millis, utf8_text
from keyedflow.operators.event_time import OFFSET_CHUNK, late_records
from keyedflow.operators.scan import previous_row
from keyedflow.session import job_dir, materialize
from keyedflow.sources.tables import TOPIC_TABLES, read_topic_table
from keyedflow.sources.topics import distinct_records, records_with_copies

ISSUES = ["null_key", "null_value", "invalid_utf8_key", "invalid_utf8_value",
          "negative_timestamp", "repeated_delivery"]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def topic_late_records(raw: DataFrame, grace_ms: int = 0) -> DataFrame:
    """Out-of-order records of one topic: timestamp behind the partition's stream time.

    Records with a negative timestamp are left out and do not move stream time.
    Columns: topic, partition, offset, timestamp, stream_time, lateness_ms.
    """
    recs = distinct_records(raw, ["topic", "partition", "offset", "timestamp"])
    recs = materialize(recs.withColumn("ts_ms", epoch_millis("timestamp"))
                       .where(F.col("ts_ms") >= 0))
    return late_records(recs, grace_ms=grace_ms).select(
        "topic", "partition", "offset", "timestamp", "stream_time", "lateness_ms")


def late_records_report(raws: list[DataFrame]) -> DataFrame:
    return _union([topic_late_records(r) for r in raws])


def partition_stats(raw: DataFrame) -> DataFrame:
    """One row per (topic, partition) with counts of rows, records, gaps, nulls and lateness."""
    flags = raw.select("topic", "partition", "offset", "timestamp",
                       F.col("key").isNull().alias("key_null"),
                       F.col("value").isNull().alias("value_null"))
    recs = materialize(records_with_copies(flags, ["timestamp", "key_null", "value_null"]))
    ts_ms = epoch_millis("timestamp")
    valid_ts = F.when(ts_ms >= 0, F.col("timestamp"))
    stats = recs.groupBy("topic", "partition").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("key_null"), 1)).cast("long").alias("null_keys"),
        F.count(F.when(F.col("value_null"), 1)).cast("long").alias("null_values"),
        F.count(F.when(ts_ms < 0, 1)).cast("long").alias("negative_ts"),
        F.min(valid_ts).alias("min_ts"), F.max(valid_ts).alias("max_ts"))
    timed = (recs.select("topic", "partition", "offset", "timestamp", ts_ms.alias("ts_ms"))
             .where(F.col("ts_ms") >= 0))
    late = late_records(timed).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).cast("long").alias("late"))
    return (stats.join(late, ["topic", "partition"], "left")
            .select("topic", "partition", "rows", "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
                    .alias("missing_offsets"),
                    "null_keys", "null_values", "negative_ts", "min_ts", "max_ts",
                    F.coalesce(F.col("late"), F.lit(0)).cast("long").alias("late")))


def topic_partition_stats(raws: list[DataFrame]) -> DataFrame:
    return _union([partition_stats(r) for r in raws])


def _not_utf8(col: str) -> Column:
    return F.col(col).isNotNull() & ~F.is_valid_utf8(F.col(col).cast("string"))


def flag_records(raw: DataFrame) -> DataFrame:
    """Distinct records with ``issues``, the list of problems found (maybe empty)."""
    recs = records_with_copies(raw, ["key", "value", "timestamp", "timestamp_type", "headers"])
    checks = [
        F.when(F.col("key").isNull(), F.lit("null_key")),
        F.when(F.col("value").isNull(), F.lit("null_value")),
        F.when(_not_utf8("key"), F.lit("invalid_utf8_key")),
        F.when(_not_utf8("value"), F.lit("invalid_utf8_value")),
        F.when(epoch_millis("timestamp") < 0, F.lit("negative_timestamp")),
        F.when(F.col("copies") > 1, F.lit("repeated_delivery")),
    ]
    return recs.withColumn("issues", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    """topic, partition, offset, issue: one row per record problem."""
    return flagged.select("topic", "partition", "offset", F.explode("issues").alias("issue"))


def clean_records(flagged: DataFrame) -> DataFrame:
    """Records without any problem, with the landed columns."""
    return flagged.where(F.size("issues") == 0).drop("issues", "copies")


def drop_retry_duplicates(raw: DataFrame, offset_chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Remove producer retries: a record equal in key, value and time to its predecessor.

    The predecessor is the record at the next smaller offset present in the
    partition. Runs of retries keep their first record. Columns: partition,
    offset, key, value (decoded), timestamp.
    """
    recs = distinct_records(raw, ["partition", "offset", "key", "value", "timestamp"])
    recs = materialize(recs.withColumn("_chunk", F.floor(F.col("offset") / F.lit(offset_chunk))))
    with_prev = previous_row(recs, by=["partition"], order=["offset"], chunk="_chunk",
                             cols=["key", "value", "timestamp"], out="_prev")
    retry = (F.col("_prev").isNotNull()
             & F.col("_prev.key").eqNullSafe(F.col("key"))
             & F.col("_prev.value").eqNullSafe(F.col("value"))
             & (F.col("_prev.timestamp") == F.col("timestamp")))
    kept = with_prev.where(~retry)
    return kept.select("partition", "offset", utf8_text("key").alias("key"),
                       utf8_text("value").alias("value"), "timestamp")


def top_keys(raw: DataFrame, n: int = 10) -> DataFrame:
    """topic, rank, key, records, share for the ``n`` keys with the most records.

    Per-key counts keep only the top ``n`` per topic; Spark applies that limit
    per task before the shuffle that ranks them.
    """
    recs = distinct_records(raw, ["topic", "partition", "offset", "key"])
    recs = recs.withColumn("key", utf8_text("key"))
    per_key = recs.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("_total"))
    w = Window.partitionBy("topic").orderBy(F.desc("records"), F.asc("key"))
    ranked = (per_key.where(F.col("key").isNotNull())
              .withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= n))
    return ranked.join(totals, "topic").select(
        "topic", F.col("rank").cast("int").alias("rank"), "key",
        F.col("records").cast("long").alias("records"),
        (F.col("records") / F.col("_total")).alias("share"))


def top_keys_per_topic(raws: list[DataFrame], n: int = 10) -> DataFrame:
    return _union([top_keys(r, n) for r in raws])


def _raws(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_topic_table(spark, tables_dir, name) for name in TOPIC_TABLES]


def late_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_records_report(_raws(spark, tables_dir))


def topic_partition_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_partition_stats(_raws(spark, tables_dir))


def quarantine_bad_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each topic's problems to a quarantine table and its clean records to a clean table."""
    base = job_dir(spark, "quarantine")
    for name, raw in zip(TOPIC_TABLES, _raws(spark, tables_dir)):
        flagged = flag_records(raw).persist()
        quarantine_rows(flagged).write.mode("overwrite").parquet(f"{base}/quarantine/{name}")
        clean_records(flagged).write.mode("overwrite").parquet(f"{base}/clean/{name}")
        flagged.unpersist()
    return spark.read.parquet(*[f"{base}/quarantine/{name}" for name in TOPIC_TABLES])


def drop_retry_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_retry_duplicates(read_topic_table(spark, tables_dir, "org_pkc_topic"))


def top_keys_per_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_keys_per_topic(_raws(spark, tables_dir))
