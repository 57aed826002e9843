"""The five-minute env join as a stream-stream join.

Both inputs carry a watermark of the join's grace (23 h 50 min by default),
and the join condition bounds the time difference, so Spark can drop join
state older than the watermark: state stays bounded however long the job
runs. Repeated deliveries are dropped within the watermark, which bounds
that state too (copies share their timestamp).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedflow.functions.text import join_label, utf8_text
from keyedflow.plans.link_streams import JOIN_GRACE_MS, JOIN_WINDOW_MS
from keyedflow.streaming.common import run_until_caught_up


def _side(stream: DataFrame, grace_ms: int) -> DataFrame:
    recs = (stream.select("key", "value", "partition", "offset", "timestamp")
            .withWatermark("timestamp", f"{grace_ms} milliseconds")
            .dropDuplicatesWithinWatermark(["partition", "offset"]))
    return recs.where((F.unix_millis("timestamp") >= 0) & F.col("key").isNotNull()
                      & F.col("value").isNotNull())


def link_stream(lkc_stream: DataFrame, org_stream: DataFrame,
                within_ms: int = JOIN_WINDOW_MS, grace_ms: int = JOIN_GRACE_MS) -> DataFrame:
    """Streaming pairs: env, value ('lkc: org'), ts and both record positions."""
    lkc = _side(lkc_stream, grace_ms).select(
        utf8_text("key").alias("env"), utf8_text("value").alias("lkc"),
        F.col("partition").alias("lkc_partition"), F.col("offset").alias("lkc_offset"),
        F.col("timestamp").alias("lkc_ts"))
    org = _side(org_stream, grace_ms).select(
        utf8_text("value").alias("org_env"), utf8_text("key").alias("org"),
        F.col("partition").alias("org_partition"), F.col("offset").alias("org_offset"),
        F.col("timestamp").alias("org_ts"))
    # Records are kept by env and time bucket, so a new one meets only those near it, not all of a busy env.
    lkc_ms, width = F.unix_millis("lkc_ts"), F.lit(within_ms)
    lkc = lkc.withColumn("_near", F.explode(F.sequence(
        F.floor((lkc_ms - width) / width), F.floor((lkc_ms + width) / width))))
    org = org.withColumn("_bucket", F.floor(F.unix_millis("org_ts") / width))
    window = F.expr(f"INTERVAL {within_ms} MILLISECONDS")
    cond = ((F.col("env") == F.col("org_env")) & (F.col("_near") == F.col("_bucket"))
            & (F.col("org_ts") >= F.col("lkc_ts") - window)
            & (F.col("org_ts") <= F.col("lkc_ts") + window))
    pairs = lkc.join(org, cond)
    return pairs.select("env", join_label("lkc", "org").alias("value"),
                        F.greatest("lkc_ts", "org_ts").alias("ts"),
                        "lkc_partition", "lkc_offset", "org_partition", "org_offset")


def start_link_stream(lkc_stream: DataFrame, org_stream: DataFrame, out_path: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append joined pairs to the table at ``out_path``."""
    writer = (link_stream(lkc_stream, org_stream).writeStream.outputMode("append")
              .format("parquet").option("path", out_path))
    return run_until_caught_up(writer, checkpoint, available_now)
