"""Five-minute interval join of env-to-lkc records with org-to-env records.

Org-to-env records are swapped so both sides are keyed by env; every pair with
an equal env whose timestamps differ by at most five minutes (both bounds
inclusive) is emitted as ``lkc: org`` keyed by env, stamped with the later of
the two timestamps. Producer retries are distinct records and multiply pairs;
the batch form drops nothing for lateness.

Also here: per org, the lkcs it was linked to; the records of both inputs that
come too late for the join's retention (window plus grace); and those that find
no partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.text import epoch_millis, from_millis, join_label, render_list
from keyedflow.operators.aggregates import collect_distinct_ordered
from keyedflow.operators.event_time import late_records
from keyedflow.operators.joins import interval_join
from keyedflow.operators.scan import running_agg
from keyedflow.session import job_dir, materialize
from keyedflow.sources.tables import read_topic_table
from keyedflow.sources.topics import decoded, distinct_records

ENV_LKC_TOPIC = "env_lkc_topic"
ORG_ENV_TOPIC = "org_env_topic"

JOIN_WINDOW_MS = 5 * 60 * 1000
# How long the join keeps records, and its grace: 24 hours less the window on both sides.
JOIN_RETENTION_MS = 24 * 60 * 60 * 1000
JOIN_GRACE_MS = JOIN_RETENTION_MS - 2 * JOIN_WINDOW_MS
# Length of the time chunks in which an env's nearest records are searched in parallel.
NEAREST_CHUNK_MS = 60 * 60 * 1000
PAIR_ORDER = ["ts_ms", "lkc_partition", "lkc_offset", "org_partition", "org_offset"]


def lkc_side(raw: DataFrame) -> DataFrame:
    """env, lkc, lkc_partition, lkc_offset, lkc_ts_ms from the env-to-lkc topic."""
    recs = decoded(raw, keep_negative=False)
    return recs.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        F.col("key").alias("env"), F.col("value").alias("lkc"),
        F.col("partition").alias("lkc_partition"), F.col("offset").alias("lkc_offset"),
        F.col("ts_ms").alias("lkc_ts_ms"))


def org_side(raw: DataFrame) -> DataFrame:
    """org-to-env records swapped to env: org_env, org, org_partition, org_offset, org_ts_ms."""
    recs = decoded(raw, keep_negative=False)
    return recs.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        F.col("value").alias("org_env"), F.col("key").alias("org"),
        F.col("partition").alias("org_partition"), F.col("offset").alias("org_offset"),
        F.col("ts_ms").alias("org_ts_ms"))


def link_pairs(lkcs: DataFrame, orgs: DataFrame, within_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """All matching pairs with env, lkc, org, ts_ms and both record positions."""
    pairs = interval_join(lkcs, orgs, within_ms, left_key="env", right_key="org_env",
                          left_ts="lkc_ts_ms", right_ts="org_ts_ms")
    return pairs.select("env", "lkc", "org",
                        F.greatest("lkc_ts_ms", "org_ts_ms").alias("ts_ms"),
                        "lkc_partition", "lkc_offset", "org_partition", "org_offset")


def link_streams(lkcs: DataFrame, orgs: DataFrame, within_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """env, value ('lkc: org'), ts, lkc_partition, lkc_offset, org_partition, org_offset."""
    pairs = link_pairs(lkcs, orgs, within_ms)
    return pairs.select("env", join_label("lkc", "org").alias("value"),
                        from_millis("ts_ms").alias("ts"),
                        "lkc_partition", "lkc_offset", "org_partition", "org_offset")


def org_lkc_reach(lkcs: DataFrame, orgs: DataFrame, within_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """org, lkcs (distinct, in first-linked order, rendered), pairs (count)."""
    pairs = link_pairs(lkcs, orgs, within_ms)
    lists = collect_distinct_ordered(pairs, key="org", value="lkc", order=PAIR_ORDER,
                                     out="_lkcs")
    counts = pairs.groupBy("org").agg(F.count(F.lit(1)).alias("pairs"))
    return lists.join(counts, "org").select("org", render_list("_lkcs").alias("lkcs"), "pairs")


def join_late_records(raws: dict[str, DataFrame],
                      retention_ms: int = JOIN_RETENTION_MS) -> DataFrame:
    """Records too late for the join: timestamp below stream time minus retention.

    ``raws`` maps a table name to its landed rows. Columns: topic, partition,
    offset, timestamp, stream_time, lateness_ms.
    """
    parts = []
    for raw in raws.values():
        recs = distinct_records(raw, ["topic", "partition", "offset", "timestamp"])
        recs = materialize(recs.withColumn("ts_ms", epoch_millis("timestamp"))
                           .where(F.col("ts_ms") >= 0))
        parts.append(late_records(recs, grace_ms=retention_ms))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("topic", "partition", "offset", "timestamp", "stream_time", "lateness_ms")


def unlinked_records(env_lkcs: DataFrame, org_envs: DataFrame,
                     within_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Records of either topic without a partner, and the distance of the nearest candidate.

    Columns: topic, partition, offset, env, timestamp, nearest_gap_ms (null if the other
    topic never names the env). Each env's distinct times are scanned once forwards and
    once backwards for each side, so no pairs are built.
    """
    def side(raw: DataFrame, env: str, name: str) -> DataFrame:
        recs = decoded(raw, keep_negative=False).where(F.col("key").isNotNull() & F.col("value").isNotNull())
        return recs.select("topic", "partition", "offset", F.col(env).alias("env"), "timestamp", "ts_ms",
                           F.lit(name).alias("_side"))

    recs = materialize(side(env_lkcs, "key", "lkc").unionByName(side(org_envs, "value", "org")))
    chunk = F.floor(F.col("ts_ms") / F.lit(NEAREST_CHUNK_MS))
    times = recs.groupBy("env", "ts_ms").agg(*[
        F.max(F.when(F.col("_side") == name, F.col("ts_ms"))).alias(f"_{name}") for name in ("lkc", "org")])
    times = times.select("*", chunk.alias("_chunk"), (-F.col("ts_ms")).alias("_back"), (-chunk).alias("_back_chunk"))
    for name in ("lkc", "org"):
        times = running_agg(times, by=["env"], order=["ts_ms"], chunk="_chunk", value=f"_{name}",
                            kind="max", out=f"_{name}_before")
        times = running_agg(times, by=["env"], order=["_back"], chunk="_back_chunk", value=f"_{name}",
                            kind="min", out=f"_{name}_after")

    def gap(name: str) -> Column:
        return F.least(F.col("ts_ms") - F.col(f"_{name}_before"), F.col(f"_{name}_after") - F.col("ts_ms"))

    near = times.select("env", "ts_ms", gap("lkc").alias("_to_lkc"), gap("org").alias("_to_org"))
    nearest = F.when(F.col("_side") == "lkc", F.col("_to_org")).otherwise(F.col("_to_lkc"))
    return (recs.join(near, ["env", "ts_ms"]).withColumn("nearest_gap_ms", nearest)
            .where(F.col("nearest_gap_ms").isNull() | (F.col("nearest_gap_ms") > within_ms))
            .select("topic", "partition", "offset", "env", "timestamp", "nearest_gap_ms"))


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (lkc_side(read_topic_table(spark, tables_dir, ENV_LKC_TOPIC)),
            org_side(read_topic_table(spark, tables_dir, ORG_ENV_TOPIC)))


def link_streams_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join both topics and write the pairs to an output table keyed by env."""
    path = job_dir(spark, "org_to_lkc")
    link_streams(*_sides(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def org_lkc_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return org_lkc_reach(*_sides(spark, tables_dir))


def join_late_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_late_records({name: read_topic_table(spark, tables_dir, name)
                              for name in (ORG_ENV_TOPIC, ENV_LKC_TOPIC)})


def unlinked_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unlinked_records(read_topic_table(spark, tables_dir, ENV_LKC_TOPIC),
                            read_topic_table(spark, tables_dir, ORG_ENV_TOPIC))
