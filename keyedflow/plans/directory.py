"""Where things are and were, from id topics read as tables.

* the directory of environments: each env's org and lkc, and the org's pkc;
* the history of each org: its stays on a pkc, one after the other;
* the org and pkc behind each lkc report, at the time of the report;
* how many orgs each pkc hosted at the end of each day.

Records are distinct (partition, offset) rows, decoded; records with a null key or
a negative timestamp are skipped. The latest record is the last one in
(timestamp, partition, offset) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.operators.changelog import latest_by_key
from keyedflow.operators.joins import asof_join
from keyedflow.operators.scan import previous_row, running_agg
from keyedflow.plans.inverted_index import ORDER, PAIR_TOPIC, latest_pkc_per_org
from keyedflow.session import materialize
from keyedflow.sources.tables import read_topic_table
from keyedflow.sources.topics import decoded

# Records and stays per chunk when one org's history is read in parallel.
HISTORY_CHUNK_MS = 24 * 60 * 60 * 1000
STAY_CHUNK = 1 << 16

DAY_MS = 24 * 60 * 60 * 1000


def _keyed(raw: DataFrame) -> DataFrame:
    return decoded(raw, keep_negative=False).where(F.col("key").isNotNull())


def env_directory(org_envs: DataFrame, env_lkcs: DataFrame, org_pkcs: DataFrame) -> DataFrame:
    """env, org, lkc, pkc of every env that has an org or an lkc.

    An env belongs to the org that named it last. A null value takes an env's lkc
    or an org's pkc away.
    """
    owners = latest_by_key(_keyed(org_envs).where(F.col("value").isNotNull()), key="value",
                           order=ORDER, cols=["key"]).select(F.col("value").alias("env"), F.col("key").alias("org"))
    lkcs = latest_by_key(_keyed(env_lkcs), key="key", order=ORDER, cols=["value"]).where(
        F.col("value").isNotNull()).select(F.col("key").alias("env"), F.col("value").alias("lkc"))
    pkcs = latest_pkc_per_org(org_pkcs).select("org", "pkc")
    return owners.join(lkcs, "env", "full").join(pkcs, "org", "left").select("env", "org", "lkc", "pkc")


def org_pkc_history(raw: DataFrame) -> DataFrame:
    """One row per stay of an org on a pkc: org, pkc, from_ts, to_ts, partition, offset, records.

    A stay lasts until the org's first record with another pkc or with none, whose
    time is ``to_ts``. ``partition`` and ``offset`` are those of its first record.
    """
    recs = _keyed(raw).select(F.col("key").alias("org"), F.col("value").alias("pkc"), *ORDER,
                              F.floor(F.col("ts_ms") / F.lit(HISTORY_CHUNK_MS)).alias("_chunk"))
    before = previous_row(recs, by=["org"], order=ORDER, chunk="_chunk", cols=["pkc"], out="_before",
                          keep_part=True)
    moved = F.col("_before").isNull() | ~F.col("pkc").eqNullSafe(F.col("_before.pkc"))
    numbered = running_agg(before.withColumn("_moved", moved.cast("int")), by=["org"], order=ORDER,
                           chunk="_chunk", value="_moved", kind="sum", out="_stay")
    first = F.min(F.struct(*ORDER)).alias("_first")
    stays = materialize(
        numbered.groupBy("org", "_stay").agg(first, F.first("pkc").alias("pkc"), F.count(F.lit(1)).alias("records"))
        .select("org", "pkc", "_first.*", "records", (-F.col("_stay")).alias("_back"),
                F.floor(-F.col("_stay") / F.lit(STAY_CHUNK)).alias("_chunk")))
    # Read backwards, the previous stay is the one that followed.
    ended = previous_row(stays, by=["org"], order=["_back"], chunk="_chunk", cols=["timestamp"], out="_next")
    return ended.where(F.col("pkc").isNotNull()).select(
        "org", "pkc", F.col("timestamp").alias("from_ts"), F.col("_next.timestamp").alias("to_ts"),
        "partition", "offset", "records")


def attribute_lkc_reports(env_lkcs: DataFrame, org_envs: DataFrame, org_pkcs: DataFrame) -> DataFrame:
    """partition, offset, timestamp, env, lkc, org, pkc: who was behind each lkc report.

    ``org`` is the one that had named the env last when the report was made, and
    ``pkc`` where that org ran then. Either is null if nothing was known, and the
    pkc also if the org had been taken off it. Later records change nothing.
    """
    reports = _keyed(env_lkcs).where(F.col("value").isNotNull()).select(
        *ORDER, F.col("key").alias("env"), F.col("value").alias("lkc"))
    owners = _keyed(org_envs).select(*ORDER, F.col("value").alias("env"), F.col("key").alias("org"))
    places = _keyed(org_pkcs).select(*ORDER, F.col("key").alias("org"), F.col("value").alias("pkc"))
    owned = asof_join(reports, owners, by="env", order=ORDER, cols=["org"], out="_owner").select(
        *reports.columns, "_owner.org")
    placed = asof_join(owned, places, by="org", order=ORDER, cols=["pkc"], out="_place")
    return placed.select("partition", "offset", "timestamp", "env", "lkc", "org", "_place.pkc")


def pkc_occupancy_daily(raw: DataFrame) -> DataFrame:
    """day, pkc, orgs, arrived, departed: orgs on each pkc at each day's end, and the change.

    Days are the UTC days that have records. An org is where its last record up to
    the day's end puts it. A pkc has a row for each day on which it hosts or loses
    an org, also without records of its own.

    Records are first reduced to one row per org and day, so no org or pkc has more
    rows to scan than there are days.
    """
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / F.lit(DAY_MS)).cast("int"))
    ends = materialize(_keyed(raw).groupBy(F.col("key").alias("org"), day.alias("day"))
                       .agg(F.max(F.struct(*ORDER, "value")).alias("_last"))
                       .select("org", "day", F.col("_last.value").alias("pkc")))
    days = ends.select("day").distinct().withColumn("day_no", F.row_number().over(Window.orderBy("day")))
    moves = ends.withColumn("_from", F.lag("pkc").over(Window.partitionBy("org").orderBy("day"))).where(
        ~F.col("pkc").eqNullSafe(F.col("_from")))
    sides = F.array(F.struct("pkc", F.lit(1).alias("arrived"), F.lit(0).alias("departed")),
                    F.struct(F.col("_from").alias("pkc"), F.lit(0).alias("arrived"), F.lit(1).alias("departed")))
    changes = (moves.select("day", F.inline(sides)).where(F.col("pkc").isNotNull()).groupBy("pkc", "day")
               .agg(F.sum("arrived").alias("arrived"), F.sum("departed").alias("departed")).join(days, "day"))
    by_pkc = Window.partitionBy("pkc").orderBy("day_no")
    last_day = days.select(F.max("day_no")).scalar()
    counted = changes.select(
        "pkc", "arrived", "departed", F.col("day_no").alias("_changed"),
        F.sum(F.col("arrived") - F.col("departed")).over(by_pkc).alias("orgs"),
        F.lead("day_no").over(by_pkc).alias("_next"))
    daily = counted.withColumn("day_no", F.explode(F.sequence(
        F.col("_changed"), F.coalesce(F.col("_next") - 1, last_day))))
    changed = F.col("day_no") == F.col("_changed")
    return (daily.where((F.col("orgs") > 0) | changed).join(days, "day_no")
            .select("day", "pkc", "orgs", F.when(changed, F.col("arrived")).otherwise(0).alias("arrived"),
                    F.when(changed, F.col("departed")).otherwise(0).alias("departed")))


def env_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env_directory(*[read_topic_table(spark, tables_dir, name)
                           for name in ("org_env_topic", "env_lkc_topic", PAIR_TOPIC)])


def org_pkc_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return org_pkc_history(read_topic_table(spark, tables_dir, PAIR_TOPIC))


def attribute_lkc_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribute_lkc_reports(*[read_topic_table(spark, tables_dir, name)
                                   for name in ("env_lkc_topic", "org_env_topic", PAIR_TOPIC)])


def pkc_occupancy_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pkc_occupancy_daily(read_topic_table(spark, tables_dir, PAIR_TOPIC))
