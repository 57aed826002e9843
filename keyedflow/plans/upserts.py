"""Stored tables maintained by merging daily batches instead of recomputing.

A stored table lives in a folder with three parts:

* ``versions/v=N``: the table after the N-th merge;
* ``positions/day=D/v=N``: the records of day D that merge N added, by topic
  partition and offset (for tables that must add each record once);
* ``log/``: one empty marker file ``D.R@N`` per merge: day D held R rows then,
  and version N came out.

A merge writes its version and positions, then its marker. A day whose row count
is in the log has nothing new and is skipped. If rows landed after their day was
merged, only records not merged yet are added, so late records are never lost
and copies never count twice. A merge that failed before its marker was written
is redone into the same folders.

Two tables are kept this way: word counts (a batch's counts are added) and the
inverted index (stored as the first occurrence of each (pkc, org) pair, so a
merge is a union and a minimum; the rendered lists follow from it).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.functions.text import render_list
from keyedflow.operators.aggregates import collect_distinct_ordered, first_occurrences
from keyedflow.plans.inverted_index import ORDER, org_pkc_records
from keyedflow.plans.word_count import text_records, word_tokens
from keyedflow.session import job_dir
from keyedflow.sources.files import list_names, touch
from keyedflow.sources.tables import read_topic_table

DAY_MS = 24 * 60 * 60 * 1000
RECORD_POSITION = ["partition", "offset"]


def applied_days(spark: SparkSession, table_dir: str) -> dict[str, tuple[int, int]]:
    """The last version that each merged day produced, and the rows the day held then."""
    log: dict[str, tuple[int, int]] = {}
    for name in list_names(spark, f"{table_dir}/log"):
        if "@" in name:
            batch, version = name.rsplit("@", 1)
            day, rows = batch.rsplit(".", 1)
            log[day] = max(log.get(day, (0, 0)), (int(version), int(rows)))
    return log


def current_version(spark: SparkSession, table_dir: str) -> int:
    """Version number of the stored table (0 when nothing was applied)."""
    return max((version for version, _ in applied_days(spark, table_dir).values()), default=0)


def read_version(spark: SparkSession, table_dir: str, version: int,
                 schema: T.StructType) -> DataFrame:
    if version == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/versions/v={version}")


def apply_days(spark: SparkSession, table_dir: str, batches_path: str,
               prepare: Callable[[DataFrame], DataFrame],
               merge: Callable[[DataFrame, DataFrame], DataFrame],
               schema: T.StructType, once: bool) -> int:
    """Merge every staged day that has rows the stored table has not seen.

    ``prepare`` turns a day's records into rows to merge. With ``once`` each
    record (partition, offset) is merged a single time; without it the merge
    itself must not mind seeing a record again. The log is listed once. Returns
    the version of the stored table after the last merge.
    """
    log = applied_days(spark, table_dir)
    version = max((v for v, _ in log.values()), default=0)
    for day, rows in staged_days(spark, batches_path):
        if day in log and log[day][1] == rows:
            continue
        records = read_batch(spark, batches_path, day)
        if once:
            records = records.dropDuplicates(RECORD_POSITION)
            seen = f"{table_dir}/positions/day={day}"
            if day in log:
                merged = spark.read.parquet(seen).where(F.col("v") <= version)
                records = records.join(merged, RECORD_POSITION, "left_anti")
            records.select(*RECORD_POSITION).write.mode("overwrite").parquet(f"{seen}/v={version + 1}")
        table = merge(read_version(spark, table_dir, version, schema), prepare(records))
        table.write.mode("overwrite").parquet(f"{table_dir}/versions/v={version + 1}")
        version += 1
        touch(spark, f"{table_dir}/log/{day}.{rows}@{version}")
    return version


def with_day(records: DataFrame, ts_ms: str = "ts_ms") -> DataFrame:
    """Add ``day``: the UTC calendar day of the record's timestamp."""
    return records.withColumn(
        "day", F.date_from_unix_date(F.floor(F.col(ts_ms) / F.lit(DAY_MS)).cast("int")))


COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                             T.StructField("count", T.LongType())])


def merge_counts(stored: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """New words are inserted, existing counts increased."""
    return (stored.unionByName(batch_counts).groupBy("word")
            .agg(F.sum("count").cast("long").alias("count")))


PAIR_SCHEMA = T.StructType([T.StructField("pkc", T.StringType()),
                            T.StructField("org", T.StringType()),
                            T.StructField("timestamp", T.TimestampType()),
                            T.StructField("partition", T.IntegerType()),
                            T.StructField("offset", T.LongType())])


def merge_pairs(stored: DataFrame, batch_pairs: DataFrame) -> DataFrame:
    """Pairs not yet stored are added; a pair keeps its earliest first record."""
    return first_occurrences(stored.unionByName(batch_pairs), "pkc", "org", ORDER) \
        .select(*PAIR_SCHEMA.fieldNames())


def render_index(pairs: DataFrame) -> DataFrame:
    """pkc, orgs from stored first occurrences."""
    lists = collect_distinct_ordered(pairs, key="pkc", value="org", order=ORDER, out="_orgs")
    return lists.select("pkc", render_list("_orgs").alias("orgs"))


def stage_daily_batches(records: DataFrame, path: str) -> None:
    """Land the records as daily batches: a folder partitioned by UTC day."""
    with_day(records).write.mode("overwrite").partitionBy("day").parquet(path)


def read_batch(spark: SparkSession, path: str, day: str) -> DataFrame:
    """One staged daily batch, read from its own folder."""
    return spark.read.parquet(f"{path}/day={day}")


def staged_days(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Each staged day and its number of rows, in order."""
    rows = spark.read.parquet(path).groupBy("day").count().orderBy("day").collect()
    return [(r["day"].isoformat(), r["count"]) for r in rows]


def _token_rows(records: DataFrame) -> DataFrame:
    """One row (word, 1) per token, merged in one aggregation."""
    return word_tokens(records.select("text")).select(
        F.col("token").alias("word"), F.lit(1).cast("long").alias("count"))


def word_count_upsert(spark: SparkSession, batches_path: str, table_dir: str) -> DataFrame:
    """Merge staged daily batches of text records into the stored word counts.

    The staged rows need partition, offset and text. Each merge is one
    aggregation over the stored counts and the day's new tokens.
    """
    version = apply_days(spark, table_dir, batches_path, _token_rows, merge_counts, COUNT_SCHEMA, once=True)
    return read_version(spark, table_dir, version, COUNT_SCHEMA)


def inverted_index_upsert(spark: SparkSession, batches_path: str, table_dir: str) -> DataFrame:
    """Merge staged daily batches of org-to-pkc records into the stored index."""
    version = apply_days(spark, table_dir, batches_path,
                         lambda records: records.select(*PAIR_SCHEMA.fieldNames()),
                         merge_pairs, PAIR_SCHEMA, once=False)
    return render_index(read_version(spark, table_dir, version, PAIR_SCHEMA))


def word_count_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the text topic as daily batches and merge them into a stored count table."""
    base = job_dir(spark, "word_counts_table")
    records = text_records(read_topic_table(spark, tables_dir, "word_topic"))
    stage_daily_batches(records.select(*RECORD_POSITION, "text", "ts_ms"), f"{base}/batches")
    return word_count_upsert(spark, f"{base}/batches", f"{base}/table")


def inverted_index_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the org-to-pkc topic as daily batches and merge them into a stored index."""
    base = job_dir(spark, "pkcs_to_orgs_table")
    records = org_pkc_records(read_topic_table(spark, tables_dir, "org_pkc_topic"))
    stage_daily_batches(records, f"{base}/batches")
    return inverted_index_upsert(spark, f"{base}/batches", f"{base}/table")
