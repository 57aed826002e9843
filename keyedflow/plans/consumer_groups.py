"""Consumer-group offsets: positions, lag, delay, rewinds and resuming a read.

The commit log has one row per offset commit of a group on a topic
partition. Identical rows count once. A group's position on a partition is the
offset of its latest commit: greatest ``commit_ts``, ties to the greater
offset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.text import epoch_millis, utf8_text
from keyedflow.operators.event_time import OFFSET_CHUNK, with_stream_time
from keyedflow.operators.records import drop_negative_time
from keyedflow.operators.scan import running_agg
from keyedflow.session import job_dir, materialize
from keyedflow.sources.tables import TOPIC_TABLES, read_table, read_topic_table
from keyedflow.sources.topics import distinct_records

COMMITS_TABLE = "offset_commits"

# Time buckets that spread one partition's commit history over tasks.
COMMIT_CHUNK_MS = 24 * 60 * 60 * 1000


POSITION_COLUMNS = ["group_id", "topic", "partition", "commit_ts", "committed_offset"]


def distinct_commits(commits: DataFrame) -> DataFrame:
    """Commit rows with identical rows once."""
    return commits.dropDuplicates()


def distinct_positions(commits: DataFrame) -> DataFrame:
    """Distinct (group, topic, partition, time, offset) commits.

    Latest positions and rewinds depend only on these columns, and repeats
    never change them, so the scan reads just these five.
    """
    return commits.select(*POSITION_COLUMNS).dropDuplicates()


def latest_commits(commits: DataFrame) -> DataFrame:
    """group_id, topic, partition, committed_offset, commit_ts of each latest commit."""
    latest = F.max_by(F.struct("committed_offset", "commit_ts"),
                      F.struct("commit_ts", "committed_offset")).alias("_l")
    return (commits.groupBy("group_id", "topic", "partition").agg(latest)
            .select("group_id", "topic", "partition",
                    F.col("_l.committed_offset").alias("committed_offset"),
                    F.col("_l.commit_ts").alias("commit_ts")))


def topic_offsets(raws: dict[str, DataFrame]) -> DataFrame:
    """Distinct (topic, partition, offset) of the landed topics, keyed by topic name."""
    parts = [distinct_records(raw, ["partition", "offset"]).withColumn("topic", F.lit(name))
             for name, raw in raws.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def consumer_lag(commits: DataFrame, offsets: DataFrame,
                 offset_chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Per (group, topic, partition): latest commit, log end, lag and records behind.

    ``records_behind`` counts distinct offsets at or above the committed
    offset. It is a suffix count over the partition's offsets: commits are
    merged into the offsets as markers and a running count from the top of
    the log is taken at each marker, computed in offset chunks.
    """
    latest = latest_commits(distinct_positions(commits))
    ends = offsets.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("log_end_offset"))
    marks = latest.select("topic", "partition", F.col("committed_offset").alias("offset"),
                          F.lit(0).alias("_w"), F.lit(1).alias("_mark"),
                          "group_id")
    # Only offsets at or above the oldest committed position of a partition can
    # be behind any group, so the suffix count runs over that tail alone.
    floor = latest.groupBy("topic", "partition").agg(F.min("committed_offset").alias("_floor"))
    tail = (offsets.join(floor, ["topic", "partition"])
            .where(F.col("offset") >= F.col("_floor")).drop("_floor"))
    rows = tail.select("topic", "partition", "offset", F.lit(1).alias("_w"),
                       F.lit(0).alias("_mark"), F.lit(None).cast("string").alias("group_id"))
    both = materialize(rows.unionByName(marks).withColumn(
        "_chunk", -F.floor(F.col("offset") / F.lit(offset_chunk))))
    # Descending offset; at equal offsets the record counts before the marker.
    counted = running_agg(both, by=["topic", "partition"],
                          order=[F.desc("offset"), F.asc("_mark"), F.asc("group_id")],
                          chunk="_chunk", value="_w", kind="sum", out="_behind")
    behind = counted.where(F.col("_mark") == 1).select(
        "group_id", "topic", "partition", F.col("offset").alias("committed_offset"),
        F.col("_behind").cast("long").alias("records_behind"))
    return (latest.join(behind, ["group_id", "topic", "partition", "committed_offset"])
            .join(ends, ["topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset", "commit_ts",
                    "log_end_offset",
                    (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
                    "records_behind"))


def topic_times(raws: dict[str, DataFrame]) -> DataFrame:
    """Distinct (topic, partition, offset, ts_ms) of the landed topics, negative times skipped."""
    parts = [drop_negative_time(distinct_records(raw, ["partition", "offset", "timestamp"]).select(
        F.lit(name).alias("topic"), "partition", "offset", epoch_millis("timestamp").alias("ts_ms")))
        for name, raw in raws.items()]
    return reduce(DataFrame.unionByName, parts)


def consumer_delay(commits: DataFrame, records: DataFrame, offset_chunk: int = OFFSET_CHUNK) -> DataFrame:
    """At every commit, how long the group's next record had been waiting.

    ``records`` comes from :func:`topic_times`. The next record is the first at or
    above the committed offset. It arrived at its partition's stream time, so a
    record sent late doesn't look old. Columns: those of a position, next_offset
    (null at the end of the log) and delay_ms: 0 if the group had read everything
    by then, null if the partition has no records.

    Each committed offset is merged into its partition's log once and the log is
    scanned from its end, in offset chunks.
    """
    positions = distinct_positions(commits)
    arrived = with_stream_time(records, out="arrived_ms", inclusive=True, offset_chunk=offset_chunk).select(
        "topic", "partition", "offset", F.lit(0).alias("_mark"), F.struct("offset", "arrived_ms").alias("_record"))
    marks = positions.select("topic", "partition", F.col("committed_offset").alias("offset"),
                             F.lit(1).alias("_mark")).distinct()
    log = materialize(arrived.unionByName(marks, allowMissingColumns=True).withColumn(
        "_chunk", -F.floor(F.col("offset") / F.lit(offset_chunk))))
    # Descending offset; at equal offsets the record comes before the marker.
    scanned = running_agg(log, by=["topic", "partition"], order=[F.desc("offset"), F.asc("_mark")],
                          chunk="_chunk", value="_record", kind="min", out="_next")
    following = scanned.where("_mark = 1").select(
        "topic", "partition", F.col("offset").alias("committed_offset"), "_next")
    filled = log.where("_mark = 0").select("topic", "partition", F.lit(True).alias("_filled")).distinct()
    waited = F.greatest(epoch_millis("commit_ts") - F.col("_next.arrived_ms"), F.lit(0))
    return (positions.join(following, ["topic", "partition", "committed_offset"])
            .join(filled, ["topic", "partition"], "left")
            .select(*POSITION_COLUMNS, F.col("_next.offset").alias("next_offset"),
                    F.when(F.col("_filled"), F.coalesce(waited, F.lit(0))).cast("long").alias("delay_ms")))


def commit_rewinds(commits: DataFrame, chunk_ms: int = COMMIT_CHUNK_MS) -> DataFrame:
    """Commits that move a group's position backwards on a partition.

    ``previous_max`` is the greatest offset committed strictly earlier (commits
    at the same instant are not compared). Columns: group_id, topic, partition,
    commit_ts, committed_offset, previous_max, rewound.
    """
    keys = ["group_id", "topic", "partition"]
    per_instant = (distinct_positions(commits)
                   .groupBy(*keys, "commit_ts").agg(F.max("committed_offset").alias("_max"))
                   .withColumn("_chunk", F.floor(epoch_millis("commit_ts") / F.lit(chunk_ms))))
    prev = running_agg(per_instant, by=keys, order=["commit_ts"], chunk="_chunk",
                       value="_max", kind="max", out="previous_max", inclusive=False)
    found = (distinct_positions(commits)
             .join(prev.select(*keys, "commit_ts", "previous_max"), [*keys, "commit_ts"])
             .where(F.col("committed_offset") < F.col("previous_max")))
    return found.select(*keys, "commit_ts", "committed_offset", "previous_max",
                        (F.col("previous_max") - F.col("committed_offset")).alias("rewound"))


def commit_progress_per_minute(commits: DataFrame) -> DataFrame:
    """Per group, topic partition and minute: commits, last committed offset, advance.

    The last offset of a minute is that of its latest commit (ties to the
    greater offset); ``advance`` is its change since the previous minute with
    commits (null for the first). A stalled consumer shows minutes with
    commits and zero advance. Columns: group_id, topic, partition, minute,
    commits, last_offset, advance.
    """
    keys = ["group_id", "topic", "partition"]
    per_minute = (distinct_commits(commits)
                  .withColumn("minute", F.date_trunc("minute", "commit_ts"))
                  .groupBy(*keys, "minute").agg(
                      F.count(F.lit(1)).cast("long").alias("commits"),
                      F.max_by("committed_offset", F.struct("commit_ts", "committed_offset"))
                      .alias("last_offset")))
    w = Window.partitionBy(*keys).orderBy("minute")
    return per_minute.withColumn("advance", F.col("last_offset") - F.lag("last_offset").over(w))


def busiest_group(commits: DataFrame) -> str:
    """The group with the most commit rows (ties: smallest id)."""
    top = (commits.groupBy("group_id").agg(F.count(F.lit(1)).alias("_rows"))
           .orderBy(F.desc("_rows"), F.asc("group_id")).limit(1).collect())
    if not top:
        raise ValueError("the commit log is empty")
    return top[0]["group_id"]


def resume_from_committed(commits: DataFrame, raw: DataFrame, topic: str,
                          group_id: str) -> DataFrame:
    """Records of ``raw`` at or after the group's latest commit on each partition.

    Partitions without a commit by the group are read from their earliest
    offset. Columns: partition, offset, key, value (decoded), timestamp.
    """
    mine = commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    positions = latest_commits(distinct_positions(mine)).select(
        "partition", F.col("committed_offset").alias("_from"))
    # One row per topic partition: small enough to send to every task, so records below the
    # position are dropped where they are read.
    wanted = (raw.join(F.broadcast(positions), "partition", "left")
              .where(F.col("_from").isNull() | (F.col("offset") >= F.col("_from"))))
    read = distinct_records(wanted, ["partition", "offset", "key", "value", "timestamp"])
    return read.select("partition", "offset", utf8_text("key").alias("key"),
                       utf8_text("value").alias("value"), "timestamp")


def new_positions(read: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Commit rows after a read: one past the last offset read per partition."""
    return (read.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset"))
            .select(F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"),
                    "partition", "committed_offset",
                    F.current_timestamp().alias("commit_ts")))


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COMMITS_TABLE)


def consumer_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raws = {TOPIC_TABLES[name]: read_topic_table(spark, tables_dir, name)
            for name in ("word_topic", "org_pkc_topic")}
    return consumer_lag(_commits(spark, tables_dir), topic_offsets(raws))


def consumer_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raws = {TOPIC_TABLES[name]: read_topic_table(spark, tables_dir, name)
            for name in ("word_topic", "org_pkc_topic")}
    return consumer_delay(_commits(spark, tables_dir), topic_times(raws))


def commit_progress_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commit_progress_per_minute(_commits(spark, tables_dir))


def commit_rewinds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commit_rewinds(_commits(spark, tables_dir))


def resume_from_committed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume the busiest group on the org-to-pkc topic and commit its new positions."""
    commits = _commits(spark, tables_dir)
    group_id = busiest_group(commits)
    raw = read_topic_table(spark, tables_dir, "org_pkc_topic")
    base = job_dir(spark, "resume_from_committed")
    read = resume_from_committed(commits, raw, TOPIC_TABLES["org_pkc_topic"], group_id)
    read.write.mode("overwrite").parquet(f"{base}/read")
    done = spark.read.parquet(f"{base}/read")
    new_positions(done, group_id, TOPIC_TABLES["org_pkc_topic"]) \
        .write.mode("overwrite").parquet(f"{base}/commits")
    return done
