"""Consumer client logs: parse records, then analyse group rebalances.

A log file is one run of one experiment. A record starts at a line beginning
with a level word and a tab; every other line continues the latest record of
its file. A record line has six tab-separated fields: level, time
(``yyyy-MM-dd'T'HH:mm:ss,SSS``, UTC), ms since start, logger, ``[thread]`` and
message. Consumer messages start with ``[Consumer clientId=C, groupId=G] ``.

From the records:

* assign and revoke events per partition, in the eager dialect (owner is the
  thread) and the incremental one (reconcile blocks; owner is the member);
* ownership spells and the intervals a partition had no owner;
* per member join (episode): settle time, revoked and moved partitions and
  unowned time, and a comparison of the two dialects;
* the committed offsets consumers resumed from, per partition.

Running values per file (which record a line belongs to, which episode a
record is in) use the chunked scan, so a long file is not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.text import epoch_millis, render_list
from keyedflow.operators.scan import running_agg
from keyedflow.session import job_dir, materialize
from keyedflow.sources.log_files import read_log_lines
from keyedflow.sources.tables import read_table

LINES_TABLE = "client_log_lines"

# Log levels that start a record, followed by a tab.
RECORD_START = r"^(TRACE|DEBUG|INFO|WARN|ERROR|FATAL)\t"
TIME_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}$"
CONSUMER_PREFIX = r"^\[Consumer clientId=([^,\]]*), groupId=([^\]]*)\] "
PRODUCER_PREFIX = r"^\[Producer clientId=([^\]]*)\] "

# Message prefixes of the events analysed.
SUBSCRIBE = "Subscribed to topic(s):"
EAGER_ASSIGN = "Adding newly assigned partitions:"
RECONCILE = "Reconciling assignment"
REVOKES = ("Revoke previously assigned partitions ", "Revoking previously assigned partitions ")
REVOKE_PREFIX = r"^(Revoke|Revoking) previously assigned partitions "
OFFSET_PATTERN = (r"^Setting offset for partition (.+)-([0-9]+) to the committed offset "
                  r"FetchPosition\{offset=(-?[0-9]+)")
ADDED_PATTERN = r"Added partitions \(assigned - owned\):[ \t]*\[([^\]]*)\]"
MEMBER_PATTERN = r"Member:([^\n]*)"

# Lines per chunk when one file's running values are computed in parallel.
LINE_CHUNK = 1 << 16

RECORD_COLUMNS = ["run", "line_no", "level", "ts", "elapsed_ms", "logger", "thread",
                  "client_id", "group_id", "message"]


def log_lines(lines: DataFrame) -> DataFrame:
    """run (the file), line_no, line; landing copies of a line collapse."""
    return (lines.select(F.col("file_path").alias("run"), "line_no", "line")
            .dropDuplicates(["run", "line_no"]))


def _blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def assign_records(lines: DataFrame, line_chunk: int = LINE_CHUNK) -> DataFrame:
    """Add ``_is_start`` and ``_record``: the first line of the record each line belongs to.

    ``_record`` is the greatest record-start line at or before the line (null
    for lines before a file's first record).
    """
    starts = (lines.withColumn("_is_start", F.col("line").rlike(RECORD_START))
              .withColumn("_start_no", F.when(F.col("_is_start"), F.col("line_no")))
              .withColumn("_chunk", F.floor(F.col("line_no") / F.lit(line_chunk))))
    owned = running_agg(starts, by=["run"], order=["line_no"], chunk="_chunk",
                        value="_start_no", kind="max", out="_record")
    return owned.drop("_start_no", "_chunk")


def group_records(owned: DataFrame) -> DataFrame:
    """Lines with ``_record`` grouped into records: run, line_no, first_line, continuation.

    ``continuation`` is the list of continuation lines in order, with trailing
    blank lines dropped.
    """
    owned = owned.where(F.col("_record").isNotNull())
    cont = ~F.col("_is_start")
    grouped = owned.groupBy("run", "_record").agg(
        F.max(F.when(F.col("_is_start"), F.col("line"))).alias("first_line"),
        F.collect_list(F.when(cont, F.struct("line_no", "line"))).alias("_cont"),
        F.max(F.when(cont & ~_blank(F.col("line")), F.col("line_no"))).alias("_last_text"))
    kept = F.filter(F.array_sort("_cont"), lambda c: c["line_no"] <= F.col("_last_text"))
    return grouped.select(
        "run", F.col("_record").alias("line_no"), "first_line",
        F.when(F.col("_last_text").isNull(), F.array().cast("array<string>"))
        .otherwise(F.transform(kept, lambda c: c["line"])).alias("continuation"))


def assemble_records(lines: DataFrame, line_chunk: int = LINE_CHUNK) -> DataFrame:
    """Group lines into records: run, line_no (first line), first_line, continuation.

    Lines before a file's first record are ignored.
    """
    return group_records(assign_records(lines, line_chunk))


def parse_records(assembled: DataFrame) -> DataFrame:
    """Typed fields of each record plus ``problem`` (null when well-formed)."""
    fields = F.split("first_line", "\t", 6)
    f = [F.get(fields, i) for i in range(6)]
    ts = F.try_to_timestamp(F.concat(f[1], F.lit("Z")),
                            F.lit("yyyy-MM-dd'T'HH:mm:ss,SSSX"))
    elapsed = F.when(f[2].rlike(r"^[+-]?[0-9]+$"), f[2].try_cast("bigint"))
    thread_ok = f[4].rlike(r"^\[.*\]$")
    problem = (F.when(F.size(fields) < 6, F.lit("fewer than six fields"))
               .when(~f[1].rlike(TIME_FORMAT) | ts.isNull(), F.lit("bad time"))
               .when(elapsed.isNull(), F.lit("bad elapsed ms"))
               .when(~thread_ok, F.lit("thread not in brackets")))
    text = f[5]
    consumer = text.rlike(CONSUMER_PREFIX)
    producer = text.rlike(PRODUCER_PREFIX)
    client = (F.when(consumer, F.regexp_extract(text, CONSUMER_PREFIX, 1))
              .when(producer, F.regexp_extract(text, PRODUCER_PREFIX, 1)))
    group = F.when(consumer, F.regexp_extract(text, CONSUMER_PREFIX, 2))
    rest = (F.when(consumer, F.regexp_replace(text, CONSUMER_PREFIX, ""))
            .when(producer, F.regexp_replace(text, PRODUCER_PREFIX, ""))
            .otherwise(text))
    message = F.when(F.size("continuation") == 0, rest).otherwise(
        F.concat(rest, F.lit("\n"), F.array_join("continuation", "\n")))
    return assembled.select(
        "run", "line_no", f[0].alias("level"), ts.alias("ts"), elapsed.alias("elapsed_ms"),
        f[3].alias("logger"),
        F.substring(f[4], F.lit(2), F.length(f[4]) - 2).alias("thread"),
        client.alias("client_id"), group.alias("group_id"), message.alias("message"),
        problem.alias("problem"))


def parse_client_logs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Well-formed records and malformed ones (run, line_no, problem)."""
    parsed = parse_records(assemble_records(log_lines(lines)))
    good = parsed.where(F.col("problem").isNull()).select(*RECORD_COLUMNS)
    bad = parsed.where(F.col("problem").isNotNull()).select("run", "line_no", "problem")
    return good, bad


def records(lines: DataFrame) -> DataFrame:
    return parse_client_logs(lines)[0]


def _items(text: Column) -> Column:
    parts = F.transform(F.split(text, ","), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p != "")


def _owner() -> Column:
    """The owner that an assign record names: its thread (eager) or its member (incremental)."""
    msg = F.col("message")
    return (F.when(msg.startswith(EAGER_ASSIGN), F.col("thread"))
            .when(msg.startswith(RECONCILE), F.trim(F.regexp_extract(msg, MEMBER_PATTERN, 1))))


def rebalance_events(recs: DataFrame) -> DataFrame:
    """Assign and revoke events, one row per partition item.

    Columns: run, line_no, ts, kind ('assign' or 'revoke'), owner, topic, partition.
    """
    msg = F.col("message")
    head = F.substring_index(msg, "\n", 1)
    eager = msg.startswith(EAGER_ASSIGN)
    reconcile = msg.startswith(RECONCILE)
    revoke = msg.startswith(REVOKES[0]) | msg.startswith(REVOKES[1])
    kind = (F.when(eager | reconcile, F.lit("assign")).when(revoke, F.lit("revoke")))
    items = (F.when(eager, _items(F.substring_index(head, ":", -1)))
             .when(reconcile, _items(F.regexp_extract(msg, ADDED_PATTERN, 1)))
             .when(revoke, _items(F.regexp_replace(head, REVOKE_PREFIX, ""))))
    events = (recs.where(kind.isNotNull())
              .select("run", "line_no", "ts", kind.alias("kind"), _owner().alias("owner"),
                      F.explode(items).alias("_item")))
    parsed = events.select(
        "run", "line_no", "ts", "kind", "owner",
        F.regexp_extract("_item", r"^(.*)-([0-9]+)$", 1).alias("topic"),
        F.regexp_extract("_item", r"^(.*)-([0-9]+)$", 2).alias("_p"))
    # A number too large for a partition is no partition.
    return (parsed.select("run", "line_no", "ts", "kind", "owner", "topic",
                          F.col("_p").try_cast("int").alias("partition"))
            .where(F.col("partition").isNotNull())
            .dropDuplicates(["run", "line_no", "topic", "partition"]))


def _partition_window():
    """Events of one partition of one run, in line order."""
    return Window.partitionBy("run", "topic", "partition").orderBy("line_no")


def partition_ownership(events: DataFrame) -> DataFrame:
    """One row per ownership spell: run, topic, partition, from_line, owner, from_ts, to_ts."""
    nxt = events.withColumn("to_ts", F.lead("ts").over(_partition_window()))
    return nxt.where(F.col("kind") == "assign").select(
        "run", "topic", "partition", F.col("line_no").alias("from_line"), "owner",
        F.col("ts").alias("from_ts"), "to_ts")


def _next_assign(*cols: str) -> Column:
    """A struct of ``cols`` from the next assign of the same partition.

    Read backwards, that is the last assign before the row. Spark keeps such a
    running value; a frame to the end of the partition it would redo for each row.
    """
    backwards = (Window.partitionBy("run", "topic", "partition").orderBy(F.desc("line_no"))
                 .rowsBetween(Window.unboundedPreceding, -1))
    return F.last(F.when(F.col("kind") == "assign", F.struct(*cols)), ignorenulls=True).over(backwards)


def _with_neighbours(events: DataFrame) -> DataFrame:
    """Events with the previous event and the next assign of the same partition."""
    return (events.withColumn("_prev", F.lag(F.struct("kind", "owner")).over(_partition_window()))
            .withColumn("_next_assign", _next_assign("ts", "owner")))


def partition_unowned_intervals(events: DataFrame) -> DataFrame:
    """One row per revoked partition item with the gap until its next assign."""
    rich = _with_neighbours(events)
    revokes = rich.where(F.col("kind") == "revoke")
    from_owner = F.when(F.col("_prev.kind") == "assign", F.col("_prev.owner"))
    return revokes.select(
        "run", "topic", "partition", F.col("line_no").alias("revoke_line"),
        F.col("ts").alias("revoke_ts"), from_owner.alias("from_owner"),
        F.col("_next_assign.ts").alias("assign_ts"),
        F.col("_next_assign.owner").alias("to_owner"),
        (epoch_millis(F.col("_next_assign.ts")) - epoch_millis("ts")).alias("gap_ms"))


def with_episodes(recs: DataFrame, line_chunk: int = LINE_CHUNK) -> DataFrame:
    """Records with ``episode``: the number of subscribe records at or before them."""
    flagged = (recs.withColumn("_sub", F.col("message").startswith(SUBSCRIBE).cast("int"))
               .withColumn("_chunk", F.floor(F.col("line_no") / F.lit(line_chunk))))
    return running_agg(flagged, by=["run"], order=["line_no"], chunk="_chunk", value="_sub",
                       kind="sum", out="episode").withColumn(
        "episode", F.col("episode").cast("int")).drop("_chunk")


def _end_owners(events: DataFrame) -> DataFrame:
    """``_end_owner`` of each partition at the end of every episode that has an event of it."""
    return (events.groupBy("run", "topic", "partition", "episode")
            .agg(F.max_by(F.struct("kind", "owner"), "line_no").alias("_last"))
            .withColumn("_end_owner", F.when(F.col("_last.kind") == "assign", F.col("_last.owner"))))


def rebalance_summary(recs: DataFrame) -> DataFrame:
    """One row per episode (member join): settle time, revoked, moved, unowned time.

    Columns: run, episode, dialect, subscribe_ts, settle_ms, revoked, moved,
    unowned_ms. The records with their episode feed five aggregates, so they are
    written once to the checkpoint folder instead of recomputed for each.
    """
    eps = materialize(with_episodes(recs))
    line_episode = eps.select("run", "line_no", "episode")
    dialect = (eps.groupBy("run").agg(
        F.max(F.col("message").startswith(EAGER_ASSIGN).cast("int")).alias("_eager"))
        .select("run", F.when(F.col("_eager") == 1, "classic").otherwise("consumer")
                .alias("dialect")))
    episodes = (eps.where(F.col("episode") >= 1).groupBy("run", "episode").agg(
        F.min_by("ts", "line_no").alias("subscribe_ts"),
        F.max_by("ts", "line_no").alias("_end_ts")))
    events = rebalance_events(eps).join(line_episode, ["run", "line_no"])

    settle = (events.where(F.col("kind") == "assign").groupBy("run", "episode")
              .agg(F.max_by("ts", "line_no").alias("_last_assign")))

    revokes = (events.withColumn("_next", _next_assign("ts", "episode")).where(F.col("kind") == "revoke")
               .join(episodes.select("run", "episode", "_end_ts"), ["run", "episode"]))
    gap_end = F.when(F.col("_next.episode") == F.col("episode"), F.col("_next.ts")) \
               .otherwise(F.col("_end_ts"))
    disturbed = revokes.groupBy("run", "episode").agg(
        F.count(F.lit(1)).alias("_revoked"),
        F.sum(epoch_millis(gap_end) - epoch_millis("ts")).alias("_unowned"))

    last_state = _end_owners(events)
    ep_w = Window.partitionBy("run", "topic", "partition").orderBy("episode")
    moved = (last_state.withColumn("_start_owner", F.lag("_end_owner").over(ep_w))
             .where(F.col("_start_owner").isNotNull()
                    & (F.col("_end_owner").isNull()
                       | (F.col("_end_owner") != F.col("_start_owner"))))
             .groupBy("run", "episode").agg(F.count(F.lit(1)).alias("_moved")))

    keys = ["run", "episode"]
    out = (episodes.join(dialect, "run", "left")
           .join(settle, keys, "left").join(disturbed, keys, "left").join(moved, keys, "left"))
    return out.select(
        "run", "episode", "dialect", "subscribe_ts",
        (epoch_millis("_last_assign") - epoch_millis("subscribe_ts")).alias("settle_ms"),
        F.coalesce(F.col("_revoked"), F.lit(0)).cast("long").alias("revoked"),
        F.coalesce(F.col("_moved"), F.lit(0)).cast("long").alias("moved"),
        F.coalesce(F.col("_unowned"), F.lit(0)).cast("long").alias("unowned_ms"))


def rebalance_episode_members(recs: DataFrame) -> DataFrame:
    """Who joined in each episode: run, episode, subscribe_ts, member, first_assign_ts, partitions.

    The member is the first owner that the episode's records name and no earlier
    record of the run does. ``partitions`` lists what it owns when the episode ends.
    """
    eps = materialize(with_episodes(recs))
    episodes = (eps.where(F.col("episode") >= 1).groupBy("run", "episode")
                .agg(F.min_by("ts", "line_no").alias("subscribe_ts")))
    named = eps.select("run", "line_no", "episode", _owner().alias("member")).where("member != ''")
    members = (named.groupBy("run", "member").agg(F.min(F.struct("line_no", "episode")).alias("_first"))
               .groupBy("run", F.col("_first.episode").alias("episode"))
               .agg(F.min_by("member", "_first.line_no").alias("member")))
    events = rebalance_events(eps).join(eps.select("run", "line_no", "episode"), ["run", "line_no"])
    assigned = (events.where(F.col("kind") == "assign").groupBy("run", F.col("owner").alias("member"))
                .agg(F.min_by("ts", "line_no").alias("first_assign_ts")))
    # A new member's partitions all changed hands in its own episode.
    owned = (_end_owners(events).withColumnRenamed("_end_owner", "member").join(members, ["run", "episode", "member"])
             .groupBy("run", "episode").agg(F.sort_array(F.collect_list(F.struct("topic", "partition"))).alias("_owned")))
    names = F.transform(F.coalesce("_owned", F.array().cast("array<struct<topic:string,partition:int>>")),
                        lambda p: F.concat_ws("-", p["topic"], p["partition"].cast("string")))
    return (episodes.join(members, ["run", "episode"], "left").join(assigned, ["run", "member"], "left")
            .join(owned, ["run", "episode"], "left")
            .select("run", "episode", "subscribe_ts", "member", "first_assign_ts",
                    F.when(F.col("member").isNotNull(), render_list(names)).alias("partitions")))


def protocol_comparison(summary: DataFrame) -> DataFrame:
    """Per dialect: runs, joins (episodes 2 and up) and their mean disturbance."""
    is_join = F.col("episode") >= 2
    joined = F.when(is_join, F.lit(1))
    return summary.groupBy("dialect").agg(
        F.countDistinct("run").cast("long").alias("runs"),
        F.count(joined).cast("long").alias("joins"),
        F.avg(F.when(is_join, F.col("settle_ms"))).cast("double").alias("avg_settle_ms"),
        F.max(F.when(is_join, F.col("settle_ms"))).cast("long").alias("max_settle_ms"),
        F.avg(F.when(is_join, F.col("unowned_ms"))).cast("double").alias("avg_unowned_ms"),
        F.avg(F.when(is_join, F.col("revoked"))).cast("double").alias("avg_revoked"),
        F.avg(F.when(is_join, F.col("moved"))).cast("double").alias("avg_moved"))


def partition_progress(recs: DataFrame) -> DataFrame:
    """Per run and partition: first and last committed offset, advance and share."""
    offsets = recs.where(F.col("message").rlike(OFFSET_PATTERN)).select(
        "run", "line_no",
        F.regexp_extract("message", OFFSET_PATTERN, 1).alias("topic"),
        F.regexp_extract("message", OFFSET_PATTERN, 2).try_cast("int").alias("partition"),
        F.regexp_extract("message", OFFSET_PATTERN, 3).try_cast("bigint").alias("k"))
    per = (offsets.where(F.col("k").isNotNull() & F.col("partition").isNotNull())
           .groupBy("run", "topic", "partition").agg(
               F.min_by("k", "line_no").alias("first_offset"),
               F.max_by("k", "line_no").alias("last_offset"))
           .withColumn("advance", F.col("last_offset") - F.col("first_offset")))
    total = F.sum("advance").over(Window.partitionBy("run", "topic"))
    return per.select("run", "topic", "partition", "first_offset", "last_offset", "advance",
                      F.when(total != 0, F.col("advance") / total).cast("double").alias("share"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES_TABLE)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the log lines; write records and malformed records to their own tables, and return the former."""
    spark = lines.sparkSession
    base = job_dir(spark, "client_log_records")
    parsed = parse_records(assemble_records(log_lines(lines)))
    status = F.when(F.col("problem").isNull(), "ok").otherwise("malformed")
    parsed = parsed.withColumn("status", status)
    parsed.write.mode("overwrite").partitionBy("status").parquet(base)
    written = spark.read.schema(parsed.schema).parquet(base)
    return written.where(F.col("status") == "ok").select(*RECORD_COLUMNS)


def parse_client_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(_lines(spark, tables_dir))


def parse_log_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a folder of text files as the clients wrote them; a record's run is the path of its file."""
    return parse_lines(read_log_lines(spark, folder))


def partition_ownership_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_ownership(rebalance_events(records(_lines(spark, tables_dir))))


def partition_unowned_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_unowned_intervals(rebalance_events(records(_lines(spark, tables_dir))))


def rebalance_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebalance_summary(records(_lines(spark, tables_dir)))


def rebalance_episode_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebalance_episode_members(records(_lines(spark, tables_dir)))


def protocol_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return protocol_comparison(rebalance_summary(records(_lines(spark, tables_dir))))


def partition_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_progress(records(_lines(spark, tables_dir)))
