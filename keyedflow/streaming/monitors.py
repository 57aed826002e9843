"""Client log records assembled from a stream of lines.

Lines may arrive in any order and in several micro-batches.
:func:`start_log_ingest` writes a record once it is complete: the next record
line of its file is known and every line in between has arrived. Incomplete
lines stay pending, and the spans of lines written so far are kept, so no record
is written twice; :func:`flush_log_ingest` writes the records still pending once
every file is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyedflow.operators.scan import running_agg
from keyedflow.plans.client_logs import LINE_CHUNK, RECORD_COLUMNS, assign_records, group_records, parse_records
from keyedflow.streaming.common import run_until_caught_up
from keyedflow.streaming.tables import read_before, read_latest, versions, write_version

PENDING_SCHEMA = T.StructType([T.StructField("run", T.StringType()),
                               T.StructField("line_no", T.LongType()),
                               T.StructField("line", T.StringType())])


SPAN_SCHEMA = T.StructType([T.StructField("run", T.StringType()), T.StructField("line_no", T.LongType()),
                            T.StructField("end", T.LongType())])


def _joined_spans(spans: DataFrame) -> DataFrame:
    """Spans of written lines, those that touch made one; few are left of a file read in order."""
    w = Window.partitionBy("run").orderBy("line_no")
    gap = F.coalesce(F.lag("end").over(w) != F.col("line_no"), F.lit(True))
    return (spans.distinct().withColumn("_gap", gap.cast("int")).withColumn("_n", F.sum("_gap").over(w))
            .groupBy("run", "_n").agg(F.min("line_no").alias("line_no"), F.max("end").alias("end")).drop("_n"))


def _not_written(lines: DataFrame, written: DataFrame) -> DataFrame:
    """Lines outside the spans that were written before."""
    both = (lines.withColumn("end", F.lit(None).cast("long")).withColumn("_is_line", F.lit(True))
            .unionByName(written.withColumn("_is_line", F.lit(False)), allowMissingColumns=True)
            .withColumn("_chunk", F.floor(F.col("line_no") / F.lit(LINE_CHUNK))))
    ends = running_agg(both, by=["run"], order=["line_no", "_is_line"], chunk="_chunk", value="end",
                       kind="max", out="_end")
    return (ends.where(F.col("_is_line") & (F.col("_end").isNull() | (F.col("_end") <= F.col("line_no"))))
            .select("run", "line_no", "line"))


def _split_complete(lines: DataFrame, written: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lines of complete records (with ``_record``), lines still pending, and the spans of the complete ones.

    Every written span starts with a record, so it ends the record before it.
    """
    owned = assign_records(lines)
    starts = (owned.where("_is_start").select("run", F.col("line_no").alias("_record"))
              .unionByName(written.select("run", F.col("line_no").alias("_record"))))
    w = Window.partitionBy("run").orderBy("_record")
    bounds = (starts.withColumn("_next", F.lead("_record").over(w))
              .withColumn("_first", F.min("_record").over(Window.partitionBy("run"))))
    present = owned.groupBy("run", "_record").agg(F.count(F.lit(1)).alias("_n"))
    complete = (bounds.join(present, ["run", "_record"])
                .where(F.col("_next").isNotNull()
                       & (F.col("_n") == F.col("_next") - F.col("_record")))
                .select("run", "_record", "_next"))
    firsts = bounds.select("run", "_first").distinct()
    before = (owned.where(F.col("_record").isNull()).groupBy("run")
              .agg(F.count(F.lit(1)).alias("_before")))
    settled_head = (firsts.join(before, "run", "left")
                    .where(F.coalesce(F.col("_before"), F.lit(0)) == F.col("_first") - 1)
                    .select("run", F.lit(True).alias("_head_done")))
    done = owned.join(complete.select("run", "_record", F.lit(True).alias("_done")), ["run", "_record"], "left")
    done = done.join(settled_head, "run", "left").withColumn(
        "_gone", F.coalesce(F.col("_done"), F.lit(False))
        | (F.col("_record").isNull() & F.coalesce(F.col("_head_done"), F.lit(False))))
    ready = done.where(F.col("_done")).select("run", "line_no", "line", "_is_start", "_record")
    pending = done.where(~F.col("_gone")).select("run", "line_no", "line")
    return ready, pending, complete.select("run", F.col("_record").alias("line_no"), F.col("_next").alias("end"))


def _write_records(records: DataFrame, out_dir: str, batch_id: int | str) -> None:
    parsed = parse_records(group_records(records))
    status = F.when(F.col("problem").isNull(), "ok").otherwise("malformed")
    parsed.withColumn("status", status).write.mode("overwrite") \
        .partitionBy("status").parquet(f"{out_dir}/records/batch_id={batch_id}")


def _log_sink(spark: SparkSession, out_dir: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        written = _joined_spans(read_before(spark, f"{out_dir}/written", batch_id, SPAN_SCHEMA)
                                .unionByName(read_latest(spark, f"{out_dir}/flushed", SPAN_SCHEMA)))
        lines = (read_before(spark, f"{out_dir}/pending", batch_id, PENDING_SCHEMA)
                 .unionByName(batch.select(F.col("file_path").alias("run"), "line_no", "line"))
                 .dropDuplicates(["run", "line_no"]))
        lines = _not_written(lines, written).persist()
        ready, pending, spans = _split_complete(lines, written)
        _write_records(ready, out_dir, batch_id)
        write_version(pending, f"{out_dir}/pending", batch_id)
        write_version(_joined_spans(written.unionByName(spans)), f"{out_dir}/written", batch_id)
        lines.unpersist()
    return sink


def start_log_ingest(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Assemble complete records from streamed lines into ``out_dir/records``."""
    writer = lines.writeStream.foreachBatch(_log_sink(spark, out_dir))
    return run_until_caught_up(writer, checkpoint, available_now)


def flush_log_ingest(spark: SparkSession, out_dir: str) -> None:
    """Write the records still pending, once every file is known to be complete.

    The stream may go on afterwards; it never writes a flushed record again.
    """
    done = versions(spark, f"{out_dir}/flushed")
    flush = done[-1] + 1 if done else 0
    flushed = read_latest(spark, f"{out_dir}/flushed", SPAN_SCHEMA)
    pending = _not_written(read_latest(spark, f"{out_dir}/pending", PENDING_SCHEMA), flushed)
    owned = assign_records(pending).where(F.col("_record").isNotNull()).persist()
    _write_records(owned, out_dir, f"final-{flush}")
    spans = owned.groupBy("run", F.col("_record").alias("line_no")).agg((F.max("line_no") + 1).alias("end"))
    write_version(_joined_spans(flushed.unionByName(spans)), f"{out_dir}/flushed", flush)
    owned.unpersist()


def ingested_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """All well-formed records written so far."""
    recs = spark.read.parquet(f"{out_dir}/records")
    return recs.where(F.col("status") == "ok").select(*RECORD_COLUMNS)
