"""Continuous ingestion of landed topics into decoded tables.

The file sink keeps a commit log next to its output, so a retried
micro-batch never adds rows twice; the de-duplication state drops a
(partition, offset) delivered again in a later micro-batch or after a
restart.

When each partition is delivered in offset order (as a topic source
delivers it), :func:`start_ordered_topic_ingest` keeps only a high-water
mark per partition instead of every delivered position: a record is new
when its offset is above the partition's mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyedflow.functions.text import utf8_text
from keyedflow.streaming.common import distinct_stream_records, run_until_caught_up
from keyedflow.streaming.tables import read_before, write_version

MARK_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()),
                            T.StructField("mark", T.LongType())])


def decoded_stream(stream: DataFrame) -> DataFrame:
    """partition, offset, timestamp, key, value (text) of each distinct record."""
    recs = distinct_stream_records(stream, ["partition", "offset", "timestamp", "key", "value"])
    return recs.select("partition", "offset", "timestamp",
                       utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def start_topic_ingest(stream: DataFrame, out_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append decoded records to the table at ``out_path``."""
    writer = (decoded_stream(stream).writeStream.outputMode("append").format("parquet")
              .option("path", out_path))
    return run_until_caught_up(writer, checkpoint, available_now)


def _ordered_sink(spark: SparkSession, out_path: str, state_path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        marks = read_before(spark, state_path, batch_id, MARK_SCHEMA)
        records = (batch.select("partition", "offset", "timestamp", "key", "value")
                   .dropDuplicates(["partition", "offset"]).join(marks, "partition", "left")).persist()
        behind = F.coalesce(F.col("offset") <= F.col("mark"), F.lit(False))
        fresh = records.where(~behind).drop("mark")
        records.where(behind).write.mode("overwrite").parquet(f"{state_path}_behind/batch_id={batch_id}")
        fresh.select("partition", "offset", "timestamp", utf8_text("key").alias("key"),
                     utf8_text("value").alias("value")) \
            .write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
        seen = fresh.groupBy("partition").agg(F.max("offset").alias("mark"))
        new_marks = (marks.unionByName(seen).groupBy("partition")
                     .agg(F.max("mark").alias("mark")))
        write_version(new_marks, state_path, batch_id)
        records.unpersist()
    return sink


def start_ordered_topic_ingest(spark: SparkSession, stream: DataFrame, out_path: str,
                               state_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Ingest a topic delivered in offset order per partition, with one mark per partition.

    Decoded records go to ``out_path/batch_id=N``; a retried batch recomputes
    from the marks before it and overwrites its own folder. Records at or below
    their partition's mark, copies as a rule, are kept in ``<state_path>_behind``:
    nothing is lost if a partition does arrive out of order.
    """
    writer = stream.writeStream.foreachBatch(_ordered_sink(spark, out_path, state_path))
    return run_until_caught_up(writer, checkpoint, available_now)
