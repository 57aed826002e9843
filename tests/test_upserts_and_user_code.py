"""Daily upsert tables and user-code hooks."""

from __future__ import annotations
from keyedflow.plans import upserts as up
from keyedflow.plans import word_count as wc
from keyedflow.sources.tables import read_topic_table

from .helpers import assert_frames_equal


def test_word_count_upsert_equals_batch_and_reapply_is_noop(spark, data_dir, tmp_path):
    d = str(data_dir / "sf0.001")
    recs = wc.text_records(read_topic_table(spark, d, "word_topic"))
    up.stage_daily_batches(recs.select("partition", "offset", "text", "ts_ms"), str(tmp_path / "batches"))
    table = str(tmp_path / "table")
    first = up.word_count_upsert(spark, str(tmp_path / "batches"), table)
    assert_frames_equal(first, wc.word_count(recs))
    version = up.current_version(spark, table)
    again = up.word_count_upsert(spark, str(tmp_path / "batches"), table)
    assert up.current_version(spark, table) == version
    assert_frames_equal(again, wc.word_count(recs))


def test_word_count_upsert_merges_late_records_of_a_merged_day_once(spark, tmp_path):
    rows = [(0, 1, "a b", 1_000), (0, 2, "b", 2_000), (0, 3, "c", 90_000_000)]
    late = [(0, 2, "b", 2_000), (0, 5, "b d", 3_000)]  # a repeated delivery and a new record
    batches, table, schema = str(tmp_path / "batches"), str(tmp_path / "table"), "partition int, offset long, text string, ts_ms long"
    up.stage_daily_batches(spark.createDataFrame(rows, schema), batches)
    up.word_count_upsert(spark, batches, table)
    up.with_day(spark.createDataFrame(late, schema)).write.mode("append").partitionBy("day").parquet(batches)
    got = {r["word"]: r["count"] for r in up.word_count_upsert(spark, batches, table).collect()}
    assert got == {"a": 1, "b": 3, "c": 1, "d": 1}
