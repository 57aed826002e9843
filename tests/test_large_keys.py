"""Jobs keep their memory, disk and time in bounds when one key holds many records or values."""

from __future__ import annotations

from pyspark.sql import Row
from pyspark.sql import functions as F
from keyedflow.operators import event_time
from keyedflow.operators.joins import interval_join
from keyedflow.operators.scan import previous_row, running_agg
from keyedflow.operators.sketches import approx_distinct_by_key
from keyedflow.plans.link_streams import link_streams
from keyedflow.sources.tables import table_path
from keyedflow.sources.topics import read_topic_stream
from keyedflow.streaming.link_streams import link_stream


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class ListHandle:
    """A list state in memory that counts its calls."""

    def __init__(self):
        self.entries, self.calls = [], 0

    def getListState(self, name, schema):
        return self

    def get(self):
        self.calls += 1
        return iter(list(self.entries))

    def appendList(self, entries):
        self.calls += 1
        self.entries += entries


def records(*orgs_and_times):
    return iter([Row(org=org, at=at, partition=0, offset=at) for org, at in orgs_and_times])


PAIRS = "pkc string, org string, seq long, chunk long"


def test_interval_join_sends_no_side_to_every_task(spark):
    left = spark.createDataFrame([("e", 1)], "key string, ts_ms long")
    assert "Broadcast" not in plan_of(interval_join(left, left.withColumnRenamed("ts_ms", "at"), 5, right_ts="at"))


def test_link_stream_meets_only_records_of_near_times(spark, data_dir):
    sides = [read_topic_stream(spark, table_path(str(data_dir / "sf0.001"), name))
             for name in ("env_lkc_topic", "org_env_topic")]
    condition = link_stream(*sides)._jdf.queryExecution().analyzed().toString()
    assert "_near" in condition and "_bucket" in condition


def test_snapshots_over_several_blocks_of_ticks(spark, monkeypatch):
    monkeypatch.setattr(event_time, "TICK_BLOCK", 2)
    rows = spark.createDataFrame([(0, n, 1000 * n) for n in range(7)], "partition int, offset long, ts_ms long")
    marked = event_time.mark_ticks(rows, 1000)
    words = marked.where("offset in (1, 4)").select("partition", "snapshot_no", F.lit("a").alias("token"))
    got = event_time.periodic_snapshots(marked, words).select(F.unix_millis("tick_ts"), "count").collect()
    assert sorted(map(tuple, got)) == [(1000, 1), (2000, 1), (3000, 1), (4000, 2), (5000, 2), (6000, 2)]


def test_second_scan_by_the_same_keys_needs_no_shuffle_of_the_rows(spark):
    df = spark.createDataFrame([("p", "a", 1, 0), ("p", "b", 2, 0), ("p", "a", 3, 1)], PAIRS)

    def shuffles(keep_part):
        before = previous_row(df, ["pkc"], ["seq"], "chunk", ["org"], "before", keep_part=keep_part)
        return plan_of(running_agg(before, ["pkc"], ["seq"], "chunk", "seq", "sum", "total")).count("Exchange hash")

    assert shuffles(True) < shuffles(False)


def test_link_streams_sends_no_topic_to_every_task(spark):
    lkcs = spark.createDataFrame([("e", "l", 0, 1, 5)], "env string, lkc string, lkc_partition int, lkc_offset long, lkc_ts_ms long")
    orgs = spark.createDataFrame([("e", "o", 0, 1, 7)], "org_env string, org string, org_partition int, org_offset long, org_ts_ms long")
    links = link_streams(lkcs, orgs)
    assert "Broadcast" not in plan_of(links) and [r["value"] for r in links.collect()] == ["l: o"]


def test_sketches_of_few_values_are_small_and_count_empty_text(spark):
    df = spark.createDataFrame([("p", "", 1, 0), ("p", "b", 2, 0), ("q", None, 3, 1)], PAIRS)
    found = approx_distinct_by_key(df, "pkc", "org", "n")
    assert "hll_sketch_agg" in plan_of(found).lower() and dict(found.collect()) == {"p": 2, "q": 0}
