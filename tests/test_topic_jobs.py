"""Whole jobs on topics: what they write and return, against the landed rows."""

from __future__ import annotations

import pytest

from keyedflow.plans import consumer_groups as cg
from keyedflow.plans import topic_health as th
from keyedflow.plans import topic_io as io
from keyedflow.sources.tables import read_topic_table


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return str(data_dir / "odd")


def test_round_trip_returns_every_record(spark, tables):
    sent = io.round_trip_input(read_topic_table(spark, tables, io.SOURCE_TOPIC)).select("key", "value", "timestamp")
    got = io.topic_round_trip_job(spark, tables).select("key", "value", "timestamp")
    assert got.count() == sent.count() and got.exceptAll(sent).count() == 0


def test_clean_records_have_no_problem(spark, tables):
    flagged = th.flag_records(read_topic_table(spark, tables, "org_pkc_topic"))
    bad = {(r["partition"], r["offset"]) for r in th.quarantine_rows(flagged).select("partition", "offset").collect()}
    clean = {(r["partition"], r["offset"]) for r in th.clean_records(flagged).select("partition", "offset").collect()}
    landed = read_topic_table(spark, tables, "org_pkc_topic").select("partition", "offset").distinct().collect()
    assert clean and not clean & bad
    assert clean | bad == {(r[0], r[1]) for r in landed}


def test_a_reader_commits_one_past_its_last_offset(spark):
    read = spark.createDataFrame([(0, 4), (0, 9), (1, 0)], "partition int, offset long")
    rows = cg.new_positions(read, "g", "t").collect()
    assert {(r["group_id"], r["topic"], r["partition"], r["committed_offset"]) for r in rows} == {
        ("g", "t", 0, 10), ("g", "t", 1, 1)}
