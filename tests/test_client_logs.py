"""Client log analysis on two small logs written for the test, one per dialect.

The logs are made up for the test: invented client, group, member and topic
names, following one subscribe / assign / revoke script per dialect.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import client_logs as cl
from keyedflow.sources.log_files import read_log_lines

BASE = dt.datetime(2026, 3, 1, 12, 0, 0)
PREFIX = "[Consumer clientId=c, groupId=g] "


def stamp(ms: int) -> str:
    t = BASE + dt.timedelta(milliseconds=ms)
    return t.strftime("%Y-%m-%dT%H:%M:%S,") + f"{t.microsecond // 1000:03d}"


def rec(ms, msg, thread="main", level="INFO", logger="consumer.Client"):
    return f"{level}\t{stamp(ms)}\t{ms}\t{logger}\t[{thread}]\t{msg}"


def offset_line(ms, item, k):
    return rec(ms, f"Setting offset for partition {item} to the committed offset "
                   f"FetchPosition{{offset={k}, offsetEpoch=Optional[0]}}", thread="m1")


CLASSIC = [
    "preamble line before any record",
    rec(0, PREFIX + "Subscribed to topic(s): t", thread="m1"),
    rec(1000, PREFIX + "Adding newly assigned partitions: t-0, t-1", thread="m1"),
    offset_line(1100, "t-0", 10),
    offset_line(1100, "t-1", 0),
    rec(5000, PREFIX + "Subscribed to topic(s): t", thread="m2"),
    rec(6000, PREFIX + "Revoke previously assigned partitions t-0, t-1", thread="m1"),
    rec(6200, PREFIX + "Adding newly assigned partitions: t-0", thread="m1"),
    rec(6200, PREFIX + "Adding newly assigned partitions: t-1", thread="m2"),
    offset_line(6300, "t-0", 25),
    offset_line(6300, "t-1", 0),
    rec(6400, "poll loop failed", level="ERROR", logger="app.Runner"),
    "\tat app.Runner.poll(Runner.java:1)",
    "",
    "",
    "INFO\t2026-03-01T12:00:07",
]

THREAD = "consumer_background_thread"


def reconcile(ms, member, added, revoked="[]"):
    return [rec(ms, PREFIX + "Reconciling assignment with local epoch 0", thread=THREAD),
            f"\tMember:        {member}",
            f"\tAssigned partitions:  {added}",
            "\tCurrent owned partitions:   []",
            f"\tAdded partitions (assigned - owned):      {added}",
            f"\tRevoked partitions (owned - assigned):  {revoked}",
            ""]


CONSUMER = [
    rec(0, PREFIX + "Subscribed to topic(s): t", thread="main"),
    *reconcile(1000, "m1", "[t-0, t-1]"),
    rec(5000, PREFIX + "Subscribed to topic(s): t", thread="main"),
    *reconcile(5500, "m2", "[]"),
    *reconcile(5990, "m1", "[]", revoked="[t-1]"),
    rec(6000, PREFIX + "Revoking previously assigned partitions t-1", thread=THREAD),
    *reconcile(9000, "m2", "[t-1]"),
    "WARN\tnot-a-time\t9100\tapp\t[main]\tbroken record",
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("classic.log", i + 1, line) for i, line in enumerate(CLASSIC)]
    rows += [("consumer.log", i + 1, line) for i, line in enumerate(CONSUMER)]
    # A landing copy of one line must not change anything.
    rows.append(("classic.log", 2, CLASSIC[1]))
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def ms(v):
    return BASE + dt.timedelta(milliseconds=v)


def test_parse_records_and_quarantine(lines):
    good, bad = cl.parse_client_logs(lines)
    rows = {(r["run"], r["line_no"]): r for r in good.collect()}
    first = rows[("classic.log", 2)]
    assert (first["level"], first["ts"], first["elapsed_ms"], first["logger"], first["thread"],
            first["client_id"], first["group_id"], first["message"]) == (
        "INFO", ms(0), 0, "consumer.Client", "m1", "c", "g", "Subscribed to topic(s): t")
    error = rows[("classic.log", 12)]
    assert error["message"] == "poll loop failed\n\tat app.Runner.poll(Runner.java:1)"
    assert error["client_id"] is None and error["group_id"] is None
    block = rows[("consumer.log", 2)]
    assert block["message"].startswith("Reconciling assignment with local epoch 0\n\tMember:")
    assert not block["message"].endswith("\n")
    assert {(r["run"], r["line_no"]) for r in bad.collect()} == {
        ("classic.log", 16), ("consumer.log", len(CONSUMER))}
    assert ("classic.log", 1) not in rows


def test_ownership_spells(lines):
    spells = cl.partition_ownership(cl.rebalance_events(cl.records(lines)))
    got = sorted((r["run"], r["partition"], r["owner"], r["from_ts"], r["to_ts"])
                 for r in spells.collect())
    assert got == [
        ("classic.log", 0, "m1", ms(1000), ms(6000)),
        ("classic.log", 0, "m1", ms(6200), None),
        ("classic.log", 1, "m1", ms(1000), ms(6000)),
        ("classic.log", 1, "m2", ms(6200), None),
        ("consumer.log", 0, "m1", ms(1000), None),
        ("consumer.log", 1, "m1", ms(1000), ms(6000)),
        ("consumer.log", 1, "m2", ms(9000), None),
    ]


def test_members_of_each_episode(lines):
    got = sorted(tuple(r) for r in cl.rebalance_episode_members(cl.records(lines)).collect())
    assert got == [
        ("classic.log", 1, ms(0), "m1", ms(1000), "[t-0, t-1]"),
        ("classic.log", 2, ms(5000), "m2", ms(6200), "[t-1]"),
        ("consumer.log", 1, ms(0), "m1", ms(1000), "[t-0, t-1]"),
        ("consumer.log", 2, ms(5000), "m2", ms(9000), "[t-1]"),
    ]


def test_episode_without_a_new_member(spark):
    again = [*CLASSIC[:3], rec(3000, PREFIX + "Subscribed to topic(s): t", thread="m1")]
    rows = [("a.log", i + 1, line) for i, line in enumerate(again)]
    found = cl.rebalance_episode_members(cl.records(
        spark.createDataFrame(rows, "file_path string, line_no long, line string"))).collect()
    assert [tuple(r)[3:] for r in found if r["episode"] == 2] == [(None, None, None)]


def test_unowned_intervals(lines):
    gaps = cl.partition_unowned_intervals(cl.rebalance_events(cl.records(lines)))
    got = sorted((r["run"], r["partition"], r["from_owner"], r["to_owner"], r["gap_ms"])
                 for r in gaps.collect())
    assert got == [("classic.log", 0, "m1", "m1", 200), ("classic.log", 1, "m1", "m2", 200),
                   ("consumer.log", 1, "m1", "m2", 3000)]


def test_rebalance_summary(lines):
    summary = cl.rebalance_summary(cl.records(lines))
    got = {(r["run"], r["episode"]): (r["dialect"], r["settle_ms"], r["revoked"], r["moved"],
                                      r["unowned_ms"]) for r in summary.collect()}
    assert got == {
        ("classic.log", 1): ("classic", 1000, 0, 0, 0),
        ("classic.log", 2): ("classic", 1200, 2, 1, 400),
        ("consumer.log", 1): ("consumer", 1000, 0, 0, 0),
        ("consumer.log", 2): ("consumer", 4000, 1, 1, 3000),
    }


def test_protocol_comparison(lines):
    cmp = cl.protocol_comparison(cl.rebalance_summary(cl.records(lines)))
    got = {r["dialect"]: (r["runs"], r["joins"], r["avg_settle_ms"], r["max_settle_ms"],
                          r["avg_unowned_ms"], r["avg_revoked"], r["avg_moved"])
           for r in cmp.collect()}
    assert got == {"classic": (1, 1, 1200.0, 1200, 400.0, 2.0, 1.0),
                   "consumer": (1, 1, 4000.0, 4000, 3000.0, 1.0, 1.0)}


def test_partition_progress(lines):
    prog = cl.partition_progress(cl.records(lines))
    got = sorted((r["run"], r["topic"], r["partition"], r["first_offset"], r["last_offset"],
                  r["advance"], r["share"]) for r in prog.collect())
    assert got == [("classic.log", "t", 0, 10, 25, 15, 1.0), ("classic.log", "t", 1, 0, 0, 0, 0.0)]


def test_long_files_split_into_chunks_agree(lines):
    wide = cl.assemble_records(cl.log_lines(lines))
    narrow = cl.assemble_records(cl.log_lines(lines), line_chunk=3)
    assert sorted(map(str, wide.collect())) == sorted(map(str, narrow.collect()))


def test_parse_real_tables(spark, data_dir):
    lines = spark.read.parquet(str(data_dir / "odd" / "client_log_lines.parquet"))
    good, bad = cl.parse_client_logs(lines)
    assert good.count() > 0
    assert good.where(F.col("ts").isNull() | F.col("elapsed_ms").isNull()).count() == 0
    assert good.select("run", "line_no").distinct().count() == good.count()
    assert bad.join(good, ["run", "line_no"]).count() == 0


def test_lines_are_numbered_across_splits_of_a_file(spark, tmp_path):
    """A large file is read by many tasks; only line feeds end lines."""
    lines = [f"line {i}\r" if i % 7 else "" for i in range(40_000)]
    (tmp_path / "a.log").write_text("\n".join(lines) + "\nlast", newline="")
    (tmp_path / "b.log").write_text("one\n\n", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        got = read_log_lines(spark, str(tmp_path)).collect()
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    a = {r["line_no"]: r["line"] for r in got if r["file_path"].endswith("a.log")}
    assert a == dict(enumerate([*lines, "last"], 1))
    assert sorted((r["line_no"], r["line"]) for r in got if r["file_path"].endswith("b.log")) == [(1, "one"), (2, "")]
