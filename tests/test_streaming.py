"""Streaming jobs equal their batch forms, also across a stop and a restart.

Input tables are cut into files by offset range per partition, so every
partition is delivered in offset order; each file is one micro-batch. The last
file also carries copies of rows from the first, as a landing process that
delivers a record twice would.
"""

from __future__ import annotations

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyedflow.plans import consumer_groups as cg
from keyedflow.plans import link_streams as ls
from keyedflow.plans.client_logs import parse_client_logs
from keyedflow.sources.tables import read_topic_table
from keyedflow.sources.topics import RAW_TOPIC_SCHEMA, decode_topic, read_table_stream, read_topic_stream
from keyedflow.streaming import ingest, lag, link_streams, watchers

from .helpers import assert_frames_equal

PARTS = 3


def split_topic(spark, table: Path, out: Path) -> list[Path]:
    """Write the table as PARTS files by offset range per partition; the last repeats some rows."""
    raw = spark.read.schema(RAW_TOPIC_SCHEMA).parquet(str(table))
    ranked = raw.withColumn("_part", F.ntile(PARTS).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("partition").orderBy("offset")))
    files = []
    for i in range(1, PARTS + 1):
        part = ranked.where(F.col("_part") == i).drop("_part")
        if i == PARTS:
            part = part.unionByName(ranked.where(F.col("_part") == 1).drop("_part").limit(50))
        path = out / f"part-{i}"
        part.coalesce(1).write.mode("overwrite").parquet(str(path))
        files.append(path)
    return files


def feed(files: list[Path], into: Path, upto: int) -> None:
    """Copy the first ``upto`` files into the source folder, one file each.

    The file source takes new files in modification-time order, so each copy
    gets a strictly later time than the one before.
    """
    import os
    into.mkdir(parents=True, exist_ok=True)
    base = 1_700_000_000
    for i, folder in enumerate(files[:upto]):
        for f in folder.glob("*.parquet"):
            target = into / f"{i:03d}-{f.name}"
            if not target.exists():
                target.write_bytes(f.read_bytes())
                os.utime(target, (base + 60 * i, base + 60 * i))


@pytest.fixture(scope="module")
def word_files(spark, data_dir, tmp_path_factory):
    return split_topic(spark, data_dir / "sf0.001" / "word_topic.parquet",
                       tmp_path_factory.mktemp("word_parts"))


@pytest.fixture(scope="module")
def pair_files(spark, data_dir, tmp_path_factory):
    return split_topic(spark, data_dir / "sf0.001" / "org_pkc_topic.parquet",
                       tmp_path_factory.mktemp("pair_parts"))


def run_in_two_goes(spark, files, tmp_path, start):
    """Run ``start(stream, out, checkpoint)`` on two files, stop, add the rest, resume."""
    src, out, ck = tmp_path / "src", tmp_path / "out", tmp_path / "ck"
    feed(files, src, 2)
    start(read_topic_stream(spark, str(src), max_files_per_trigger=1), str(out), str(ck))
    feed(files, src, PARTS)
    start(read_topic_stream(spark, str(src), max_files_per_trigger=1), str(out), str(ck))
    return out, ck


def test_topic_ingest_exactly_once(spark, data_dir, word_files, tmp_path):
    out, _ = run_in_two_goes(spark, word_files, tmp_path, ingest.start_topic_ingest)
    batch = decode_topic(read_topic_table(spark, str(data_dir / "sf0.001"), "word_topic"))
    assert_frames_equal(spark.read.parquet(str(out)), batch)


def test_link_stream_equals_batch(spark, data_dir):
    d = str(data_dir / "sf0.001")
    base = spark.conf.get("spark.checkpoint.dir")
    lkc = read_topic_stream(spark, f"{d}/env_lkc_topic.parquet")
    org = read_topic_stream(spark, f"{d}/org_env_topic.parquet")
    link_streams.start_link_stream(lkc, org, f"{base}/links", f"{base}/links_ck")
    streamed = spark.read.parquet(f"{base}/links")
    batch = ls.link_streams(ls.lkc_side(read_topic_table(spark, d, "env_lkc_topic")),
                            ls.org_side(read_topic_table(spark, d, "org_env_topic")))
    # All input comes in one micro-batch, so nothing is late.
    assert streamed.count() > 0
    assert_frames_equal(streamed, batch)


def test_lag_monitor_equals_batch(spark, data_dir, word_files, tmp_path):
    """Records in three micro-batches with a restart, and commits that arrive latest first."""
    d = str(data_dir / "sf0.001")
    commits = spark.read.parquet(f"{d}/offset_commits.parquet")
    half = commits.selectExpr("percentile(unix_millis(commit_ts), 0.5)").first()[0]
    for upto, late in ((2, False), (PARTS, True)):
        feed(word_files, tmp_path / "words", upto)
        commits.where((F.unix_millis("commit_ts") < half) == late).coalesce(1) \
            .write.mode("append").parquet(str(tmp_path / "commits"))
        topics = {"text_lines_in": read_topic_stream(spark, str(tmp_path / "words"), max_files_per_trigger=1),
                  "org_pkc": read_topic_stream(spark, f"{d}/org_pkc_topic.parquet")}
        stream = read_table_stream(spark, str(tmp_path / "commits"), lag.COMMIT_SCHEMA)
        lag.start_lag_monitor(stream, topics, str(tmp_path / "lag"), str(tmp_path / "ck"))
    raws = {"text_lines_in": read_topic_table(spark, d, "word_topic"),
            "org_pkc": read_topic_table(spark, d, "org_pkc_topic")}
    assert_frames_equal(lag.current_lag(spark, str(tmp_path / "lag")), cg.consumer_lag(commits, cg.topic_offsets(raws)))


def test_ordered_ingest_keeps_one_mark_per_partition(spark, data_dir, word_files, tmp_path):
    def start(stream, out, ck):
        return ingest.start_ordered_topic_ingest(spark, stream, out, str(tmp_path / "marks"), ck)

    out, _ = run_in_two_goes(spark, word_files, tmp_path, start)
    written = spark.read.parquet(str(out)).drop("batch_id")
    batch = decode_topic(read_topic_table(spark, str(data_dir / "sf0.001"), "word_topic"))
    assert_frames_equal(written, batch)
    from keyedflow.streaming.tables import read_latest
    marks = read_latest(spark, str(tmp_path / "marks"), ingest.MARK_SCHEMA)
    assert marks.count() == batch.select("partition").distinct().count()


def _by_partition(df):
    parts = {}
    for r in df.orderBy("partition", "offset").collect():
        parts.setdefault(r["partition"], []).append(r)
    return parts.items()


def test_silent_feeds_equal_a_plain_search(spark, data_dir, word_files, tmp_path):
    out, _ = run_in_two_goes(spark, word_files, tmp_path, watchers.start_silent_feeds)
    raw = read_topic_table(spark, str(data_dir / "sf0.001"), "word_topic")
    want = set()
    for partition, rows in _by_partition(watchers.feed_records(raw)):
        times = list(accumulate((r["ts_ms"] for r in rows), max))
        for i, r in enumerate(rows):
            until = next((k for k in range(i + 1, len(rows)) if rows[k]["feed"] == r["feed"]), len(rows) - 1)
            late = next((t for t in times[i + 1:until + 1] if t >= times[i] + watchers.SILENCE_MS), None)
            if r["feed"] is not None and late is not None:
                want.add((partition, r["feed"], r["offset"], times[i], late))
    got = spark.read.parquet(str(out)).select("partition", "feed", "last_offset", F.unix_millis("last_seen"),
                                              F.unix_millis("raised_at")).collect()
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_state_of_delivered_records_grows_with_gaps_only(spark, data_dir, word_files, tmp_path):
    """After all micro-batches, the ranges are as many as the stretches of offsets in the topic."""
    _, ck = run_in_two_goes(spark, word_files, tmp_path, ingest.start_topic_ingest)
    state = (spark.read.format("statestore").option("stateVarName", "delivered").load(str(ck))
             .select(F.sum(F.size("value.first"))).first()[0])
    offsets = read_topic_table(spark, str(data_dir / "sf0.001"), "word_topic").select("partition", "offset").distinct()
    follows = offsets.join(offsets.withColumn("offset", F.col("offset") + 1), ["partition", "offset"])
    assert state == offsets.count() - follows.count()
