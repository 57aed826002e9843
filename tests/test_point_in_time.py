"""Looking up what was true at a moment: as-of joins, the delay of commits, daily occupancy."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from keyedflow.operators.joins import asof_join
from keyedflow.plans import consumer_groups as cg
from keyedflow.plans import directory
from keyedflow.plans import word_count as wc

from .helpers import raw_topic

DAY = 24 * 60 * 60 * 1000


def test_asof_join_equals_brute_force(spark):
    rng = random.Random(5)
    keys = ["a", "a", "a", "b", "c", None]
    right = [(rng.choice(keys), rng.randrange(60), i, rng.choice(["x", "y", None])) for i in range(150)]
    left = [(rng.choice([*keys, "only left"]), rng.randrange(60), i, f"row {i}") for i in range(150)]

    def frame(rows):
        return spark.createDataFrame(rows, "k string, ms long, id long, v string").select(
            "k", F.timestamp_millis("ms").alias("at"), "id", "v", "ms")

    def latest(key, ms):
        found = [(r[1], r[2], r[3]) for r in right if key is not None and r[0] == key and r[1] <= ms]
        return max(found, key=lambda r: r[:2])[1:] if found else None

    # Chunks of 7 ms put one key's rows in many tasks. ``v`` is a column of both sides.
    got = asof_join(frame(left), frame(right), by="k", order=["at", "id"], cols=["id", "v"], out="was", chunk_ms=7)
    rows = {r["id"]: (r["k"], r["v"], r["was"] and tuple(r["was"])) for r in got.collect()}
    assert got.count() == len(left)
    assert rows == {i: (k, v, latest(k, ms)) for k, ms, i, v in left}
    empty = asof_join(frame(left), frame(right).limit(0), by="k", order=["at", "id"], cols=["v"], out="was")
    assert empty.where("was IS NULL").count() == len(left)


def test_reports_keep_the_owner_of_their_time(spark):
    lkcs = raw_topic(spark, [(0, 0, 50, "e", "l0"), (0, 1, 90 * DAY, "e", "l1"), (0, 2, 95 * DAY, "e", "l2"),
                             (0, 3, 96 * DAY, "e", None), (0, 4, 97 * DAY, None, "l3")])
    owners = raw_topic(spark, [(0, 0, 100, "o1", "e"), (1, 0, 95 * DAY, "o2", "e"), (1, 1, 99 * DAY, "o3", "e")])
    pkcs = raw_topic(spark, [(0, 0, 10, "o1", "p1"), (0, 1, 10, "o2", "p2"), (0, 2, 94 * DAY, "o2", None)])
    got = directory.attribute_lkc_reports(lkcs, owners, pkcs).orderBy("offset").collect()
    assert [(r["lkc"], r["org"], r["pkc"]) for r in got] == [
        ("l0", None, None), ("l1", "o1", "p1"), ("l2", "o2", None)]


def test_consumer_delay(spark):
    # Offset 12 was sent late: it arrived at 5,000 as offset 11 did, not at 1,000.
    log = raw_topic(spark, [(0, 10, 2000, "k", "v"), (0, 11, 5000, "k", "v"), (0, 12, 1000, "k", "v"),
                            (0, 20, 9000, "k", "v"), (0, 21, -1, "k", "v"), (1, 0, -1, "k", "v")])
    asked = [(0, 10, 2500), (0, 12, 6000), (0, 13, 9500), (0, 13, 8000), (0, 21, 9900), (1, 0, 9900), (0, 0, 2500)]
    commits = spark.createDataFrame([("g", "t", *c) for c in asked + asked[:2]],
                                    "group_id string, topic string, partition int, committed_offset long, ms long")
    commits = commits.withColumn("commit_ts", F.timestamp_millis("ms"))
    expected = {(0, 10, 2500): (10, 500), (0, 12, 6000): (12, 1000), (0, 13, 9500): (20, 500),
                (0, 13, 8000): (20, 0), (0, 21, 9900): (None, 0), (1, 0, 9900): (None, None), (0, 0, 2500): (10, 500)}
    for chunk in (3, 1 << 20):
        delays = cg.consumer_delay(commits, cg.topic_times({"t": log}), offset_chunk=chunk)
        rows = delays.withColumn("ms", F.unix_millis("commit_ts")).collect()
        assert len(rows) == len(expected)
        assert {(r["partition"], r["committed_offset"], r["ms"]): (r["next_offset"], r["delay_ms"])
                for r in rows} == expected


def test_daily_occupancy_fills_quiet_days(spark):
    # No records on the third day: it is no day of the report. p1 hosts o1 on the second without records.
    raw = raw_topic(spark, [(0, 0, 5, "o1", "p1"), (0, 1, 6, "o2", "p2"), (0, 2, 7, "o2", "p3"),
                            (0, 3, DAY, "o3", "p3"), (0, 4, 3 * DAY, "o1", "p3"), (0, 5, 3 * DAY, "o3", None)])
    got = {(r["day"].day, r["pkc"]): (r["orgs"], r["arrived"], r["departed"])
           for r in directory.pkc_occupancy_daily(raw).collect()}
    assert got == {(1, "p1"): (1, 1, 0), (1, "p3"): (1, 1, 0), (2, "p1"): (1, 0, 0), (2, "p3"): (2, 1, 0),
                   (4, "p1"): (0, 0, 1), (4, "p3"): (2, 1, 1)}
    assert directory.pkc_occupancy_daily(raw.limit(0)).count() == 0
    assert min(r["day"] for r in directory.pkc_occupancy_daily(raw).collect()) == dt.date(1970, 1, 1)


def test_feed_keywords_skip_shared_words(spark):
    raw = raw_topic(spark, [(0, 0, 1, "a", "the cat the cat sat"), (0, 1, 2, "b", "The dog"), (0, 2, 3, "c", "the dog!"),
                            (0, 3, 4, None, "cat"), (0, 4, 5, "d", "...")])
    got = [(r["feed"], r["rank"], r["word"], r["count"], r["feeds"]) for r in
           wc.feed_keywords(raw).orderBy("feed", "rank").collect()]
    assert got == [("a", 1, "cat", 2, 1), ("a", 2, "sat", 1, 1), ("b", 1, "dog", 1, 2), ("c", 1, "dog", 1, 2)]
    assert wc.feed_keywords(raw.limit(0)).count() == 0
