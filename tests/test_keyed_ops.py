"""Golden cases for the inverted index, the interval join, scans and publishing."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyedflow.operators.scan import previous_row, running_agg
from keyedflow.plans import link_streams as ls
from keyedflow.plans import topic_health as th
from keyedflow.sources.topics import publish

from .helpers import raw_topic

# (partition, offset, ts_ms, key=org, value=pkc)
PAIRS = [
    (0, 0, 100, "Org2", "Pkc1"),
    (0, 1, 200, "Org1", "Pkc1"),
    (0, 2, 300, "Org2", "Pkc1"),
    (0, 3, 400, "Org2", "Pkc2"),
    (0, 4, 500, "Org3", None),
    (0, 5, 600, None, "Pkc2"),
    (0, 6, -1, "Org9", "Pkc1"),
]


def test_interval_join_bounds(spark):
    lkc = raw_topic(spark, [(0, 0, 1_000_000, "Env1", "Lkc1"), (0, 1, 1_000_000, "Env2", "Lkc2")])
    org = raw_topic(spark, [(0, 0, 700_000, "Org1", "Env1"), (0, 1, 1_000_000, "Org1", "Env1"),
                            (0, 2, 1_300_000, "Org2", "Env1"), (0, 3, 1_300_001, "Org3", "Env1"),
                            (0, 4, 1_000_000, "Org3", "Env3"), (0, 5, 1_000_000, None, "Env1")])
    pairs = ls.link_streams(ls.lkc_side(lkc), ls.org_side(org))
    got = sorted((r["env"], r["value"], r["ts"], r["org_offset"]) for r in pairs.collect())
    t = dt.datetime(1970, 1, 1)
    assert got == [("Env1", "Lkc1: Org1", t + dt.timedelta(milliseconds=1_000_000), 0),
                   ("Env1", "Lkc1: Org1", t + dt.timedelta(milliseconds=1_000_000), 1),
                   ("Env1", "Lkc1: Org2", t + dt.timedelta(milliseconds=1_300_000), 2)]


def test_interval_join_equals_plain_range_join(spark):
    rng = random.Random(7)
    lkc_rows = [(0, i, rng.randrange(0, 3_000_000), f"e{rng.randrange(3)}", f"l{i}") for i in range(300)]
    org_rows = [(1, i, rng.randrange(0, 3_000_000), f"o{i}", f"e{rng.randrange(3)}") for i in range(300)]
    lkc, org = ls.lkc_side(raw_topic(spark, lkc_rows)), ls.org_side(raw_topic(spark, org_rows))
    fast = ls.link_pairs(lkc, org).select("lkc_offset", "org_offset")
    plain = lkc.join(org, (lkc["env"] == org["org_env"])
                     & (F.abs(lkc["lkc_ts_ms"] - org["org_ts_ms"]) <= 300_000)) \
               .select("lkc_offset", "org_offset")
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, plain.collect()))


def test_running_agg_chunks_equal_plain_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), i, rng.randrange(100), rng.choice([None, 1, 2])) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, o long, v long, w long").withColumn(
        "c", F.floor(F.col("o") / 37))
    for kind, fn in (("sum", F.sum), ("max", F.max)):
        for inclusive in (True, False):
            end = Window.currentRow if inclusive else -1
            w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, end)
            expect = df.withColumn("x", fn("w").over(w))
            if kind == "sum":
                expect = expect.withColumn("x", F.coalesce("x", F.lit(0)))
            got = running_agg(df, ["k"], ["o"], "c", "w", kind, "x", inclusive)
            assert sorted(map(tuple, got.select("k", "o", "x").collect())) == \
                sorted(map(tuple, expect.select("k", "o", "x").collect()))


def test_previous_row_across_empty_chunks(spark):
    rows = [("a", o, o * 10) for o in (1, 2, 50, 51, 300)]
    df = spark.createDataFrame(rows, "k string, o long, v long").withColumn("c", F.floor(F.col("o") / 10))
    got = {r["o"]: (r["p"]["v"] if r["p"] else None)
           for r in previous_row(df, ["k"], ["o"], "c", ["v"], "p").collect()}
    assert got == {1: None, 2: 10, 50: 20, 51: 500, 300: 510}


def test_retry_duplicates(spark):
    rows = [(0, 10, 5, "k", "v"), (0, 11, 5, "k", "v"), (0, 13, 5, "k", "v"), (0, 14, 6, "k", "v"),
            (0, 15, 6, "k", "x"), (0, 16, 6, "k", "v"), (0, 17, 7, None, None), (0, 18, 7, None, None)]
    kept = sorted(r["offset"] for r in th.drop_retry_duplicates(raw_topic(spark, rows),
                                                                offset_chunk=4).collect())
    assert kept == [10, 14, 15, 16, 17]


def test_publish_laws(spark, data_dir):
    from keyedflow.plans.topic_io import publish_records
    from keyedflow.sources.tables import read_topic_table
    raw = read_topic_table(spark, str(data_dir / "odd"), "org_pkc_topic")
    out = publish_records(raw, partitions=6)
    assert out.count() == raw.select("partition", "offset").distinct().count()
    assert out.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.countDistinct("partition").alias("n")).where("n > 1").count() == 0
    dense = out.groupBy("partition").agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"),
                                         F.max("offset").alias("hi"),
                                         F.countDistinct("offset").alias("d"))
    assert dense.where("lo != 0 or hi != n - 1 or d != n").count() == 0
    w = Window.partitionBy("partition").orderBy("offset")
    ordered = out.withColumn("prev_ts", F.lag("timestamp").over(w))
    assert ordered.where(F.col("prev_ts") > F.col("timestamp")).count() == 0


def test_publish_small_chunks(spark):
    rows = [(p, o, (o * 7919) % 5000, f"k{o % 5}", "v") for p in range(2) for o in range(200)]
    recs = raw_topic(spark, rows).select("key", "value", "timestamp", "partition", "offset")
    a = publish(recs, 3, chunk_ms=10**9)
    b = publish(recs, 3, chunk_ms=100)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_live_topic_start_positions():
    from keyedflow.sources.topics import kafka_offsets
    assert kafka_offsets("t", 3, {0: 5, 2: 0}) == '{"t": {"0": 5, "1": -2, "2": 0}}'


def test_appended_days_keep_what_the_topic_holds(spark, tmp_path):
    from keyedflow.plans.topic_io import append_daily
    from keyedflow.sources.topics import append_batch, decoded

    day = 24 * 60 * 60 * 1000
    rows = [(p, o, day * (o // 10) + (o % 7) * 1000, f"k{o % 5}" if o % 4 else None, f"v{p}-{o}")
            for p in range(2) for o in range(30)]
    rows.append((0, 30, 5, "k1", "late"))  # arrives on the last day
    path = str(tmp_path / "topic")
    append_daily(decoded(raw_topic(spark, rows)), path, partitions=3)
    got = spark.read.parquet(f"{path}/records").collect()
    assert sorted(r["value"] for r in got) == sorted(r[4] for r in rows)
    assert {r["batch"] for r in got if r["value"] == "late"} == {2}
    for p in range(3):
        mine = sorted((r["offset"], r["batch"]) for r in got if r["partition"] == p)
        assert [o for o, _ in mine] == list(range(len(mine)))
        assert [b for _, b in mine] == sorted(b for _, b in mine)
    homes = {(r["key"], r["partition"]) for r in got if r["key"] is not None}
    assert len(homes) == 5
    more = decoded(raw_topic(spark, [(0, 0, 0, "k1", "more")]))
    with pytest.raises(ValueError):
        append_batch(spark, more, path, 1, 3)
    for _ in range(2):  # a batch given again after a failure
        append_batch(spark, more, path, 3, 3)
    assert spark.read.parquet(f"{path}/records").count() == len(rows) + 1
