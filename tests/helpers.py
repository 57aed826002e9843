"""Comparing Spark results with DuckDB statements and with each other."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def duckdb_rows(tables_dir: Path, sql: str) -> list[tuple]:
    """Run ``sql`` with every Parquet table of ``tables_dir`` registered under its name."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for f in sorted(Path(tables_dir).glob("*.parquet")):
        con.sql(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return rows_of(con.sql(sql).fetchall())


def assert_same_rows(df: DataFrame, expected: list[tuple]) -> None:
    got = rows_of(df.collect())
    assert len(got) == len(expected)
    assert got == expected


def assert_frames_equal(a: DataFrame, b: DataFrame) -> None:
    left, right = rows_of(a.collect()), rows_of(b.collect())
    if left != right:
        only_left = set(left) - set(right)
        only_right = set(right) - set(left)
        raise AssertionError(f"{len(left)} vs {len(right)} rows; only left {sorted(only_left, key=repr)[:5]}; "
                             f"only right {sorted(only_right, key=repr)[:5]}")


def raw_topic(spark, rows, topic: str = "t"):
    """A landed topic from (partition, offset, ts_ms, key, value) tuples; text is UTF-8 encoded."""
    from pyspark.sql import functions as F

    from keyedflow.sources.topics import RAW_TOPIC_SCHEMA

    def enc(v):
        return v.encode("utf-8") if isinstance(v, str) else v

    data = [(enc(k), enc(v), topic, p, o, ms) for p, o, ms, k, v in rows]
    df = spark.createDataFrame(
        data, "key binary, value binary, topic string, partition int, offset long, ms long")
    return df.select(
        "key", "value", "topic", "partition", "offset",
        F.timestamp_millis("ms").alias("timestamp"), F.lit(0).alias("timestamp_type"),
        F.lit(None).cast(RAW_TOPIC_SCHEMA["headers"].dataType).alias("headers"))
