"""Versioned tables kept by ``foreachBatch`` sinks.

A sink that keeps its own state writes, for micro-batch N, the new state to
``<path>/v=N``. A retried micro-batch reads the newest version below N again
and overwrites ``v=N``, so a retry or a restart from the checkpoint neither
loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyedflow.sources.files import exists, list_names


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers under ``path`` (folders ``v=N`` with a success marker)."""
    found = []
    for name in list_names(spark, path):
        if name.startswith("v=") and exists(spark, f"{path}/{name}/_SUCCESS"):
            found.append(int(name[2:]))
    return sorted(found)


def read_before(spark: SparkSession, path: str, version: int,
                schema: T.StructType) -> DataFrame:
    """The newest committed version below ``version``, or an empty table."""
    older = [v for v in versions(spark, path) if v < version]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/v={older[-1]}")


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    found = versions(spark, path)
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/v={found[-1]}")


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/v={version}")
