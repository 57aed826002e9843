"""Named tables in a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedflow.sources.topics import read_topic

# Landed topic tables and the topic names their records carry.
TOPIC_TABLES = {
    "word_topic": "text_lines_in",
    "org_pkc_topic": "org_pkc",
    "org_env_topic": "org_env",
    "env_lkc_topic": "env_lkc",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A plain table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed topic table by name, with the fixed topic record schema."""
    return read_topic(spark, table_path(tables_dir, name))
