"""Record-level transforms: swap, re-key, map and flat-map values, null skips.

Each takes and returns a DataFrame with the record frame (``key``, ``value``,
``timestamp`` and the source position); all are narrow projections or
filters, so none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def swap_key_value(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """The value becomes the key and the key the value; everything else is kept."""
    others = [c for c in df.columns if c not in (key, value)]
    return df.select(F.col(value).alias(key), F.col(key).alias(value), *others)


def rekey(df: DataFrame, key_expr: Column, key: str = "key") -> DataFrame:
    """Derive a new key from the record."""
    return df.withColumn(key, key_expr)


def map_values(df: DataFrame, value_expr: Column, value: str = "value") -> DataFrame:
    """Replace the value, keeping the key and the rest of the record."""
    return df.withColumn(value, value_expr)


def flat_map_values(df: DataFrame, array_expr: Column, value: str = "value",
                    pos: str = "pos") -> DataFrame:
    """One record becomes zero or more, each with one element of ``array_expr``.

    The element's position is kept in ``pos`` so that it can extend the order.
    """
    others = [c for c in df.columns if c != value]
    return df.select(*others, F.posexplode(array_expr).alias(pos, value))


def drop_null_records(df: DataFrame, cols: tuple[str, ...] = ("key", "value")) -> DataFrame:
    """Skip records with a null in any of ``cols``, as keyed aggregates and joins do."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def drop_negative_time(df: DataFrame, ts_ms: str = "ts_ms") -> DataFrame:
    """Skip records whose producer time is before the epoch (a producer that sent -1)."""
    return df.where(F.col(ts_ms) >= 0)


def repartition_by_key(df: DataFrame, partitions: int | None = None,
                       key: str = "key") -> DataFrame:
    """Bring records with equal keys into one partition."""
    if partitions:
        return df.repartition(partitions, key)
    return df.repartition(key)
