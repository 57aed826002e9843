"""Bounded-memory summaries: distinct counts and heavy hitters.

``approx_distinct_by_key`` uses Spark's HyperLogLog sketches, which are merged
and so never shuffle the distinct values themselves. A sketch of few values is
small, so a task can hold those of very many keys.

``heavy_hitters`` keeps a Misra-Gries summary of ``capacity`` counters per
task, built from vectorized batch counts, and merges the summaries in one
small aggregation. Estimates never exceed the true count and fall short by at
most N / (capacity + 1), N being the number of items, so a capacity of 1000
bounds the error by 0.1% of N.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.session import ship_library


def approx_distinct_by_key(df: DataFrame, key: str, value: str, out: str,
                           rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct ``value`` per ``key`` (relative std. error ``rsd``)."""
    # The error is 1.04 / sqrt(2 ** bits). Values are hashed first, as a sketch passes over empty texts.
    bits = min(21, max(4, ceil(2 * log2(1.04 / rsd))))
    hashed = F.when(F.col(value).isNotNull(), F.xxhash64(value))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(bits)))
    return df.groupBy(key).agg(F.coalesce(estimate, F.lit(0)).cast("long").alias(out))


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    """Shrink a counter set to ``capacity`` counters by subtracting the next count.

    Counters that reach zero are kept (up to ``capacity``), so that a summary
    still names enough candidates when many items are equally rare.
    """
    if len(counts) <= capacity:
        return counts
    ordered = counts.sort_values(ascending=False, kind="stable")
    cut = ordered.iloc[capacity]
    return ordered.iloc[:capacity] - cut


def _summaries(item: str, capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[item].value_counts(dropna=True)
            summary = _reduce(summary.add(counts, fill_value=0).astype("int64"), capacity)
        yield pd.DataFrame({item: summary.index.astype(object), "count": summary.values})
    return summarize


def heavy_hitters(items: DataFrame, item: str, capacity: int = 1000) -> DataFrame:
    """Misra-Gries estimates for ``items[item]``: (item, est_count) rows.

    Each task folds its Arrow batches into ``capacity`` counters; the per-task
    summaries (at most ``capacity`` rows each) are summed per item. Each task
    undercounts an item by at most its own item count / (capacity + 1), so the
    sums undercount by at most N / (capacity + 1).
    """
    ship_library(items.sparkSession)
    schema = T.StructType([T.StructField(item, T.StringType()),
                           T.StructField("count", T.LongType())])
    local = items.select(item).mapInPandas(_summaries(item, capacity), schema)
    return local.groupBy(item).agg(F.sum("count").cast("long").alias("est_count"))
