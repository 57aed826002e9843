"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the long columns ``a`` and ``b``.

    In each round every node joins its smallest neighbour, and the graph shrinks
    to the nodes that have none smaller. Equal and reversed edges count once.
    """
    edges = stored(edges.where("a != b").select("a", "b").distinct(), "component_edges")
    roots = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = stored(both.groupBy(F.col("a").alias("node"))
                      .agg(F.least(F.min("b"), F.first("a")).alias("up")), "component_steps")
        # A chain of ever smaller neighbours is followed two steps at once.
        up = step.select(F.col("node").alias("up"), F.col("up").alias("up2"))
        step = stored(step.join(up, "up").select("node", F.col("up2").alias("up")), "component_steps")
        if roots is None:
            roots = step.select("node", F.col("up").alias("root"))
        else:
            to = step.select(F.col("node").alias("root"), "up")
            roots = roots.join(to, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
        roots = stored(roots, "component_roots")
        a, b = (step.select(F.col("node").alias(c), F.col("up").alias(f"{c}_up")) for c in "ab")
        edges = stored(edges.join(a, "a").join(b, "b").where("a_up != b_up")
                       .select(F.least("a_up", "b_up").alias("a"), F.greatest("a_up", "b_up").alias("b"))
                       .distinct(), "component_edges")
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
