"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import written


def _to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the least node around it: only the larger ones, or the rest.

    The least neighbour is an aggregate, so a node with very many edges is no burden.
    """
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    linked = around.join(least, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return linked.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node of each node's component: ``a, b`` with ``b < a``.

    ``edges`` has columns ``a, b`` with ``b < a``. Nodes that are the least of their component have no
    row. Each round links larger neighbours, then smaller ones, to the least node around; the
    number of rounds grows with the logarithm of the longest path.
    """
    state = None
    while True:
        edges = written(_to_least(_to_least(edges, larger=True), larger=False), "components")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges
        state = now
