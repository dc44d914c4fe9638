"""Helpers for tables of vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, zero: bool = True) -> DataFrame:
    """The rows of ``vectors`` (``vec_id, vector``) that can be compared, once for each id.

    Null vectors, and those with null, infinite or NaN components, are left out, and zero vectors too
    unless ``zero``. Where lengths differ, only those of the most frequent length stay.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("vector") > 0))
    if not zero:
        kept = kept.where(F.exists("vector", lambda x: x != 0))
    lengths = kept.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size("vector") == (lengths["n"] if lengths else 0)).dropDuplicates(["vec_id"])


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of each row of ``a`` with the same row of ``b``, summed in order.

    The order of the sum is fixed, so equal vectors always get equal products.
    """
    total = np.zeros(len(a))
    for x, y in zip(a.T, b.T):
        total += x * y
    return total


def best_rows(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each query: highest score first, ties to the smaller id."""
    by = np.lexsort((vec_id, -score, query))
    begins = np.flatnonzero(np.r_[True, query[by][1:] != query[by][:-1]]) if len(by) else by
    sizes = np.diff(np.r_[begins, len(by)])
    return by[np.arange(len(by)) - np.repeat(begins, sizes) < k]


def best_of_all(found: DataFrame, k: int) -> DataFrame:
    """Merge the results of all parts: ``query_id, rank, vec_id, score`` of each query's ``k`` best."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
