"""Exact nearest vectors with a join over Voronoi cells.

Pivots cut the space into cells, and queries and data fall into the cell of their nearest pivot.
Summaries of the cells bound the inner products between any query of a group and any vector of a
cell. A group of queries gets only the cells that may hold one of its best, and solves its part
locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import written
from tallyspark.llm.vectors import best_of_all, best_rows, usable_vectors

#: Queries in a group or a slice of a large one, and vectors that are compared with them at once.
GROUP_QUERIES, PART_ROWS = 1024, 10_000

#: What is compared in one task: a slice of a group's queries with a part of its data.
TASK = ["number", "slice", "part"]


def _nearest_pivot(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's ``cell``, its distance from the pivot and its length."""

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        squares = (pivots**2).sum(axis=1)
        for frame in frames:
            if len(frame):
                points = np.stack(frame["vector"]).astype(np.float64)
                cell = (squares - 2 * points @ pivots.T).argmin(axis=1)
                away = np.sqrt(((points - pivots[cell]) ** 2).sum(axis=1))
                yield frame.assign(cell=cell.astype(np.int32), away=away, length=np.sqrt((points**2).sum(axis=1)))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInPandas(assign, f"{kinds}, cell int, away double, length double")


def query_groups(pivots: np.ndarray, queries: np.ndarray, size: int) -> np.ndarray:
    """Put cells with near pivots into one group, until it has about ``size`` queries."""
    group, left, number = np.full(len(pivots), -1), queries.astype(float).copy(), 0
    while (left > 0).any():
        seed = int(left.argmax())
        near = np.argsort(((pivots - pivots[seed]) ** 2).sum(axis=1), kind="stable")
        near = near[left[near] > 0]
        taken = near[: max(1, int(np.searchsorted(np.cumsum(left[near]), size, side="right")))]
        group[taken], left[taken] = number, 0
        number += 1
    return group


def needed_cells(pivots: np.ndarray, cells: pd.DataFrame, group: np.ndarray, k: int) -> dict[int, np.ndarray]:
    """The cells that may hold one of the ``k`` best vectors of some query, for each group.

    ``cells`` has, by cell: ``n`` and ``radius`` of the data, and ``reach`` and ``length`` of the queries, their
    largest distance from the pivot and largest length. For a query q near pivot g and a vector x
    near pivot p, q*x lies within reach * |p| + |q| * radius of g*p.
    """
    found = {}
    size = np.sqrt((pivots**2).sum(axis=1))
    n, radius = cells["n"].to_numpy(), cells["radius"].to_numpy()
    for number in range(group.max() + 1):
        needed = np.zeros(len(pivots), dtype=bool)
        for g in np.flatnonzero(group == number):
            middle = pivots @ pivots[g]
            slack = cells["reach"].iat[g] * size + cells["length"].iat[g] * radius
            slack += 1e-9 * (1 + np.abs(middle) + slack)  # more than rounding can make up for
            # The query's own row may be among those counted, so one more is asked for.
            by = np.argsort(-(middle - slack))
            enough = np.searchsorted(np.cumsum(n[by]), k + 1)
            sure = (middle - slack)[by[enough]] if enough < len(by) else -np.inf
            needed |= (middle + slack >= sure) & (n > 0)
        found[number] = np.flatnonzero(needed)
    return found


def dealt_out(
    placed: DataFrame, cells: pd.DataFrame, group: np.ndarray, needed: dict[int, np.ndarray]
) -> tuple[DataFrame, DataFrame]:
    """The queries and the data of each task.

    Each group's share of the data is dealt out in parts. Its queries go to all of them, in slices where
    a cell full of near copies makes the group large.
    """
    routes, homes = [], []
    for number, own in needed.items():
        home = np.flatnonzero(group == number)
        parts = int(-(-cells["n"].to_numpy()[own].sum() // PART_ROWS))
        slices = max(1, int(-(-cells["queries"].to_numpy()[home].sum() // GROUP_QUERIES)))
        routes += [(int(cell), number, parts, slices) for cell in own]
        homes += [(int(cell), number, parts, slices) for cell in home]
    spark, kinds = placed.sparkSession, "cell int, number int, parts int, slices int"

    def one_of(count: str, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.col(count)).cast("int")

    def each_of(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    data = placed.join(spark.createDataFrame(routes, kinds), "cell").withColumn("part", one_of("parts", 0))
    asked = placed.where("asks").join(spark.createDataFrame(homes, kinds), "cell").withColumn("slice", one_of("slices", 1))
    return (
        asked.withColumn("part", each_of("parts")).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), *TASK),
        data.withColumn("slice", each_of("slices")).select("vec_id", "vector", *TASK),
    )


def highest_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, exactly.

    ``vectors`` has ``vec_id, vector``; ``is_query`` tells which rows are queries, and every row but the
    query's own is a candidate. Returns ``query_id, rank, vec_id, score``: ranks from 1, ties to the
    smaller id. With whole-numbered components, scores are exact up to 2^53. Null vectors, and
    those with null or non-finite components, take no part; rows that repeat an id count once;
    queries have fewer results if there are fewer candidates.
    """
    points = written(usable_vectors(vectors).withColumn("asks", F.coalesce(is_query, F.lit(False))), "vectors")
    count = points.count()
    drawn = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(1, round(count**0.5 / 2))).select("vector").collect()
    pivots = np.array([row["vector"] for row in drawn] or [[0.0]], dtype=np.float64)
    placed = written(_nearest_pivot(points, pivots), "vector-cells")
    asking = F.col("asks").cast("int")
    summary = placed.groupBy("cell").agg(
        F.count("*").alias("n"), F.max("away").alias("radius"), F.sum(asking).alias("queries"),
        F.max(F.col("away") * asking).alias("reach"), F.max(F.col("length") * asking).alias("length"),
    )
    cells = summary.toPandas().set_index("cell").reindex(range(len(pivots))).fillna(0)
    group = query_groups(pivots, cells["queries"].to_numpy(), GROUP_QUERIES)
    needed = needed_cells(pivots, cells, group, k)

    asked, data = dealt_out(placed, cells, group, needed)

    def solve(asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(asked) and len(own):
            ids, points = own["vec_id"].to_numpy(), np.stack(own["vector"]).astype(np.float64)
            for start in range(0, len(asked), 256):
                some = asked.iloc[start : start + 256]
                query_ids = some["query_id"].to_numpy()
                score = np.stack(some["query"]).astype(np.float64) @ points.T
                score[query_ids[:, None] == ids[None, :]] = -np.inf
                least = np.partition(score, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                query, point = np.nonzero((score >= least[:, None]) & np.isfinite(score))
                best = best_rows(query_ids[query], ids[point], score[query, point], k)
                query, point = query[best], point[best]
                found.append(
                    pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[point], "score": score[query, point]})
                )
        return pd.concat(found[1:] or found)

    found = (
        asked.groupBy(*TASK).cogroup(data.groupBy(*TASK))
        .applyInPandas(solve, "query_id long, vec_id long, score double")
    )
    return best_of_all(found, k)
