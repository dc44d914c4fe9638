"""Approximate nearest neighbours from a pruned, directed graph of vectors.

Vectors are spread over shards, and each shard builds a graph of its own. A vector joins the graph
by a greedy search for its neighbours. Pruning then keeps a neighbour only if no kept one is
clearly closer to it, so that edges point in different directions. A query walks the graph of
every shard with a beam of the nearest vectors found so far, and the best of all shards win.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import written
from tallyspark.llm.vectors import best_of_all, best_rows, products, usable_vectors

#: Queries that walk a shard's graph in one task, about.
BLOCK_QUERIES = 8192


class VectorGraph:
    """Graph over the rows of ``points``; nearness is the inner product.

    ``degree``: most edges of a vector. ``beam``: vectors that a search keeps. ``slack``: how much
    closer to a kept neighbour another one must be than to the vector itself to be pruned.

    A dense cloud of near copies would fill the beam and end a search early. Vectors closer to one in
    the graph than ``same`` of the mean squared distance therefore stay out of the graph. They
    belong to that one, and a search that finds it compares them all.
    """

    def __init__(self, points: np.ndarray, degree: int = 32, beam: int = 64, slack: float = 1.2, same: float = 0.05):
        # One more coordinate gives all points the same length. The largest inner product with a
        # query, whose own extra coordinate is 0, then is the smallest distance.
        square = (points.astype(np.float64) ** 2).sum(axis=1)
        extra = np.sqrt(np.maximum(square.max() - square, 0))
        self.points = np.column_stack([points, extra]).astype(np.float32)
        self.degree, self.beam, self.slack = degree, beam, np.float32(slack**2)
        self.vectors = points
        n = len(points)
        self.same = same * 2 * float(self.points.var(axis=0).sum())
        self.owner = np.arange(n)
        self.edges = np.full((n, degree), -1, dtype=np.int32)
        order = np.random.default_rng(0).permutation(n)
        nearest_mean = self.points @ self.points.mean(axis=0)
        self.entry = int(nearest_mean.argmax())
        order = np.r_[self.entry, order[order != self.entry]]
        done = 1
        while done < n:
            batch = order[done : done + min(done, 512)]
            self._insert(batch)
            done += len(batch)
        self._adopt_unreachable()
        self.members = np.argsort(self.owner, kind="stable")
        self.sizes = np.bincount(self.owner, minlength=n)
        self.begins = np.cumsum(self.sizes) - self.sizes

    def _insert(self, batch: np.ndarray) -> None:
        found, away = self._walk(self.points[batch])
        copies = away[:, 0] <= self.same
        self.owner[batch[copies]] = found[copies, 0]
        batch, found = batch[~copies], found[~copies]
        if not len(batch):
            return
        self.edges[batch] = self._pruned(batch, found)
        # Edges back: those that find a vector among their neighbours become neighbours of it.
        source, target = np.repeat(batch, self.degree), self.edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.lexsort((((self.points[source] - self.points[target]) ** 2).sum(axis=1), target))
        source, target = source[by], target[by]
        nodes, first, times = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, times)
        near = place < 2 * self.degree
        back = np.full((len(nodes), min(2 * self.degree, times.max())), -1, dtype=np.int32)
        back[np.repeat(np.arange(len(nodes)), times)[near], place[near]] = source[near]
        self.edges[nodes] = self._pruned(nodes, np.column_stack([self.edges[nodes], back]))

    def _adopt_unreachable(self) -> None:
        """Hand vectors that no walk reaches, since pruning cut all edges to them, to the nearest one that it does reach."""
        reached = np.zeros(len(self.points) + 1, dtype=bool)
        reached[[self.entry, -1]] = True
        step = np.array([self.entry])
        while len(step):
            step = np.unique(self.edges[step])
            step = step[~reached[step]]
            reached[step] = True
        lost = np.flatnonzero(~reached[:-1] & (self.owner == np.arange(len(self.points))))
        for start in range(0, len(lost), 128):
            own = lost[start : start + 128]
            self.owner[own] = self._walk(self.points[own])[0][:, 0]
        self.owner = self.owner[self.owner]

    def _pruned(self, nodes: np.ndarray, found: np.ndarray) -> np.ndarray:
        """The neighbours to keep for each node, out of those ``found`` (-1: none)."""
        rows = np.arange(len(nodes))
        # Seen from the node, close neighbours keep their exact distances in single precision.
        offset = self.points[found] - self.points[nodes][:, None]
        away = (offset**2).sum(axis=-1)
        between = away[:, :, None] + away[:, None, :] - 2 * (offset @ offset.transpose(0, 2, 1))
        away[(found < 0) | (found == nodes[:, None])] = np.inf
        kept = np.full((len(nodes), self.degree), -1, dtype=np.int32)
        left = away.copy()
        for i in range(self.degree):
            best = left.argmin(axis=1)
            some = np.isfinite(left[rows, best])
            if not some.any():
                break
            kept[some, i] = found[rows, best][some]
            left[self.slack * between[rows, best] <= away] = np.inf
            left[rows, best] = np.inf
        return kept

    def _walk(self, queries: np.ndarray, width: int | None = None, steps_at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """Walk towards each query; returns the beams, nearest first, and their distances."""
        width = width or self.beam
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, len(self.points) + 1), dtype=bool)  # the last is for missing edges
        seen[:, [self.entry, -1]] = True
        beam = np.full((n, width), -1, dtype=np.int32)
        away = np.full((n, width), np.inf, dtype=np.float32)
        beam[:, 0] = self.entry
        away[:, 0] = ((queries - self.points[self.entry]) ** 2).sum(axis=1)
        fresh = beam >= 0
        place = np.arange(min(steps_at_once, width) * self.degree)
        last = np.zeros(seen.shape, dtype=np.int32)
        while fresh.any():
            # The beam is in order, so the first fresh places are the nearest ones.
            step = np.argsort(~fresh, axis=1, kind="stable")[:, :steps_at_once]
            going = fresh[rows, step]
            fresh[rows, step] = False
            near = np.where(going[:, :, None], self.edges[beam[rows, step]], -1).reshape(n, -1)
            last[rows, near] = place  # nodes that share a neighbour list it once
            new = ~seen[rows, near] & (last[rows, near] == place)
            seen[rows, near] = True
            near = np.where(new, near, -1)
            gap = np.full(near.shape, np.inf, dtype=np.float32)
            owner, at = np.nonzero(new)
            gap[owner, at] = ((queries[owner] - self.points[near[owner, at]]) ** 2).sum(axis=1)
            both, far = np.column_stack([beam, near]), np.column_stack([away, gap])
            best = np.argsort(far, axis=1, kind="stable")[:, :width]
            fresh = np.column_stack([fresh, new])[rows, best]
            beam, away = both[rows, best], far[rows, best]
        return beam, away

    def search(self, queries: np.ndarray, at_once: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For blocks of queries: number of the query, point found, and their inner product.

        Queries keep twice as many vectors on their way as those that join the graph.
        """
        padded = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        for start in range(0, len(padded), at_once):
            beam, _ = self._walk(padded[start : start + at_once], width=2 * self.beam)
            query, place = np.nonzero(beam >= 0)
            found = beam[query, place]
            sizes = self.sizes[found]
            query = np.repeat(query, sizes) + start
            within = np.arange(len(query)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            point = self.members[np.repeat(self.begins[found], sizes) + within]
            score = [
                products(queries[query[i : i + 100_000]], self.vectors[point[i : i + 100_000]])
                for i in range(0, len(query), 100_000)
            ]
            yield query, point, np.concatenate(score)


def query_blocks(queries: DataFrame, shards: int) -> tuple[DataFrame, int]:
    """Deal ``queries`` (``query_id, query``) into blocks, each of which goes to every shard; also the number of blocks."""
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)).cast("int")
    return queries.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")), blocks


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, shard_rows: int = 8192) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    ``vectors`` has ``vec_id, vector``; ``is_query`` tells which rows are queries, and every row but the
    query's own is a candidate. Returns ``query_id, rank, vec_id, score``: ranks from 1, ties to the
    smaller id, scores in double precision. Null and zero vectors, and those with null or
    non-finite components, take no part; rows that repeat an id count once; queries have fewer
    results if there are fewer candidates. The search is approximate: see the tests for its recall.
    """
    points = written(usable_vectors(vectors, zero=False), "vectors")
    shards = max(1, -(-points.count() // shard_rows))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    asking = points.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    queries, blocks = query_blocks(asking, shards)

    def build(own: pd.DataFrame) -> pd.DataFrame:
        graph = VectorGraph(np.stack(own["vector"]).astype(np.float64))
        return pd.DataFrame({"shard": own["shard"].iloc[:1], "graph": [pickle.dumps((own["vec_id"].to_numpy(), graph))]})

    # Each graph is built once, and read by the tasks of all blocks.
    graphs = points.withColumn("shard", shard).groupBy("shard").applyInPandas(build, "shard int, graph binary")
    copies = written(graphs, "vector-graphs").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(asked) and len(own):
            ids, graph = pickle.loads(own["graph"].iloc[0])
            query_ids = asked["query_id"].to_numpy()
            for query, point, score in graph.search(np.stack(asked["query"]).astype(np.float64)):
                other = query_ids[query] != ids[point]
                query, point, score = query_ids[query[other]], ids[point[other]], score[other]
                best = best_rows(query, point, score, k)
                parts.append(pd.DataFrame({"query_id": query[best], "vec_id": point[best], "score": score[best]}))
        return pd.concat(parts[1:] or parts)

    found = (
        queries.groupBy("shard", "block")
        .cogroup(copies.groupBy("shard", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    return best_of_all(found, k)
