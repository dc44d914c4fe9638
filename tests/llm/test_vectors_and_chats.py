"""Nearest vectors against brute force, and chat trees against the turns they came from."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tallyspark.llm.chat_tree import chat_trees, read_chats
from tallyspark.llm.queries import nearest_neighbours
from tallyspark.llm.vector_cells import dealt_out, highest_products
from tallyspark.llm.vector_graph import VectorGraph, nearest_vectors, query_blocks
from tests.conftest import table_folder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "vec_id long, vector array<double>"
#: Made-up rows that take no part.
ODD = [(9001, None), (9002, [1.0, None, 2.0]), (9003, [1.0, float("nan"), 0.0]), (9004, [float("inf"), 0.0, 0.0]), (9005, [1.0])]


def best(points, query, k):
    scores = [(-sum(a * b for a, b in zip(points[query], v)), i) for i, v in points.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_exact_products_with_ties_and_copies(spark):
    rng = np.random.default_rng(2)
    points = {i: rng.integers(-9, 9, 3).astype(float).tolist() for i in range(400)}
    points |= {i: [3.0, 3.0, 3.0] for i in range(400, 600)} | {600: [0.0, 0.0, 0.0]}
    rows = list(points.items()) + ODD + [(5, points[5])]
    found = highest_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, k=4)
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert by_query == {q: best(points, q, 4) for q in range(0, 601, 50)}


def test_queries_of_a_large_cell_are_sliced(spark, monkeypatch):
    monkeypatch.setattr("tallyspark.llm.vector_cells.GROUP_QUERIES", 20)
    sizes = []

    def watched(*args):
        asked, data = dealt_out(*args)
        sizes.extend(r["count"] for r in asked.groupBy("number", "slice", "part").count().collect())
        return asked, data

    monkeypatch.setattr("tallyspark.llm.vector_cells.dealt_out", watched)
    points = {i: [3.0, 3.0, 3.0] if i < 400 else [float(i % 7), float(i % 11), 1.0] for i in range(600)}
    found = highest_products(spark.createDataFrame(list(points.items()), SCHEMA), F.col("vec_id") % 2 == 0, k=3)
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert by_query == {q: best(points, q, 3) for q in range(0, 600, 2)}
    assert sum(sizes) == 300 and max(sizes) < 50


def test_graph_search_finds_nearly_all_neighbours(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 24))
    points[2000:2700] = points[0] + rng.normal(size=(700, 24)) * 0.01  # a cloud of near copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9000, [0.0] * 24)]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=10, shard_rows=1500).toPandas()
    scores, hits = points @ points.T, 0
    np.fill_diagonal(scores, -np.inf)
    for query, own in found.groupby("query_id"):
        assert own["rank"].tolist() == list(range(1, 11)) and query not in set(own["vec_id"])
        assert own["vec_id"].nunique() == 10
        hits += (own["score"] >= np.sort(scores[query])[-10] - 1e-9).sum()
    assert found["query_id"].nunique() == 150 and hits / 1500 >= 0.9


def test_blocks_of_queries_are_bounded_and_find_the_same(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i, p.tolist()) for i, p in enumerate(rng.normal(size=(1200, 8)))]
    vectors = spark.createDataFrame(rows, SCHEMA)

    def found():
        return sorted(map(tuple, nearest_vectors(vectors, F.col("vec_id") % 4 == 0, k=5, shard_rows=600).collect()))

    whole = found()
    monkeypatch.setattr("tallyspark.llm.vector_graph.BLOCK_QUERIES", 50)
    assert found() == whole and len(whole) == 1500
    queries = vectors.where("vec_id % 4 = 0").toDF("query_id", "query")
    sizes = [r["count"] for r in query_blocks(queries, 2)[0].groupBy("shard", "block").count().collect()]
    assert sum(sizes) == 600 and max(sizes) < 100


def test_walks_reach_every_vector_once():
    rng = np.random.default_rng(9)
    for n in [*range(2, 21), 40, 60] * 5:
        points = rng.integers(-3, 4, (n, int(rng.integers(1, 5)))).astype(float) * rng.choice([0.1, 1.0, 9.0], (n, 1))
        for query, point, _ in VectorGraph(points).search(points):
            assert sorted(zip(query.tolist(), point.tolist())) == [(q, p) for q in range(n) for p in range(n)]


def test_embeddings_find_nearly_all_neighbours(spark):
    folder = table_folder("sf0.1")
    ids, vectors = zip(*spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect())
    points, ids = np.array(vectors, float), np.array(ids)
    found = nearest_neighbours(spark, folder).toPandas()
    assert not found.duplicated(["query_id", "vec_id"]).any() and (found.groupby("query_id").size() == 20).all()
    wanted = set()
    for q in np.flatnonzero(ids % 20 == 0):
        score = points @ points[q]
        score[q] = -np.inf
        wanted |= {(ids[q], i) for i in ids[np.argsort(-score)[:20]]}
    assert len(wanted & set(zip(found["query_id"], found["vec_id"]))) >= 0.9 * len(wanted)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], SCHEMA)
    for search in (nearest_vectors, highest_products):
        assert [tuple(r) for r in search(two, F.col("vec_id") == 0, k=3).collect()] == [(0, 1, 1, 0.5)]
        assert search(two.limit(0), F.col("vec_id") == 0, k=3).count() == 0


def test_chats_share_beginnings_and_read_back(spark):
    # Made-up turns; some say the template's own control strings.
    first, other = ("user", "Hi <|end|> \\<| there\\"), ("assistant", "<\\| a \\\\ <|says|>")
    chats = {
        1: [first, other, ("user", "x")], 2: [first, other], 3: [first, ("assistant", "different")],
        4: [("system", ""), first], 5: [first, other, ("user", "x")], 6: [(None, None)],
    }
    rows = [(c, t, role, text) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    nodes, leaves = chat_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), RANKS)
    read = {r["conv_id"]: [(t["role"], t["text"]) for t in r["turns"]] for r in read_chats(nodes, leaves).collect()}
    assert read == {c: [(role or "", text or "") for role, text in turns] for c, turns in chats.items()}

    nodes = {n["node_id"]: n for n in nodes.collect()}
    assert len(nodes) == 4 + 2 + 1
    for tree in {n["tree_id"] for n in nodes.values()}:
        own = sorted((n["begin"], n["end"]) for n in nodes.values() if n["tree_id"] == tree)
        assert own[0][0] == 0 and all(a[1] == b[0] for a, b in zip(own, own[1:]))
    for n in nodes.values():
        above, at = [], n["parent_id"]
        while at:
            above.append(nodes[at])
            at = nodes[at]["parent_id"]
        assert len(n["ids"]) == 4 * (n["end"] - n["begin"])
        attended = [i for begin, end in n["attends"] for i in range(begin, end)]
        assert attended == [i for a in reversed(above) for i in range(a["begin"], a["end"])]
        assert n["position"] == len(attended)
        assert (n["loss_begin"] is not None) == n["formatted"].startswith("<|turn|>assistant")


def test_learned_texts_are_read_from_under_the_mask(spark):
    # Made-up turns.
    rows = [(1, 0, "user", "Say it"), (1, 1, "assistant", "é <|end|> \\ two  words"), (2, 0, "assistant", "")]
    nodes, paths = chat_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), RANKS)

    def texts(nodes):
        return {r["conv_id"]: [t["text"] for t in r["turns"]] for r in read_chats(nodes, paths, RANKS).collect()}

    assert texts(nodes) == {1: ["Say it", rows[1][3]], 2: [""]}
    wrong = texts(nodes.withColumn("loss_end", F.col("loss_end") + 1))
    assert wrong[1][0] == "Say it" and wrong[1][1] != rows[1][3] and wrong[2] != [""]


def test_chat_trees_are_laid_out_depth_first(spark):
    # Made-up turns of two letters, so that many chats branch off each other.
    rng = np.random.default_rng(8)
    chats = {c: ["".join(rng.choice(["a", "b"], 1)) for _ in range(rng.integers(1, 9))] for c in range(60)}
    rows = [(c, t, "user", text, "x") for c, turns in chats.items() for t, text in enumerate(turns)]
    schema = "conv_id long, turn long, role string, text string, chain_id string"
    nodes, paths = chat_trees(spark.createDataFrame(rows, schema), RANKS)
    read = {r["conv_id"]: [t["text"] for t in r["turns"]] for r in read_chats(nodes, paths).collect()}
    assert read == chats
    nodes = nodes.select("node_id", "parent_id", "tree_id", "begin", "end", "at").collect()
    assert len(nodes) == len({tuple(turns[:n]) for turns in chats.values() for n in range(1, len(turns) + 1)})
    for tree in {n["tree_id"] for n in nodes}:
        path = []
        for n in sorted((n for n in nodes if n["tree_id"] == tree), key=lambda n: n["begin"]):
            assert n["at"] <= len(path)
            path = path[: n["at"]] + [n["node_id"]]
            assert n["parent_id"] == (path[-2] if n["at"] else None)
    empty = spark.createDataFrame([], schema)
    assert read_chats(*chat_trees(empty, RANKS)).count() == 0
