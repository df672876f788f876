"""Approximate vector search against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq

from corpusflow.llm import graph_search, vector_graph


def exact(ids, vectors, queries, k):
    best = {}
    for q in queries:
        scores = vectors @ vectors[q]
        order = np.lexsort((ids, -scores))
        best[int(ids[q])] = [int(ids[i]) for i in order if i != q][:k]
    return best


def test_graph_finds_near_points_of_different_lengths():
    draw = np.random.default_rng(1)
    points = (draw.normal(size=(3000, 12)) * draw.uniform(0.1, 3, (3000, 1))).astype("f4")
    graph = vector_graph.VectorGraph(points)
    found, _ = graph.search(points[:200])
    gaps = ((points[:200, None] - points[None]) ** 2).sum(axis=2)
    nearest = np.argsort(gaps, axis=1)[:, :10]
    assert np.mean([len(np.intersect1d(f[:10], n)) for f, n in zip(found, nearest)]) > 9.5
    assert graph.edges.max() < 3000 and all(len(set(e[e >= 0])) == (e >= 0).sum() for e in graph.edges)


def test_small_tables_with_copies_are_searched_exactly(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-2, 3, (150, 3)).astype(float)  # many equal vectors and ties
    vectors[60:] = vectors[60]
    usable = np.flatnonzero(np.abs(vectors).sum(axis=1))
    odd = [(900, None), (901, []), (902, [float("nan")] * 3), (903, [None] * 3), (904, [0.0] * 3), (905, [1.0, 2.0]), (None, [9.0] * 3)]
    rows = [(int(i), vectors[i].tolist()) for i in usable] + odd
    table = spark.createDataFrame(rows, "id long, vector array<double>").selectExpr("*", "1 as score", "2 as shard").repartition(4)
    index = graph_search.build_index(table.select("id", "vector"), k=20, shard_rows=10)
    got = {}
    for r in graph_search.search_index(table.where("id % 10 = 0 or id > 899"), *index).orderBy("query_id", "rank").collect():
        assert r["score"] == vectors[r["query_id"]] @ vectors[r["id"]]
        got.setdefault(r["query_id"], []).append(r["id"])
    assert got == exact(usable, vectors[usable], [i for i, v in enumerate(usable) if v % 10 == 0], 20)
    folder, shards = graph_search.build_index(table.select("id", "vector").limit(0))
    assert graph_search.search_index(table, folder, shards).count() == 0


def test_recall_on_embeddings(spark, data_dir):
    table = pq.read_table(f"{data_dir}/sf0.1/embeddings.parquet")
    ids, vectors = table["vec_id"].to_numpy(), np.stack(table["embedding"].to_numpy()).astype("f8")
    want = exact(ids, vectors, np.flatnonzero(ids % 20 == 0), 20)
    got = {}
    for r in graph_search.near_embeddings(spark, f"{data_dir}/sf0.1").orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len({*got[q]} & {*want[q]}) / 20 for q in want]) > 0.95
