"""Nearest vectors by inner product, found by beam search in one graph a shard.

Equal vectors are indexed once, with their smallest ids, so copies neither crowd a graph nor a beam.
The different vectors are dealt to shards by hash. Each task builds the graph of a shard
(:mod:`corpusflow.llm.vector_graph`) and saves it in the shared folder; the tasks that search map it
into memory. Every query searches every shard, and its best results are merged.

The largest inner product is the smallest distance once each vector has one more component that
brings all of a shard to the same length.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.shared_arrays import map_array, save_array
from corpusflow.llm.vector_graph import BEAM, EDGES, VectorGraph
from corpusflow.workspace import checkpoint_root, ensure_importable, read_table

K = 20
QUERY_EVERY = 20
SHARD_ROWS = 16_384
QUERY_ROWS = 1024


def _sound(rows: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector other than zero."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("id").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0))


def build_index(vectors: DataFrame, k: int = K, shard_rows: int = SHARD_ROWS) -> tuple[str, DataFrame]:
    """Index ``vectors`` (``id`` long, ``vector`` array of double) for up to ``k`` results a query.

    Returns the folder that holds the index and a small table of its shards (``width, shard``), at most
    one row for every ``shard_rows`` vectors and vector length.
    """
    ensure_importable(vectors.sparkSession)
    folder = f"{checkpoint_root(vectors.sparkSession)}/vector_graphs/{uuid.uuid4().hex}"
    # A query needs the smallest ids of equal vectors only, its own left out. Tasks cut to these before the shuffle.
    copies = Window.partitionBy("vector").orderBy("id")
    few = _sound(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    distinct = few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    sizes = distinct.groupBy(F.size("vector").alias("width")).agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    sizes = sizes.checkpoint()
    # One row for each length of vector.
    placed = distinct.withColumn("width", F.size("vector")).join(F.broadcast(sizes), "width")
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("vector"), "shards").cast("int"))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        name = f"{key[0]}-{key[1]}"
        rows = rows.iloc[np.argsort(rows["ids"].map(lambda ids: ids[0]).to_numpy())]  # the same graph in a repeated task
        points = np.stack(rows["vector"].to_numpy())
        lengths = np.einsum("ij,ij->i", points, points)
        level = np.sqrt(np.maximum(lengths.max() - lengths, 0))
        graph = VectorGraph(np.column_stack([points, level]).astype("f4"))
        save_array(folder, f"{name}.vectors", points)
        save_array(folder, f"{name}.points", graph.points)
        save_array(folder, f"{name}.edges", graph.edges)
        save_array(folder, f"{name}.ids", np.concatenate(rows["ids"].to_numpy()).astype("i8"))
        save_array(folder, f"{name}.ends", np.cumsum(rows["ids"].map(len)).to_numpy("i8"))
        return pd.DataFrame([key], columns=["width", "shard"])

    return folder, placed.groupBy("width", "shard").applyInPandas(build, "width int, shard int").checkpoint()


class _Shard:
    def __init__(self, folder: str, name: str, width: int):
        self.vectors = map_array(folder, f"{name}.vectors", "f8").reshape(-1, width)
        points = np.array(map_array(folder, f"{name}.points", "f4").reshape(-1, width + 1))
        self.graph = VectorGraph(points, np.array(map_array(folder, f"{name}.edges", "i4").reshape(-1, EDGES)))
        self.ids, self.ends = map_array(folder, f"{name}.ids", "i8"), map_array(folder, f"{name}.ends", "i8")

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int) -> Iterator[tuple[int, int, float]]:
        """``query_id, id, score`` of the ``k`` best rows found for each query."""
        # The beam holds enough different vectors for k results besides the query's own.
        found, _ = self.graph.search(np.column_stack([queries, np.zeros(len(queries))]).astype("f4"), max(beam, k + 1))
        for query_id, query, near in zip(query_ids.tolist(), queries, found):
            near = near[near >= 0]
            scores = np.einsum("ij,j->i", self.vectors[near], query)
            starts = np.where(near > 0, self.ends[near - 1], 0)
            counts = self.ends[near] - starts
            at = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
            ids, scores = self.ids[at], np.repeat(scores, counts)
            order = np.lexsort((ids, -scores))
            for i in order[ids[order] != query_id][:k].tolist():
                yield query_id, int(ids[i]), float(scores[i])


def search_index(queries: DataFrame, folder: str, shards: DataFrame, k: int = K, beam: int = BEAM) -> DataFrame:
    """The ``k`` rows of the index with the highest inner product found for each row of ``queries``.

    Returns ``query_id, rank, id, score``; ties go to smaller ids. Rows with the query's own id are left
    out, and only vectors of its length are compared. A wider ``beam`` finds more and takes longer.
    """
    ensure_importable(queries.sparkSession)
    # At most one row for each shard.
    asked = _sound(queries).select("id", "vector", F.size("vector").alias("width")).join(F.broadcast(shards), "width")
    # The queries of a shard are spread over tasks.
    asked = asked.repartition("shard", F.pmod(F.xxhash64("id"), F.lit(16))).sortWithinPartitions("width", "shard")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (width, number), rows in batch.groupby(["width", "shard"]):
                shard = _Shard(folder, f"{width}-{number}", width)
                for at in range(0, len(rows), QUERY_ROWS):
                    few = rows.iloc[at : at + QUERY_ROWS]
                    best = shard.best(few["id"].to_numpy(), np.stack(few["vector"].to_numpy()), k, beam)
                    yield pd.DataFrame(best, columns=["query_id", "id", "score"])

    found = asked.mapInPandas(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector of ``embeddings``."""
    vector = F.col("embedding").cast("array<double>").alias("vector")
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), vector)
    found = search_index(rows.where(F.col("id") % QUERY_EVERY == 0), *build_index(rows))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
