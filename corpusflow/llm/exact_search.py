"""Exact nearest vectors by inner product, skipping most exact comparisons.

A vector is cut into segments, each summed up by its mean and standard deviation. For two
segments of m components the inner product is at most m * (mean * mean' + deviation * deviation'),
which bounds the distance of the vectors from below. Finer segments give tighter bounds. Each
pair is bounded coarse to fine and compared exactly only if it can still reach the query's best
results so far.

Rows are packed into blocks of bounded size and every block of queries meets every block of
candidates once, so tasks are equal whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.workspace import ensure_importable, read_table

K = 5
QUERY_EVERY = 50
BLOCK_ROWS = 2048
SEGMENTS = (1, 4, 16)


def segment_bounds(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Statistics whose inner product is at least that of the vectors they stand for."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    columns = [np.sqrt(p.shape[1]) * f(p, axis=1) for p in parts for f in (np.mean, np.std)]
    return np.stack(columns, axis=1)


def best_matches(query_ids, queries, ids, vectors, k: int) -> Iterator[tuple[int, int, float]]:
    """``(query_id, id, score)`` of each query's ``k`` best rows of one block; ties to smaller ids."""
    levels = [(segment_bounds(queries, s), segment_bounds(vectors, s)) for s in SEGMENTS]
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0) + 1e-6
    for i, query_id in enumerate(query_ids):
        alive = np.flatnonzero(ids != query_id)
        # The rows that look best on the finest level set the score to beat.
        finest = levels[-1][1][alive] @ levels[-1][0][i]
        likely = alive[np.argpartition(-finest, k - 1)[:k]] if len(alive) > k else alive
        beat = (vectors[likely] @ queries[i]).min(initial=np.inf) if len(likely) == k else -np.inf
        for own, others in levels:
            alive = alive[others[alive] @ own[i] + slack[i] >= beat]
        scores = vectors[alive] @ queries[i]
        for j in np.lexsort((ids[alive], -scores))[:k]:
            yield query_id, ids[alive[j]], scores[j]


def _blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Rows of one width packed into blocks: ``width, ids, vectors`` (both binary)."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list] = {}

        def block(width: int) -> pd.DataFrame:
            ids, rows = zip(*held.pop(width))
            row = (width, np.array(ids, "i8").tobytes(), np.array(rows, "f8").tobytes())
            return pd.DataFrame([row], columns=["width", "ids", "vectors"])

        for batch in batches:
            for row_id, vector in zip(batch["id"], batch["vector"]):
                width = len(vector)
                held.setdefault(width, []).append((row_id, vector))
                if len(held[width]) == block_rows:
                    yield block(width)
        for width in list(held):
            yield block(width)

    return vectors.mapInPandas(pack, "width int, ids binary, vectors binary")


def top_k(queries: DataFrame, vectors: DataFrame, k: int = K, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each query's ``k`` rows of ``vectors`` with the highest inner product, ties to smaller ids.

    Both tables have ``id`` (long) and ``vector`` (array of double). Rows whose id or vector is
    null or empty, or whose vector holds a null, NaN or infinity, take no part; only vectors of
    equal length are compared, and rows with the query's own id are left out. Scores are exact for
    whole numbers up to 2**53. Returns ``query_id, rank, id, score``.
    """
    ensure_importable(vectors.sparkSession)
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.col("id").isNotNull() & (F.size("vector") > 0) & ~odd
    ours = _blocks(queries.where(sound), block_rows).select(
        "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    )
    theirs = _blocks(vectors.where(sound), block_rows).withColumnRenamed("width", "their_width")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                block = [np.frombuffer(b, kind) for b, kind in ((r.query_ids, "i8"), (r.queries, "f8"), (r.ids, "i8"), (r.vectors, "f8"))]
                block[1], block[3] = block[1].reshape(-1, r.width), block[3].reshape(-1, r.width)
                yield pd.DataFrame(best_matches(*block, k), columns=["query_id", "id", "score"])

    # Blocks, not rows, are paired; a few blocks a task keep the tasks even.
    pairs = ours.join(theirs, F.col("width") == F.col("their_width")).drop("their_width")
    pairs = pairs.repartition(F.xxhash64("query_ids", "ids"))
    found = pairs.mapInPandas(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector of ``embeddings``, on components in 256ths."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = read_table(spark, folder, "embeddings").where(finite).select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    found = top_k(rows.where(F.col("id") % QUERY_EVERY == 0), rows)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
