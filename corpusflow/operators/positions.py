"""Dense 0-based positions in a given order, computed without a single-task window.

A global ``row_number() OVER (ORDER BY ...)`` sends every row to one task. Instead:

1. Rows are split into *blocks* by a coarse key that is monotone in the order (for the crawl
   corpus: the shard file and ``line_no div 65536``), so a block holds a bounded number of
   distinct order keys.
2. Rows with equal order keys are interchangeable, so each key group is further split by a
   salt. A group of identical copies - even a third of all rows - is spread over ``salts``
   tasks instead of landing in one.
3. ``row_number`` runs per (key, salt) group. The group sizes are prefix-summed per block,
   the block sizes per group, and the offsets are joined back on the window's own
   partitioning, so the numbered rows are shuffled once.

The rows given are written to the checkpoint folder once, so pass keys and small columns and
join the texts to the result (:mod:`corpusflow.sources.row_keys`).

The per-block table has one row per block, i.e. rows / block width; it is the only table
scanned by a window without a partition key when ``within`` is empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.workspace import checkpoint_root

BLOCK_WIDTH = 1 << 16
DEFAULT_SALTS = 64


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"):
    """Equi-join on ``on`` treating nulls as equal; keeps the left copy of the key columns."""
    renamed = right.select(
        *[F.col(c).alias(f"__r_{c}") if c in on else F.col(c) for c in right.columns]
    )
    cond = None
    for c in on:
        term = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"__r_{c}" for c in on])


def dense_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    *,
    within: Sequence[str] = (),
    blocks: Sequence[Column | str] | None = None,
    out: str = "pos",
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Add ``out``: the dense 0-based rank of each row in ``order`` within ``within`` groups.

    ``blocks`` must be non-decreasing along ``order`` inside each group (default: the first
    order column). Rows equal in every order column get consecutive positions in any order.
    """
    groups = [F.col(c).alias(f"w{i}") for i, c in enumerate(within)]
    order_cols = [_as_col(c).alias(f"o{i}") for i, c in enumerate(order)]
    block_cols = [_as_col(c).alias(f"b{i}") for i, c in enumerate(order[:1] if blocks is None else blocks)]

    # Structs are never null themselves and compare their nulls as equal, so plain equality
    # joins them, and the join can use the window's partitioning.
    tagged = df.select(
        "*",
        F.struct(*groups, *order_cols).alias("__key"),
        F.struct(*groups, *block_cols).alias("__block"),
        F.monotonically_increasing_id().alias("__id"),
    ).withColumn("__salt", F.pmod("__id", F.lit(salts)))
    # The ids depend on the physical row order, which a recomputed shuffle need not repeat.
    # A reliable checkpoint fixes them (and survives lost executors).
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    numbered = tagged.withColumn(
        "__rn", F.row_number().over(Window.partitionBy("__key", "__salt").orderBy("__id")) - 1
    )

    sizes = tagged.groupBy("__block", "__key", "__salt").agg(F.count("*").alias("__n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    in_block = sizes.withColumn(
        "__in", F.sum("__n").over(earlier.partitionBy("__block").orderBy("__key", "__salt"))
    )
    block_starts = (
        tagged.groupBy("__block")
        .agg(F.count("*").alias("__n"))
        .select(
            "__block",
            F.sum("__n")
            .over(earlier.partitionBy(*[f"__block.w{i}" for i in range(len(groups))]).orderBy("__block"))
            .alias("__before"),
        )
    )
    starts = in_block.join(block_starts, "__block").select(
        "__key", "__salt", (F.coalesce("__before", F.lit(0)) + F.coalesce("__in", F.lit(0))).alias("__start")
    )
    placed = numbered.join(starts, ["__key", "__salt"])
    return placed.select(*df.columns, (F.col("__start") + F.col("__rn")).cast("long").alias(out))


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the input has fewer partitions
    than cores (a single large file or row group), before a CPU-heavy Python stage.

    On a many-file input the scan already yields enough partitions and nothing changes.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
