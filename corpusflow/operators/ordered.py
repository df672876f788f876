"""Order-dependent window work (lag, trailing means, carry-forward) split into blocks.

Windows partitioned only by a run or a rank send a whole run to one task. These helpers
partition by (group, block of the order key) instead and pass the few rows a window needs
across a block edge as an explicit halo, so no task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.operators.positions import BLOCK_WIDTH, dense_positions, join_null_safe


def number_within(
    df: DataFrame, within: Sequence[str], order: str, out: str, width: int = BLOCK_WIDTH
) -> DataFrame:
    """Dense 0-based index ``out`` of each row in ``order`` inside each ``within`` group."""
    return dense_positions(
        df, [order], within=within, blocks=[F.floor(F.col(order) / width)], out=out
    )


def with_halo(
    df: DataFrame, idx: str, lookback: int, width: int = BLOCK_WIDTH
) -> DataFrame:
    """Assign each row to block ``idx div width`` and copy the last ``lookback`` rows of a
    block into the next block as halo rows (``__halo`` true). ``idx`` must be dense."""
    if lookback >= width:
        raise ValueError("lookback must be smaller than the block width")
    blk = F.floor(F.col(idx) / width)
    own = df.withColumn("__blk", blk).withColumn("__halo", F.lit(False))
    tail = (
        df.filter(F.pmod(F.col(idx), F.lit(width)) >= width - lookback)
        .withColumn("__blk", blk + 1)
        .withColumn("__halo", F.lit(True))
    )
    return own.unionByName(tail)


def trailing(
    df: DataFrame,
    within: Sequence[str],
    idx: str,
    lookback: int,
    columns: dict[str, "callable"],
    width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Evaluate window expressions over the current row and up to ``lookback`` rows before
    it (by the dense index ``idx`` within ``within``).

    ``columns`` maps an output name to ``f(window_spec) -> Column``.
    """
    halo = with_halo(df, idx, lookback, width)
    spec = Window.partitionBy(*within, "__blk").orderBy(idx)
    out = halo
    for name, fn in columns.items():
        out = out.withColumn(name, fn(spec))
    return out.filter(~F.col("__halo")).drop("__blk", "__halo")


def carry_forward(
    df: DataFrame,
    within: Sequence[str],
    order: str,
    value: Column,
    out: str,
    width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Add ``out``: ``value`` of the nearest earlier row (by ``order``) where it is not null.

    The row itself is excluded. Works per block: the last non-null value of every block is
    carried across blocks on a small per-block table, then filled inside each block.
    """
    within = list(within)
    tagged = df.withColumn("__v", value).withColumn("__blk", F.floor(F.col(order) / width))
    block_last = tagged.filter(F.col("__v").isNotNull()).groupBy(*within, "__blk").agg(
        F.max_by("__v", F.col(order)).alias("__last")
    )
    # One row per block (rows / width of them): the value entering block b is the last
    # non-null block value among the blocks before it.
    blocks = join_null_safe(
        tagged.select(*within, "__blk").distinct(), block_last, [*within, "__blk"], "left"
    )
    before = Window.partitionBy(*within).orderBy("__blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    entering = blocks.withColumn(
        "__enter", F.last("__last", ignorenulls=True).over(before)
    ).drop("__last")
    inner = Window.partitionBy(*within, "__blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    filled = tagged.withColumn("__in", F.last("__v", ignorenulls=True).over(inner))
    res = join_null_safe(filled, entering, [*within, "__blk"], "left")
    return res.withColumn(out, F.coalesce(F.col("__in"), F.col("__enter"))).drop(
        "__v", "__blk", "__in", "__enter"
    )
