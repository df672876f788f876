"""Shards that all hold the sources in the proportions of the whole corpus.

Rows are put in a seeded random order within their source. A row's fractional rank, its place
divided by the size of its source, spreads every source evenly over 0 to 1. Sorting all rows by
it interleaves the sources in proportion, and equal cuts of that order are the shards.

Both orders are numbered without sorting anything in one task: rows fall into cells by the
leading bits of the sort key, cells are counted, and the counts before a cell are added to the
row numbers within it. The keys are hashes and even fractions, so cells are even however large
one source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.workspace import read_table

SHARDS = 24
CELL_BITS = 12


def _before(*keys: str, order: str) -> Column:
    """Rows in the cells before this one."""
    window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("n").over(window), F.lit(0))


def stratified_shards(
    df: DataFrame, shards: int = SHARDS, *, id_col: str = "doc_id", source_col: str = "source", seed: int = 7
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps) to every row.

    Shard sizes differ by one row at most, and so does each source's part of any stretch of a
    shard, up to rounding. A null source is a source of its own. Rows with equal or null ids are
    separate rows, in any order among themselves. An empty table gives no rows.
    """
    cells = 1 << CELL_BITS
    rows = df.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.col(source_col).isNull().alias("no_source"),
        F.xxhash64(F.lit(seed), id_col).alias("draw"),
    ).withColumn("cell", F.shiftright("draw", 64 - CELL_BITS))
    strata = ["source", "no_source"]

    sizes = rows.groupBy(*strata, "cell").agg(F.count("*").alias("n"))
    sizes = sizes.select(
        *strata, "cell", _before(*strata, order="cell").alias("before"),
        F.sum("n").over(Window.partitionBy(*strata)).alias("size"),
    )
    in_cell = F.row_number().over(Window.partitionBy(*strata, "cell").orderBy("draw")) - 1
    ranked = rows.withColumn("rank", in_cell).join(sizes, [*strata, "cell"])
    # The middle of the row's share of its source, in units of 1 / (2 * size).
    middle = 2 * (F.col("rank") + F.col("before")) + 1
    spread = ranked.select(
        "row", *strata, (middle / (2 * F.col("size"))).alias("fraction"),
        F.expr(f"(2 * (rank + before) + 1) * {cells} div (2 * size)").alias("part"),
    )

    parts = spread.groupBy("part").agg(F.count("*").alias("n"))  # one row per cell: bounded
    parts = parts.select("part", _before(order="part").alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    in_part = F.row_number().over(Window.partitionBy("part").orderBy("fraction", *strata)) - 1
    placed = spread.withColumn("rank", in_part).join(parts, "part")
    placed = placed.withColumn("position", F.col("rank") + F.col("before"))
    placed = placed.withColumn("shard", F.expr(f"int(position * {shards} div total)"))
    first = F.expr(f"(shard * total + {shards} - 1) div {shards}")
    return placed.select("row.*", "shard", (F.col("position") - first).alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every row of ``documents``, with the size and checksum of its text."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return stratified_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
