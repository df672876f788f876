"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.workspace import checkpoint_root


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest of them: larger neighbours only, or smaller
    ones with the node itself."""
    if upward:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = links.join(least.hint("merge"), "a")  # both grow with the graph
    if upward:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, long), root being the component's smallest.

    Alternates two steps that turn each neighbourhood into a star, until nothing changes; the
    number of rounds grows with the logarithm of the graph's size. Links are written to the
    shared checkpoint folder after each round. An empty table gives no rows.
    """
    checkpoint_root(links.sparkSession)
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40)))
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, links.select(state).first()[0]
    while before != now:
        links = _stars(_stars(links, True), False).checkpoint()
        before, now = now, links.select(state).first()[0]
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", F.col("node").alias("root")))
