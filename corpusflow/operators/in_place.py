"""Numbers for rows that stay where they were read.

A scan reads a file in pieces (splits), each from first to last row in one task. So a row's number is
the number of rows in earlier pieces plus its place within its own. The first comes from an index with
one row a piece, the second from counting along while the rows pass by; nothing else has to move.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.workspace import ensure_importable


def count_along(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """For each value, how many equal ones stood directly before it."""
    last, run = None, 0
    for batch in batches:
        values = batch.to_numpy()
        if not len(values):
            yield pd.Series([], dtype="i8")
            continue
        new = np.concatenate([[last is None or values[0] != last], values[1:] != values[:-1]])
        at = np.arange(len(values))
        begun = np.maximum.accumulate(np.where(new, at, -1))
        places = np.where(begun < 0, at + run, at - begun)
        last, run = values[-1], int(places[-1]) + 1
        yield pd.Series(places)


def place_within(df: DataFrame, piece: Sequence[str]) -> Column:
    """The row's place among the rows of its ``piece``, which follow each other in one task."""
    ensure_importable(df.sparkSession)

    @F.pandas_udf("long")
    def place(pieces: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return count_along(pieces)

    # It depends on the rows before, so no filter may be moved across it.
    return place.asNondeterministic()(F.xxhash64(*piece))


def piece_starts(counts: DataFrame, order: Sequence[str], within: Sequence[str] = (), out: str = "start") -> DataFrame:
    """Add ``out``: the rows in earlier pieces, by ``order``; ``counts`` has one row a piece with ``n``."""
    earlier = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(out, F.coalesce(F.sum("n").over(earlier), F.lit(0)))


def number_rows(df: DataFrame, starts: DataFrame, piece: Sequence[str], out: str) -> DataFrame:
    """Add ``out``, the start of the row's piece in ``starts`` plus its place in it.

    ``starts`` has the columns ``piece`` and ``start`` and a row or more for every piece that a scan
    reads; by default that is one in 128 MB, so it is sent to all tasks. Fails if the files were cut
    differently when it was made.
    """
    placed = df.withColumn("__place", place_within(df, piece))
    known = placed.join(F.broadcast(starts), list(piece), "left")
    changed = F.raise_error(F.lit("the files are read in other pieces than they were counted in; run the job again"))
    start = F.when(F.col("start").isNull(), changed.cast("long")).otherwise(F.col("start"))
    return known.withColumn(out, start + F.col("__place")).drop("start", "__place")
