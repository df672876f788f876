"""Stretches of words that repeat with a fixed period, such as looping or padded text.

A run is a stretch with smallest period q, at least ``MIN_LENGTH`` words and ``MIN_REPEATS`` periods
long, that no neighbouring word extends. Each run holds a Lyndon word of length q that is the
longest one to start at its place, in the order of the words or in the opposite order. All these
candidates come from the sorted suffixes of a suffix tree. Common prefixes in that tree and in the
tree of the reversed text extend each candidate to both sides, which gives its run.

Every group of a few successive words within a run occurs in it again, one period on or back.
Parts of a text without such repeats are therefore left out before trees are built; no run is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.suffix_tree import SuffixTree
from corpusflow.workspace import ensure_importable

MIN_LENGTH = 24
MIN_REPEATS = 3
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _next_smaller(values: list[int]) -> list[int]:
    """For each place the next one with a smaller value, or the length."""
    following, waiting = [len(values)] * len(values), []
    for at, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            following[waiting.pop()] = at
        waiting.append(at)
    return following


def all_runs(codes: list[int], min_length: int, min_repeats: int) -> np.ndarray:
    """``start, length, period`` of every run of ``codes`` (whole numbers from 1 up), in order."""
    n = len(codes)
    ahead, back = SuffixTree(codes), SuffixTree(codes[::-1])
    rank = ahead.rank
    start = np.tile(np.arange(n + 1), 2)
    # The longest Lyndon word at a place ends where the next smaller suffix starts.
    stop = np.array(_next_smaller(rank.tolist()) + _next_smaller((-rank).tolist()))
    inside = stop <= n
    start, stop = start[inside], stop[inside]
    period = stop - start
    first = start - back.common_prefix(n - start, n - stop)
    length = stop + ahead.common_prefix(start, stop) - first
    long = length >= np.maximum(min_length, min_repeats * period)
    return np.unique(np.stack([first, length, period], axis=1)[long], axis=0)


def _repetitive_parts(words: np.ndarray, min_length: int, min_repeats: int) -> Iterator[tuple[int, int]]:
    """Parts ``start, end`` of the hashed ``words`` that hold all runs."""
    # A run is this much longer than two of its periods, so every group of so many words recurs in it.
    group = 1 + math.ceil(min_length * (min_repeats - 2) / min_repeats)
    if len(words) < min_length:
        return
    groups = np.zeros(len(words) - group + 1, "u8")
    for i in range(group):
        groups = groups * _SPREAD + words[i : i + len(groups)]
    parts = [(0, len(words))]
    while parts:
        start, end = parts.pop()
        _, which, count = np.unique(groups[start : end - group + 1], return_inverse=True, return_counts=True)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], count[which] > 1, [False]])))
        for a, b in zip((edges[::2] + start).tolist(), (edges[1::2] + start + group - 1).tolist()):
            if b - a >= min_length:
                # Repeats may have lain outside the part; looking again pays while parts shrink by half.
                if 2 * (b - a) > end - start:
                    yield a, b
                else:
                    parts.append((a, b))


def find_runs(words: list, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """``start, length, period`` of every run of ``words``, by start, then period."""
    hashes = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    found = [np.zeros((0, 3), "i8")]
    for start, end in _repetitive_parts(hashes, min_length, min_repeats):
        numbers: dict = {}
        codes = [numbers.setdefault(w, len(numbers) + 1) for w in words[start:end]]
        found.append(all_runs(codes, min_length, min_repeats) + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list, runs: np.ndarray) -> list:
    """The words that are left when each run keeps its first period only."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, "i8")
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def periodic_runs(
    docs: DataFrame,
    *,
    text_col: str = "text",
    into: str = "periodic",
    min_length: int = MIN_LENGTH,
    min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """Add the struct ``into``: ``starts, lengths, periods`` (arrays of long, one entry a run, by
    start, then period) and ``collapsed``, the text without the repeats, its words joined by one space.

    Words end at ASCII white space. Null, empty and blank texts have no runs and an empty collapsed
    text. Every row stays, repeated ones too, with all its columns; one named like ``into`` is
    replaced. Memory grows with the longest repetitive part of a text. ``min_repeats`` is 2 or more.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")
    ensure_importable(docs.sparkSession)

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode().split()
            runs = find_runs(words, min_length, min_repeats)
            rows.append((*runs.T, b" ".join(collapse(words, runs)).decode()))
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    return docs.withColumn(into, search(text_col))
