"""Learning a byte-level BPE vocabulary from a corpus, exactly, whatever the number of pieces.

Byte-pair merges depend on each other: each is the most frequent pair after all earlier ones. A job
for every merge would take thousands of jobs, so many are checked at once:

1. Spark counts the pre-token pieces of the corpus (``tokenize.count_pieces``).
2. The most frequent pieces, a bounded number, suggest the next merges.
3. Every task applies the suggested merges to its own pieces and reports how the counts of symbol pairs
   change with each merge. Added up by pair, they give every pair's count at any moment.
4. The suggestions hold up to the first moment at which another pair was more frequent (ties: the
   smaller left, then right symbol). From there on the exact counts of the then most frequent pairs
   correct the next suggestions.

Each round settles one merge at least, and all at once where the suggesting pieces are the whole
table. Pieces and pair counts stay distributed; only suggestions and leading pairs pass through the
driver.
"""

from __future__ import annotations

import bisect
import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.bytesyms import SYMBOL_OF_BYTE
from corpusflow.workspace import checkpoint_root, ensure_importable

MERGE_SCHEMA = "rank int, left string, right string, count long, token string"
SUGGESTING_PIECES = 200_000
LEADING_PAIRS = 10_000
CHANGES_A_BATCH = 100_000


def merge_pair(symbols: list[str], left: str, right: str) -> list[str]:
    """Join every occurrence of (left, right), left to right, without overlap."""
    out, i, n = [], 0, len(symbols)
    while i < n:
        if i < n - 1 and symbols[i] == left and symbols[i + 1] == right:
            out.append(left + right)
            i += 2
        else:
            out.append(symbols[i])
            i += 1
    return out


def _apply(words: list, where: dict, left: str, right: str, delta: Counter) -> None:
    """Merge (left, right) in every word that holds it, adding the pair-count changes."""
    for wi in where.pop((left, right), ()):
        sym, n = words[wi]
        new = merge_pair(sym, left, right)
        if len(new) == len(sym):
            continue
        for p in zip(sym, sym[1:]):
            delta[p] -= n
        for p in zip(new, new[1:]):
            delta[p] += n
            where[p].add(wi)
        words[wi][0] = new


def sequential_merges(words: list, where: dict, counts: Counter, rounds: int) -> list[tuple]:
    """The merges that these pieces and pair counts lead to, from a lazy max-heap of the counts:
    an entry is current while its count equals the pair's count, and each
    change of a count pushes a new entry, so a merge costs only its own changes."""
    heap = [(-c, a, b) for (a, b), c in counts.items() if c > 0]
    heapq.heapify(heap)
    merges: list[tuple] = []
    while len(merges) < rounds and heap:
        negc, a, b = heapq.heappop(heap)
        if counts.get((a, b), 0) != -negc:
            continue
        merges.append((len(merges), a, b, -negc, a + b))
        delta: Counter = Counter()
        _apply(words, where, a, b, delta)
        delta[a, b] = -counts[a, b]  # a merged pair is gone, also where only its count was known
        for pair, d in delta.items():
            if d:
                counts[pair] += d
                if counts[pair] > 0:
                    heapq.heappush(heap, (-counts[pair], pair[0], pair[1]))
                else:
                    del counts[pair]
    return merges


def _spell(pieces: Iterable[tuple[str, int]], merges: Sequence[tuple[str, str]] = ()) -> tuple[list, dict]:
    """The pieces as ``[symbols, n]`` after ``merges``, and for each pair the pieces that hold it."""
    words = [[[SYMBOL_OF_BYTE[b] for b in piece.encode("utf-8")], int(n)] for piece, n in pieces]
    where: dict[tuple[str, str], set[int]] = defaultdict(set)
    for i, (symbols, _) in enumerate(words):
        for pair in zip(symbols, symbols[1:]):
            where[pair].add(i)
    for left, right in merges:
        _apply(words, where, left, right, Counter())
    return words, where


def _pair_counts(words: list) -> Counter:
    counts: Counter = Counter()
    for symbols, n in words:
        for pair in zip(symbols, symbols[1:]):
            counts[pair] += n
    return counts


def suggest_merges(
    pieces: Sequence[tuple[str, int]], merges: Sequence[tuple[str, str]], leading: dict[tuple[str, str], int], limit: int
) -> list[tuple[str, str]]:
    """Up to ``limit`` merges that probably follow ``merges``, judged by some ``pieces`` and the exact
    counts of the ``leading`` pairs."""
    words, where = _spell(pieces, merges)
    counts = _pair_counts(words)
    counts.update({pair: n - counts[pair] for pair, n in leading.items()})
    return [(left, right) for _, left, right, _, _ in sequential_merges(words, where, counts, limit)]


def _trace(pieces: DataFrame, merges: Sequence[tuple[str, str]], suggested: Sequence[tuple[str, str]]) -> DataFrame:
    """Every pair's count over time: ``left, right, n`` from moment ``since`` to before ``until``.

    At moment t the first t of the ``suggested`` merges have been applied, after all ``merges``."""

    def changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, where = _spell((row for b in batches for row in zip(b["piece"], b["n"])), merges)
        rows = [(a, b, 0, n) for (a, b), n in _pair_counts(words).items()]
        for moment, (left, right) in enumerate(suggested, 1):
            delta: Counter = Counter()
            _apply(words, where, left, right, delta)
            rows += [(a, b, moment, n) for (a, b), n in delta.items() if n]
            if len(rows) > CHANGES_A_BATCH:
                yield pd.DataFrame(rows, columns=["left", "right", "since", "n"])
                rows = []
        yield pd.DataFrame(rows, columns=["left", "right", "since", "n"])

    summed = pieces.mapInPandas(changes, "left string, right string, since int, n long")
    summed = summed.groupBy("left", "right", "since").agg(F.sum("n").alias("n"))
    in_order = Window.partitionBy("left", "right").orderBy("since")
    return summed.select(
        "left",
        "right",
        "since",
        F.coalesce(F.lead("since").over(in_order), F.lit(len(suggested) + 1)).alias("until"),
        F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
    ).where("n > 0")


def _counts_when_merged(traced: DataFrame, suggested: Sequence[tuple[str, str]]) -> np.ndarray:
    """The count of each suggested pair at the moment of its merge."""
    rows = traced.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(suggested)], "moment int, left string, right string"
    )
    # As many rows as there are suggestions.
    found = traced.join(F.broadcast(rows), ["left", "right"]).where("moment >= since and moment < until")
    counts = np.zeros(len(suggested), "i8")
    for moment, n in found.select("moment", "n").collect():
        counts[moment] = n
    return counts


def _first_mistake(traced: DataFrame, suggested: Sequence[tuple[str, str]], counts: np.ndarray) -> int:
    """The first moment at which another pair should have been merged, or the number of suggestions."""
    # The highest count never rises from merge to merge; where the suggested ones do, a mistake came before.
    lowest = np.minimum.accumulate(counts)
    by_pair = sorted(suggested)
    order = np.array([bisect.bisect_left(by_pair, pair) for pair in suggested], "i8")
    # Maxima of `order` over 1, 2, 4, ... moments, which give that of any stretch.
    highest = [order]
    while (step := 1 << len(highest) - 1) * 2 <= len(order):
        highest.append(np.concatenate([np.maximum(highest[-1][:-step], highest[-1][step:]), highest[-1][-step:]]))
    highest = np.stack(highest)

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = len(suggested)
        for batch in batches:
            n, since, until = (batch[c].to_numpy() for c in ("n", "since", "until"))
            # From `level` on the merged pairs are as frequent at most, from `below` on less frequent.
            level, below = (np.searchsorted(-lowest, -n, side) for side in ("left", "right"))
            beaten = np.maximum(below, since)
            first = min(first, beaten[beaten < until].min(initial=first))
            tied, tie_ends = np.maximum(level, since), np.minimum(np.minimum(below, until), first)
            rows = np.flatnonzero(tied < tie_ends)
            tied, tie_ends = tied[rows], tie_ends[rows]
            pairs = zip(batch["left"].to_numpy()[rows], batch["right"].to_numpy()[rows])
            place = np.array([bisect.bisect_right(by_pair, pair) for pair in pairs], "i8")
            level = np.frexp(tie_ends - tied)[1] - 1
            last = np.maximum(highest[level, tied], highest[level, tie_ends - (1 << level)])
            for i in np.flatnonzero(last >= place).tolist():
                end = min(first, tie_ends[i])
                if (later := order[tied[i] : end] >= place[i]).any():
                    first = int(tied[i] + later.argmax())
        yield pd.DataFrame({"moment": [first]})

    return traced.mapInPandas(look, "moment int").agg(F.min("moment")).first()[0]


def learn_merges(piece_counts: DataFrame, rounds: int, suggesting_pieces: int = SUGGESTING_PIECES) -> DataFrame:
    """Ranked merges learned from a (piece, n) table: rank, left, right, count, token.

    ``suggesting_pieces`` bounds what the driver holds and does not change the result; more of them
    settle more merges in a round.
    """
    spark = piece_counts.sparkSession
    ensure_importable(spark)
    checkpoint_root(spark)
    pieces = piece_counts.select("piece", "n").checkpoint()
    frequent = [tuple(r) for r in pieces.orderBy(F.desc("n"), "piece").limit(suggesting_pieces).collect()]
    merges: list[tuple[str, str]] = []
    counts: list[int] = []
    leading: dict[tuple[str, str], int] = {}
    limit = rounds
    while len(merges) < rounds:
        suggested = suggest_merges(frequent, merges, leading, min(limit, rounds - len(merges)))
        traced = _trace(pieces, merges, suggested).checkpoint()
        found = _counts_when_merged(traced, suggested)
        right = _first_mistake(traced, suggested, found)
        merges += suggested[:right]
        counts += found[:right].tolist()
        now = traced.where((F.col("since") <= right) & (F.col("until") > right)).orderBy(F.desc("n"), "left", "right")
        leading = {(r["left"], r["right"]): r["n"] for r in now.limit(LEADING_PAIRS).collect()}
        if not leading:
            break
        # What lies far beyond a mistake is checked in vain.
        limit = max(64, 4 * right)
    rows = [(i, a, b, n, a + b) for i, ((a, b), n) in enumerate(zip(merges, counts))]
    return spark.createDataFrame(rows, MERGE_SCHEMA)
