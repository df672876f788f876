"""What a corpus costs in tokens under growing parts of one list of merges."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.bytesyms import SYMBOL_OF_BYTE
from corpusflow.operators.tokenize import BpeEncoder, Vocabulary
from corpusflow.workspace import ensure_importable

KEPT_PIECES = 50_000
FIELDS = ["merges_used", "bytes", "tokens", "texts_cut", "bytes_seen"]


class SizeMeter:
    """Token counts of texts under the merges below each of ``cuts`` (ranks)."""

    def __init__(self, vocab: Vocabulary, cuts: Sequence[int]):
        parts = [{pair: r for pair, r in vocab.ranks.items() if r < cut} for cut in cuts]
        self._encoders = [BpeEncoder(Vocabulary(vocab.tokens, vocab.special, ranks)) for ranks in parts]
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._sizes: list[list[tuple[int, ...]]] = []  # by piece and cut: the bytes of each token
        self._counts: list[tuple[int, ...]] = []

    def _number(self, piece: str) -> int:
        if (number := self._numbers.get(piece)) is None:
            symbols = [SYMBOL_OF_BYTE[b] for b in piece.encode("utf-8")]
            # A token has one symbol for each of its bytes.
            sizes = [tuple(len(token) for token in e.merge(symbols)) for e in self._encoders]
            same: dict[tuple[int, ...], tuple[int, ...]] = {}
            sizes = [same.setdefault(s, s) for s in sizes]  # most cuts give the same tokens
            number = self._numbers[piece] = len(self._sizes)
            self._sizes.append(sizes)
            self._counts.append((sum(sizes[0]), *map(len, sizes)))
        return number

    def measure(self, text: str, max_len: int) -> np.ndarray:
        """For each cut: the text's bytes, its tokens, whether they are more than ``max_len``, and the
        bytes in the first ``max_len``."""
        if len(self._numbers) > KEPT_PIECES:
            self._forget()
        pieces = [self._number(p) for p in self._encoders[0].pattern.findall(text)]
        if not pieces:
            return np.zeros((len(self._encoders), 4), "i8")
        sums = np.cumsum([self._counts[p] for p in pieces], axis=0)
        size, tokens = sums[-1, 0], sums[-1, 1:]
        seen = np.full(len(tokens), size)
        for i in np.flatnonzero(tokens > max_len).tolist():
            at = int(np.searchsorted(sums[:, i + 1], max_len, side="right"))
            before = sums[at - 1] if at else np.zeros_like(sums[0])
            seen[i] = before[0] + sum(self._sizes[pieces[at]][i][: max_len - before[i + 1]])
        return np.stack([np.full(len(tokens), size), tokens, tokens > max_len, seen], axis=1)


def token_costs(texts: DataFrame, vocab: Vocabulary, steps: Sequence[tuple[int, int]], max_len: int) -> DataFrame:
    """One row for each of ``steps`` (merges used, first rank left out), with sums over all non-null
    ``text``: bytes, tokens, texts_cut (over ``max_len`` tokens) and bytes_seen (in the first ``max_len``)."""
    spark = texts.sparkSession
    ensure_importable(spark)
    shared = spark.sparkContext.broadcast(vocab)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        meter = SizeMeter(shared.value, [cut for _, cut in steps])
        total = np.zeros((len(steps), 4), "i8")
        for batch in batches:
            for text in batch["text"]:
                total += meter.measure(text, max_len)
        yield pd.DataFrame(np.column_stack([[m for m, _ in steps], total]), columns=FIELDS)

    found = texts.where("text is not null").select("text").mapInPandas(run, ", ".join(f"{f} long" for f in FIELDS))
    listed = spark.createDataFrame([(m,) for m, _ in steps], "merges_used long")
    sums = found.groupBy("merges_used").agg(*[F.sum(f).alias(f) for f in FIELDS[1:]])
    return listed.join(sums, "merges_used", "left").fillna(0)
