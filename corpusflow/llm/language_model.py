"""Scores of texts under a Kneser-Ney model of word sequences counted from the corpus.

The model is interpolated over all lengths up to its order, by default three words, with three
discounts for each, for sequences seen once, twice and more often. Only the longest sequences count
by how often they occur; a shorter one counts by how many different words it follows.

First every word gets a number, small for common words, so that sequences take little room when they
move. Tasks then count the longest sequences of their documents and deal them out by all words but
the first. So one task sees all that precedes a shorter sequence and counts that one as well, while
no single word, however common, gathers in one task. What follows each context is summed up in a
second exchange. The results are tables sorted by hash in the shared folder. Scoring tasks map these
files into memory and look up whole batches at once, so no process loads the model.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.batches import few_rows
from corpusflow.llm.byte_hash import ByteHasher, mix
from corpusflow.llm.hash_tables import HashTable, distinct_rows, save_table
from corpusflow.workspace import checkpoint_root, ensure_importable, read_table

#: Words in the longest sequences: one word is predicted from the two before it.
ORDER = 3
#: Text for each group of tables, tokens counted at a time, and files that a task keeps open.
GROUP_BYTES, BLOCK_TOKENS, OPEN_FILES = 1 << 24, 1 << 21, 256
#: The hash of a text's end, and the numbers of what lies before a text and of words never seen.
END, START, UNKNOWN = np.uint64(2), np.uint64(0), np.uint64(2**64 - 1)

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts, and the number of tokens per text.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one end per text.
    """
    data = [(t or "").encode().lower() for t in texts]
    sizes = np.array([len(d) + 1 for d in data], "i8")
    codes = np.frombuffer(b"\n".join(data) + b"\n", "u1")
    inside = np.concatenate([[False], ~_SPACES[codes]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text = np.searchsorted(np.cumsum(sizes), starts, side="right")
    counts = np.bincount(text, minlength=len(data)) + 1
    hashes = np.full(counts.sum(), END, "u8")
    hashes[np.arange(len(starts)) + text] = ByteHasher(codes)(starts, ends)
    return hashes, counts


def sequences(words: np.ndarray, counts: np.ndarray, order: int) -> list[np.ndarray]:
    """The numbers of all tokens, then of the tokens one, two and up to ``order - 1`` places before them."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    return [words, *(np.where(place >= back, np.roll(words, back), START) for back in range(1, order))]


def sequence_keys(words: Sequence[np.ndarray]) -> np.ndarray:
    """A hash for every sequence; ``words`` has the last word of each first."""
    keys = np.zeros(len(words[0]), "u8")
    for word in words[::-1]:
        keys = mix(word ^ mix(keys + np.uint64(0x9E3779B97F4A7C15)))
    return keys


def dealing_keys(words: Sequence[np.ndarray]) -> np.ndarray:
    """What decides a sequence's group: all its words but the first, of two words both."""
    return sequence_keys(words[:-1] if len(words) > 2 else words)


def _in_order(keys: np.ndarray) -> np.ndarray:
    """The places of ``keys`` in ascending order.

    Sorting values is much faster than sorting places, so each place is put into the last bits of its
    key. The few keys that differ only in those bits are set right by a sort that is fast on sorted data.
    """
    bits = np.uint64(len(keys).bit_length())
    places = keys >> bits << bits | np.arange(len(keys), dtype="u8")
    order = (np.sort(places) & ((np.uint64(1) << bits) - np.uint64(1))).astype("i8")
    return order[np.argsort(keys[order], kind="stable")]


def _group_sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct ``keys`` in order, and the sums of each of ``values`` over them."""
    order = _in_order(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, "i8")
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and 3 or more, from how many entries have counts 1 to 4."""
    n = np.maximum(np.asarray(counts, "f8"), 1)
    y = n[0] / (n[0] + 2 * n[1])
    wanted = [r - (r + 1) * y * n[r] / n[r - 1] for r in (1, 2, 3)]
    # Small corpora have odd counts of counts; a discount stays above 0 and below its count.
    return np.array([0.0, *(min(max(d, 0.1), r - 0.1) for r, d in zip((1, 2, 3), wanted))])


@dataclass
class Model:
    """Where a model's files lie, and its corpus-wide figures."""

    folder: str
    groups: int
    order: int
    train_tokens: int
    words: int
    pairs: int
    discounts: list[np.ndarray]  # by the length of the sequence, from one word
    word_left: float


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays of one length, each in the smallest type that holds it."""
    small = [a.astype(np.min_scalar_type(a.max(initial=0))) for a in arrays]
    # Bytes of equal weight side by side compress better.
    planes = [np.ascontiguousarray(a.view("u1").reshape(len(a), -1).T).tobytes() for a in small]
    return zstandard.compress(bytes(a.itemsize for a in small) + b"".join(planes), 1)


def _unpack(packed: bytes, n: int, columns: int) -> list[np.ndarray]:
    data, at, out = np.frombuffer(zstandard.decompress(packed), "u1"), columns, []
    for size in data[:columns].tolist():
        planes = data[at : at + n * size].reshape(size, n)
        out.append(np.ascontiguousarray(planes.T).view(f"u{size}").reshape(-1).astype("u8"))
        at += n * size
    return out


def _by_group(kind: str, groups: int, keys: np.ndarray, arrays: Sequence[np.ndarray]) -> pd.DataFrame:
    """One row for each group of ``keys`` with its part of ``arrays``, in the order of the first two."""
    group = (keys % np.uint64(groups)).astype("i8")
    # Equal words side by side compress better. Numbers above 2**18 may stay in any order.
    first, second = (np.minimum(a, np.uint64((1 << 18) - 1)) for a in arrays[:2])
    place = np.arange(len(keys), dtype="u8")
    order = np.sort(first << np.uint64(46) | second << np.uint64(28) | place) & np.uint64((1 << 28) - 1)
    order = order.astype("i8")
    order = order[np.argsort(group[order].astype(np.min_scalar_type(groups)), kind="stable")]
    bounds = np.flatnonzero(np.diff(group[order], prepend=-1))
    rows = [
        (kind, int(group[order[a]]), int(b - a), _pack(*(x[order[a:b]] for x in arrays)), None)
        for a, b in zip(bounds, [*bounds[1:], len(order)])
    ]
    return pd.DataFrame(rows, columns=["kind", "group", "n", "packed", "figures"])


def _joined(parts: pd.DataFrame, columns: int) -> list[np.ndarray]:
    """The arrays of all ``parts``, each one put together."""
    arrays = [_unpack(p, n, columns) for n, p in zip(parts["n"], parts["packed"])]
    return [np.concatenate(x) for x in zip(*arrays)]


def _figures(group: int, figures: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"kind": ["figures"], "group": [group], "n": [0], "packed": [b""], "figures": [figures.ravel()]})


def _distinct(words: Sequence[np.ndarray], *values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Keys of the distinct sequences in order, their words, and the sums of each of ``values``."""
    keys = sequence_keys(words)
    order = _in_order(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], [w[order[first]] for w in words], [np.add.reduceat(v[order], first) for v in values]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``tokens`` of many texts at a time."""
    held, size = [], 0

    def joined() -> tuple[np.ndarray, np.ndarray]:
        block = tuple(np.concatenate(x) for x in zip(*held))
        held.clear()  # not held twice while the block is counted
        return block

    for batch in few_rows(batches):
        held.append(tokens(list(batch["text"])))
        size += len(held[-1][0])
        if size >= BLOCK_TOKENS:
            yield joined()
            size = 0
    if held:
        yield joined()


def _steps(order: int) -> list[tuple[int, ...]]:
    """Lengths of the sequences that are counted after each exchange."""
    steps = []
    while order:
        steps.append((order, order - 1) if order > 2 else (order,))
        order -= len(steps[-1])
    return steps


_PACKED = "kind string, group long, n long, packed binary, figures array<long>"


def _number_words(texts: DataFrame, folder: str, groups: int) -> tuple[int, int]:
    """Write a table of all words with their numbers and counts; return the number of tokens and of words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for hashes, _ in _blocks(batches):
            at, words = pd.factorize(hashes)
            yield _by_group("words", groups, words, (words, np.bincount(at).astype("u8")))

    def merge(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        words, times = _group_sums(*_joined(parts, 2))
        common = np.argsort(-times.astype("i8"), kind="stable")
        codes = np.empty(len(words), "i8")
        codes[common] = np.arange(len(words))
        save_table(folder, f"words-{key[0]}", words, codes, times[common, None])
        return _figures(key[0], np.array([times.sum(), len(words)], "i8"))

    numbered = texts.mapInPandas(count, _PACKED).groupBy("group").applyInPandas(merge, _PACKED)
    return tuple(x or 0 for x in numbered.agg(*[F.sum(F.col("figures")[i]) for i in range(2)]).first())


def train(docs: DataFrame, text_col: str = "text", order: int = ORDER) -> Model:
    """Count a model over all rows of ``docs``. A null text counts as empty: one end token.

    ``order`` is the length of the longest sequences, two words or more.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}")
    spark = docs.sparkSession
    ensure_importable(spark)
    folder = f"{checkpoint_root(spark)}/corpusflow/language_model/{uuid.uuid4().hex}"
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    train_tokens, words = _number_words(texts, folder, groups)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = Tables(folder, groups)
        for hashes, counts in _blocks(batches):
            at, known = pd.factorize(hashes)
            found = sequences(tables.words(known)[0][at], counts, order)
            del hashes, at, known
            _, found, (times,) = _distinct(found, np.ones(len(found[0]), "u8"))
            yield _by_group("sequences", groups, dealing_keys(found), (*found, times))

    def merge_sequences(lengths: tuple[int, ...], group: int, parts: pd.DataFrame) -> pd.DataFrame:
        *found, times = _joined(parts, lengths[0] + 1)
        figures, out = np.zeros((order, 5), "i8"), []
        for length in lengths:
            keys, found, (times,) = _distinct(found, times)
            save_table(folder, f"sequences-{length}-{group}", keys, *distinct_rows(times))
            figures[length - 1] = [len(keys), *(np.sum(times == r) for r in (1, 2, 3, 4))]
            if length > 1:
                # What each context has seen here: all its tokens, and its sequences of count 1, 2 and more.
                kinds = [(times == 1), (times == 2), (times > 2)]
                before, context, sums = _distinct(found[1:], times, *(k.astype("u8") for k in kinds))
                out.append(_by_group(f"contexts-{length - 1}", groups, before, (*context, *sums)))
                # Nothing but the start comes before the start, so such sequences keep their own count.
                times = np.where(found[-2] == START, times, np.uint64(1))
                found = found[:-1]
        if length > 1:
            _, found, (times,) = _distinct(found, times)
            out.append(_by_group("sequences", groups, dealing_keys(found), (*found, times)))
        return pd.concat([_figures(group, figures), *out])

    def merge(lengths: tuple[int, ...]):
        def run(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            kind, group = key
            if kind == "sequences":
                return merge_sequences(lengths, group, parts)
            if kind == "figures":
                return parts.iloc[:1].assign(figures=[np.sum(np.stack(parts["figures"]), axis=0)])
            length = int(kind.removeprefix("contexts-"))
            arrays = _joined(parts, length + 4)
            keys, *sums = _group_sums(sequence_keys(arrays[:length]), *arrays[length:])
            save_table(folder, f"{kind}-{group}", keys, *distinct_rows(*sums))
            return parts.iloc[:0]

        return run

    merged = texts.mapInPandas(count, _PACKED)
    for lengths in _steps(order):
        merged = merged.groupBy("kind", "group").applyInPandas(merge(lengths), _PACKED)
    sums = merged.where("kind = 'figures'").agg(*[F.sum(F.col("figures")[i]) for i in range(5 * order)]).first()
    figures = np.array([x or 0 for x in sums]).reshape(order, 5)
    by_length = [discounts(f[1:]) for f in figures]
    ones, twos = (int(x) for x in figures[0, 1:3])
    left = by_length[0] @ [0, ones, twos, words - ones - twos]
    pairs = int(figures[1, 0])
    return Model(folder, groups, order, train_tokens, words, pairs, by_length, left / max(1, pairs))


class Tables:
    """The tables of a model, of which a bounded number is open at a time."""

    def __init__(self, folder: str, groups: int):
        self.groups = groups
        self.table = lru_cache(OPEN_FILES)(lambda kind, group: HashTable(folder, f"{kind}-{group}"))

    def _parts(self, kind: str, dealt: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, HashTable, np.ndarray, np.ndarray]]:
        """Every group with its table, the places of the keys it knows, and their codes."""
        groups = (dealt % np.uint64(self.groups)).astype(np.min_scalar_type(self.groups))
        order = np.argsort(groups, kind="stable")
        bounds = np.flatnonzero(np.diff(groups[order].astype("i8"), prepend=-1))
        for a, b in zip(bounds, [*bounds[1:], len(order)]):
            group = int(groups[order[a]])
            table = self.table(kind, group)
            known, codes = table.find(keys[order[a:b]])
            yield group, table, order[a:b][known], codes

    def find(self, kind: str, dealt: np.ndarray, keys: np.ndarray, width: int = 1) -> np.ndarray:
        """The row of counts of every key, zeros where it is unknown; ``dealt`` decides its group."""
        out = np.zeros((len(keys), width), "f8")
        for _, table, known, codes in self._parts(kind, dealt, keys):
            out[known] = table.rows[codes]
        return out

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and the count of every word."""
        numbers, counts = np.full(len(hashes), UNKNOWN), np.zeros(len(hashes))
        for group, table, known, codes in self._parts("words", hashes, hashes):
            numbers[known] = codes * self.groups + group + 1
            counts[known] = table.rows[codes, 0]
        return numbers, counts


class ModelReader:
    """Chances and scores of texts under a model."""

    def __init__(self, model: Model):
        self.model = model
        self.tables = Tables(model.folder, model.groups)

    def _look_up(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """Tokens of each text, and every token's count in training, base chance and chance."""
        m, tables = self.model, self.tables
        hashes, counts = tokens(texts)
        off = lambda values, by: values - by[np.minimum(values, 3).astype("i8")]
        at, known = pd.factorize(hashes)
        numbers, seen = tables.words(known)
        keys = sequence_keys([numbers])
        follows = tables.find("sequences-1", keys, keys)[:, 0]
        chance = (off(follows, m.discounts[0]) / max(1, m.pairs) + (m.word_left if m.pairs else 1) / (m.words + 1))[at]
        words = sequences(numbers[at], counts, m.order)
        for length in range(2, m.order + 1):
            times = tables.find(f"sequences-{length}", dealing_keys(words[:length]), sequence_keys(words[:length]))[:, 0]
            before_at, before = pd.factorize(sequence_keys(words[1:length]))
            context = tables.find(f"contexts-{length - 1}", before, before, 4)
            total = np.maximum(context[:, 0], 1)
            rest = np.where(context[:, 0] > 0, context[:, 1:] @ m.discounts[length - 1][1:] / total, 1)
            chance = off(times, m.discounts[length - 1]) / total[before_at] + rest[before_at] * chance
        base = (seen + 0.5) / (m.train_tokens + 0.5 * (m.words + 1))
        return counts, seen[at], base[at], chance

    def chances(self, texts: list[str | None]) -> np.ndarray:
        """Probability of every token of the texts given those before it."""
        return self._look_up(texts)[3]

    def score(self, texts: list[str | None]) -> pd.DataFrame:
        """Per text: tokens, known tokens, and log10 probability under the word counts and the model."""
        counts, seen, base, chance = self._look_up(texts)
        first = np.cumsum(counts) - counts
        return pd.DataFrame({
            "n_tokens": counts.astype("i8"), "n_known": np.add.reduceat((seen > 0).astype("i8"), first),
            "base_score": np.add.reduceat(np.log10(base), first), "score": np.add.reduceat(np.log10(chance), first),
        })


def score_texts(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens, n_known, base_score, score, perplexity`` to every row; other columns are kept.

    ``score`` is the log10 probability of the text, its end included. ``base_score`` takes words
    by their smoothed frequency alone. Null texts are scored as empty.
    """
    ensure_importable(docs.sparkSession)
    fields = "n_tokens long, n_known long, base_score double, score double"

    @F.pandas_udf(fields)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = ModelReader(model)
        for texts in batches:
            parts = [reader.score(list(texts.iloc[i : i + 500])) for i in range(0, len(texts), 500)]
            yield pd.concat(parts) if parts else pd.DataFrame(columns=["n_tokens", "n_known", "base_score", "score"])

    found = docs.withColumn("_found", run(F.col(text_col)))
    perplexity = F.pow(F.lit(10.0), -F.col("_found.score") / F.col("_found.n_tokens")).alias("perplexity")
    return found.select(*[F.col(f"`{c}`") for c in docs.columns], "_found.*", perplexity)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents`` under a model of four fifths of them; the rest is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    model = train(docs.where("not held_out"))
    return score_texts(docs, model).withColumn("train_tokens", F.lit(model.train_tokens).cast("long")).drop("text")
