"""How the tokens of two tokenizers correspond in the same texts.

Each text is encoded whole by both. Where a token of each that begins with a space starts at the
same byte, both have ended before it, and the text is split there into windows of token ids. Most
windows are single words that return again and again, so the alignment of a window is worked out
once and then looked up by its ids.

Tokens are linked where their bytes overlap. The support of a pair of ids is the number of texts in
which it is linked; the pairs of one id can then be told apart by their support.
"""

from __future__ import annotations

import json
import os
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.batches import few_rows
from corpusflow.functions.bytesyms import BYTE_OF_SYMBOL
from corpusflow.llm.piece_encoder import PieceEncoder, load_tokenizer
from corpusflow.llm.shared_arrays import map_array, save_array
from corpusflow.worker_cache import built_once
from corpusflow.workspace import checkpoint_root, ensure_importable, read_table

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, links binary"
ALIGNED_ROWS = 100
KEPT_WINDOWS = 300_000  # that a worker remembers
COUNTED_PAIRS = 1_000_000  # pairs that a task adds up before it passes them on
IDS_A_PART = 1024


def _sizes(tokens: list[bytes]) -> np.ndarray:
    return np.array([len(t) for t in tokens], "i8")


class ByteTokens:
    """A byte-level BPE tokenizer: the ids of a text after one space, and the bytes of each id."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._encoder = PieceEncoder(tokenizer)
        added = {t["content"] for t in json.loads(tokenizer.to_str())["added_tokens"]}
        names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
        self.tokens = [b"" if n in added else bytes(BYTE_OF_SYMBOL[c] for c in n) for n in names]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encoder.encode(" " + t) for t in texts]


class PieceTokens:
    """A SentencePiece model that puts a space before each text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self._model.get_piece_size())
        self.tokens = [self._bytes(i) for i in ids]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        if self._model.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class Aligner:
    """Aligns texts and remembers the windows it has seen."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = ByteTokens(path_a), PieceTokens(path_b)
        self._sizes_a, self._sizes_b = _sizes(self.a.tokens), _sizes(self.b.tokens)
        self._spaced_a, self._spaced_b = (np.array([t.startswith(b" ") for t in x.tokens]) for x in (self.a, self.b))
        self.code_type = np.min_scalar_type(len(self.a.tokens) * len(self.b.tokens)).str
        # An id is written with what follows it: another of its side, or the end of its side of a group.
        self._written = [
            f"{i}{mark}" for tokens, end in ((self.a.tokens, "|"), (self.b.tokens, ";")) for mark in (",", end) for i in range(len(tokens))
        ]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._groups, self._n_groups, self._codes, self._ends = [], array("q"), array("q"), array("q", [0])

    def _learn(self, windows: list[bytes]) -> None:
        """Align new windows, all in one pass as if they were one text."""
        size_a, size_b = len(self.a.tokens), len(self.b.tokens)
        tokens = np.frombuffer(b"".join(windows), "u4").astype("i8")
        widths = np.array([len(w) // 4 for w in windows])
        second = tokens >= size_a
        a, b = tokens[~second], tokens[second] - size_a
        window = np.repeat(np.arange(len(windows)), widths)[~second]
        end_a, end_b = np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b])
        # Each token of the first side is linked to those of the second from `first` on that overlap it.
        first = np.searchsorted(end_b, end_a - self._sizes_a[a], "right")
        last = np.searchsorted(end_b, end_a, "left")
        links = last - first + 1
        other = np.arange(links.sum()) + np.repeat(first - np.cumsum(links) + links, links)
        self._codes.extend((np.repeat(a, links) * size_b + b[other]).tolist())
        self._ends.extend((self._ends[-1] + np.cumsum(np.bincount(window, links, len(windows)).astype("i8"))).tolist())

        closes_a = end_b[last] == end_a
        closes_b = np.zeros(len(b), bool)
        closes_b[last[closes_a]] = True
        self._n_groups.extend(np.bincount(window, closes_a, len(windows)).astype("i8").tolist())
        group = np.concatenate([2 * (np.cumsum(c) - c) + side for side, c in enumerate((closes_a, closes_b))])
        place = np.concatenate([a + size_a * closes_a, 2 * size_a + b + size_b * closes_b])
        written = list(map(self._written.__getitem__, place[np.argsort(group, kind="stable")].tolist()))
        ends = np.cumsum(widths).tolist()
        self._groups.extend("".join(written[s:e]) for s, e in zip([0, *ends], ends))
        self._known.update(zip(windows, range(len(self._known), len(self._groups))))

    def _windows(self, ids_a: np.ndarray, ids_b: np.ndarray, n_bytes: int) -> list[bytes]:
        """The text's windows in order: the ids of the first side, then those of the second, raised."""
        starts_a = np.cumsum(self._sizes_a[ids_a]) - self._sizes_a[ids_a]
        starts_b = np.cumsum(self._sizes_b[ids_b]) - self._sizes_b[ids_b]
        place = np.full(n_bytes, -1, "i4")  # the token of the first side that starts at a byte
        spaced = np.flatnonzero(self._spaced_a[ids_a])
        place[starts_a[spaced]] = spaced
        cuts_b = np.flatnonzero(self._spaced_b[ids_b])
        cuts_a = place[starts_b[cuts_b]]
        # Both sides begin with the space before the text, so the first cut is at its start.
        cuts_a, cuts_b = np.append(cuts_a[cuts_a >= 0], len(ids_a)), np.append(cuts_b[cuts_a >= 0], len(ids_b))
        joined = np.empty(len(ids_a) + len(ids_b), "u4")
        joined[np.arange(len(ids_a)) + np.repeat(cuts_b[:-1], np.diff(cuts_a))] = ids_a
        joined[np.arange(len(ids_b)) + np.repeat(cuts_a[1:], np.diff(cuts_b))] = ids_b + np.uint32(len(self.a.tokens))
        raw, cuts = joined.tobytes(), (4 * (cuts_a + cuts_b)).tolist()
        return [raw[s:e] for s, e in zip(cuts, cuts[1:])]

    def align(self, texts: list[str | None]) -> list[tuple]:
        """One row of ``ALIGNED`` a text: sizes, the groups, its distinct pairs and their numbers of links."""
        if len(self._known) > KEPT_WINDOWS:
            self._forget()
        texts, sizes, windows, ends = [t or "" for t in texts], [], [], [0]
        for text, ids_a, ids_b in zip(texts, self.a.encode(texts), self.b.encode(texts)):
            whole = (" " + text).encode()
            # The first side splits the bytes as they are; the second may have changed characters.
            if text and self._sizes_a[ids_a].sum() == len(whole) and b"".join(map(self.b.tokens.__getitem__, ids_b)) == whole:
                windows += self._windows(ids_a, np.frombuffer(array("I", ids_b), "u4"), len(whole))
                sizes.append((len(ids_a), len(ids_b)))
            else:
                sizes.append((0, 0))
            ends.append(len(windows))
        numbers = list(map(self._known.get, windows))
        if None in numbers:
            self._learn(list(dict.fromkeys(w for w, n in zip(windows, numbers) if n is None)))
            numbers = list(map(self._known.__getitem__, windows))
        del windows
        groups = ["".join(map(self._groups.__getitem__, numbers[s:e]))[:-1] for s, e in zip(ends, ends[1:])]

        # Each text's different windows, then its different pairs.
        texts_of = np.repeat(np.arange(len(texts)), np.diff(ends))
        distinct, times = np.unique(texts_of * len(self._known) + np.array(numbers, "i8"), return_counts=True)
        text, window = np.divmod(distinct, max(len(self._known), 1))
        n_groups = np.bincount(text, np.frombuffer(self._n_groups, "i8")[window] * times, len(texts)).astype("i8")
        bounds = np.frombuffer(self._ends, "i8")
        counts = bounds[window + 1] - bounds[window]
        at = np.arange(counts.sum()) + np.repeat(bounds[window] - np.cumsum(counts) + counts, counts)
        del bounds  # arrays can't grow while they are in use elsewhere
        codes = len(self.a.tokens) * len(self.b.tokens)
        pairs, which = np.unique(np.repeat(text, counts) * codes + np.frombuffer(self._codes, "i8")[at], return_inverse=True)
        links = np.bincount(which, np.repeat(times, counts)).astype("u4")
        splits = np.searchsorted(pairs, np.arange(len(texts) + 1) * codes).tolist()
        pairs = (pairs % codes).astype(self.code_type)
        return [
            (*sizes[i], int(n_groups[i]), int(links[s:e].sum()), groups[i], pairs[s:e].tobytes(), links[s:e].tobytes())
            for i, (s, e) in enumerate(zip(splits, splits[1:]))
        ]


def _aligner(path_a: str, path_b: str) -> Aligner:
    return built_once(f"aligner {path_a} {path_b}", lambda: Aligner(path_a, path_b))


def align_texts(docs: DataFrame, path_a: str, path_b: str, *, text_col: str = "text", into: str = "aligned") -> DataFrame:
    """Add the struct ``into`` with the fields of ``ALIGNED``.

    ``path_a`` is a byte-level tokenizer file, ``path_b`` a SentencePiece model. ``groups`` lists the
    ids between shared ends, as in ``a1,a2|b1;a3|b2,b3``. ``pairs`` and ``links`` are packed numbers for
    :func:`add_support`. Null and empty texts, and those whose tokens don't give back their bytes,
    have no tokens: zeros and empty fields. Every row stays, repeated ones too; a column named like
    ``into`` is replaced.
    """
    ensure_importable(docs.sparkSession)

    @F.pandas_udf(ALIGNED)
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(path_a, path_b)
        names = [field.split()[0] for field in ALIGNED.split(", ")]
        for texts in batches:
            for few in few_rows([texts.to_frame()], ALIGNED_ROWS):
                yield pd.DataFrame(aligner.align(few.iloc[:, 0].tolist()), columns=names)

    return docs.withColumn(into, align(text_col))


def _count_pairs(aligned: DataFrame, code_type: str) -> DataFrame:
    """``pair, texts``: how many rows of ``aligned`` (``pairs``) hold each pair."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, texts = np.zeros(0, "i8"), np.zeros(0, "i8")
        for batch in few_rows(batches):
            new = np.frombuffer(b"".join(batch["pairs"]), code_type).astype("i8")
            pairs, which = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            texts = np.bincount(which, np.concatenate([texts, np.ones(len(new))]), len(pairs)).astype("i8")
            if len(pairs) > COUNTED_PAIRS:
                yield pd.DataFrame({"pair": pairs, "texts": texts})
                pairs, texts = pairs[:0], texts[:0]
        yield pd.DataFrame({"pair": pairs, "texts": texts})

    counts = aligned.select("pairs").mapInPandas(count, "pair long, texts long")
    return counts.groupBy("pair").agg(F.sum("texts").alias("texts"))


def add_support(aligned: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Replace ``pairs`` and ``links``, as :func:`align_texts` gives them, by two sums over the links of
    each row: ``n_best``, those whose pair has the highest support among the pairs of its first id,
    ties included, and ``count_sum``, the supports added up.

    ``aligned`` is read twice, so pass a written table. The supports are kept in files in the shared
    folder, which workers map into memory; there are as many entries as different linked pairs.
    """
    spark = aligned.sparkSession
    ensure_importable(spark)
    here = _aligner(path_a, path_b)
    code_type, size_b = here.code_type, len(here.b.tokens)
    folder = f"{checkpoint_root(spark)}/token_alignment/{uuid.uuid4().hex}"
    width = IDS_A_PART * size_b

    def save(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("pair")
        best = part.groupby(part["pair"] // size_b)["texts"].transform("max") == part["texts"]
        number = int(part["pair"].iloc[0] // width)
        save_array(folder, str(number), np.stack([part["pair"], part["texts"], best]).astype("i8"))
        return pd.DataFrame({"part": [number]})

    # A part holds the pairs of a range of ids, so its size is bounded by the vocabularies.
    counts = _count_pairs(aligned, code_type)
    parts = sorted(r["part"] for r in counts.groupBy(F.expr(f"pair div {width}")).applyInPandas(save, "part long").collect())

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        saved = {p: map_array(folder, str(p), "i8").reshape(3, -1) for p in parts}
        for batch in few_rows(batches):
            pairs = np.frombuffer(b"".join(batch["pairs"]), code_type).astype("i8")
            links = np.frombuffer(b"".join(batch["links"]), "u4").astype("i8")
            distinct, which = np.unique(pairs, return_inverse=True)
            found, start = np.zeros((2, len(distinct)), "i8"), 0
            for part in parts:
                end = np.searchsorted(distinct, (part + 1) * width)
                if end > start:
                    known = saved[part]
                    found[:, start:end] = known[1:, np.searchsorted(known[0], distinct[start:end])]
                start = end
            sums = np.zeros((2, len(pairs) + 1), "i8")
            np.cumsum(found[:, which] * links, axis=1, out=sums[:, 1:])
            ends = np.cumsum(batch["links"].map(len).to_numpy() // 4)
            per_row = np.diff(sums[:, ends], axis=1, prepend=0)
            yield batch.drop(columns=["pairs", "links"]).assign(n_best=per_row[1], count_sum=per_row[0])

    kept = aligned.drop("pairs", "links")
    fields = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)
    return aligned.mapInPandas(look_up, f"{fields}, n_best long, count_sum long")


def align_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of every document correspond."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model"
    docs = align_texts(read_table(spark, folder, "documents").select("doc_id", "text"), *paths)
    digest = F.when(F.col("aligned.groups") == "", "").otherwise(F.sha2(F.encode("aligned.groups", "UTF-8"), 256))
    rows = docs.select("doc_id", "aligned.*", digest.alias("groups_sha256")).drop("groups")
    table = f"{checkpoint_root(spark)}/token_alignment/{uuid.uuid4().hex}"
    rows.write.parquet(table)
    return add_support(spark.read.parquet(table), *paths).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
