"""Sub-word tokenisation with a byte-level BPE vocabulary, and its inverse.

The vocabulary (``vocab``: token_id, token, special) and its ranked merges (``merges``:
rank, left, right) are fixed-size model artefacts, not data: they are read once on the
driver (with a size bound) and broadcast. Texts are encoded in Arrow-batched pandas UDFs;
each Python worker keeps one encoder with a cache of already-encoded pieces, which is the
part of BPE that repeats across a corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from corpusflow.batches import few_rows, few_values
from corpusflow.functions.bytesyms import BYTE_OF_SYMBOL, PRETOKEN_PATTERN, SPACE_SYMBOL, SYMBOL_OF_BYTE
from corpusflow.operators.vocab import UNK
from corpusflow.worker_cache import built_once
from corpusflow.workspace import ensure_importable

MAX_VOCAB_ROWS = 2_000_000
# Encoded pieces that a worker keeps: so many, and none longer than this.
KEPT_PIECES, KEPT_LENGTH = 50_000, 64


@dataclass
class Vocabulary:
    """Token strings by id, which ids are special, and merge ranks."""

    tokens: dict[int, str]
    special: set[int]
    ranks: dict[tuple[str, str], int]
    ids: dict[str, int] = field(init=False)

    def __post_init__(self):
        self.ids = {}
        for i in sorted(self.tokens):
            self.ids.setdefault(self.tokens[i], i)


def load_vocabulary(vocab: DataFrame, merges: DataFrame | None = None) -> Vocabulary:
    """Collect the (fixed, bounded) vocabulary tables to the driver."""
    n = vocab.count()
    if n > MAX_VOCAB_ROWS:
        raise ValueError(f"vocabulary of {n} rows exceeds the broadcast bound {MAX_VOCAB_ROWS}")
    rows = vocab.select("token_id", "token", "special").collect()
    tokens = {int(r[0]): r[1] for r in rows}
    special = {int(r[0]) for r in rows if r[2]}
    ranks = {}
    if merges is not None:
        if merges.count() > MAX_VOCAB_ROWS:
            raise ValueError("merge table exceeds the broadcast bound")
        for r in merges.select("rank", "left", "right").collect():
            ranks.setdefault((r[1], r[2]), int(r[0]))
    return Vocabulary(tokens, special, ranks)


def vocabulary_from_json(doc: dict) -> Vocabulary:
    """A vocabulary from a byte-level BPE tokenizer in the common ``tokenizer.json`` layout:
    ``model.vocab`` (token -> id), ``model.merges`` (``"left right"`` strings or pairs, in
    rank order) and ``added_tokens`` (entries with ``id``, ``content``, ``special``)."""
    model = doc.get("model") or {}
    if model.get("type", "BPE") != "BPE":
        raise ValueError(f"not a BPE tokenizer: {model.get('type')}")
    tokens = {int(i): t for t, i in model.get("vocab", {}).items()}
    special = set()
    for added in doc.get("added_tokens") or []:
        tokens[int(added["id"])] = added["content"]
        if added.get("special", False):
            special.add(int(added["id"]))
    ranks: dict[tuple[str, str], int] = {}
    for rank, m in enumerate(model.get("merges") or []):
        left, right = m.split(" ", 1) if isinstance(m, str) else m
        ranks.setdefault((left, right), rank)
    if len(tokens) > MAX_VOCAB_ROWS or len(ranks) > MAX_VOCAB_ROWS:
        raise ValueError("tokenizer exceeds the broadcast bound")
    return Vocabulary(tokens, special, ranks)


def load_tokenizer_json(spark: SparkSession, path: str) -> Vocabulary:
    """Read a ``tokenizer.json`` file from any storage Spark reads (one small file)."""
    import json

    row = spark.read.text(path, wholetext=True).select("value").first()
    if row is None:
        raise FileNotFoundError(path)
    return vocabulary_from_json(json.loads(row[0]))


def vocabulary_tables(spark: SparkSession, vocab: Vocabulary) -> tuple[DataFrame, DataFrame]:
    """The vocabulary as tables: (token_id, token, special) and (rank, left, right)."""
    v = spark.createDataFrame(
        [(i, t, i in vocab.special) for i, t in sorted(vocab.tokens.items())],
        "token_id int, token string, special boolean",
    )
    m = spark.createDataFrame(
        [(r, a, b) for (a, b), r in sorted(vocab.ranks.items(), key=lambda kv: kv[1])],
        "rank int, left string, right string",
    )
    return v, m


class BpeEncoder:
    """Byte-level BPE: pre-tokenise, spell each piece in byte symbols, then repeatedly join
    the adjacent pair of lowest merge rank (all its occurrences, left to right)."""

    def __init__(self, vocab: Vocabulary):
        self.ranks = vocab.ranks
        self.ids = vocab.ids
        self.pattern = regex.compile(PRETOKEN_PATTERN)
        self.cache: dict[str, tuple[int, ...]] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        word = symbols
        ranks = self.ranks
        while len(word) > 1:
            best, best_rank = None, None
            for pair in zip(word, word[1:]):
                r = ranks.get(pair)
                if r is not None and (best_rank is None or r < best_rank):
                    best, best_rank = pair, r
            if best is None:
                break
            left, right = best
            out, i, n = [], 0, len(word)
            while i < n:
                if i < n - 1 and word[i] == left and word[i + 1] == right:
                    out.append(left + right)
                    i += 2
                else:
                    out.append(word[i])
                    i += 1
            word = out
        return word

    def piece_ids(self, piece: str) -> tuple[int, ...]:
        got = self.cache.get(piece)
        if got is None:
            symbols = [SYMBOL_OF_BYTE[b] for b in piece.encode("utf-8")]
            got = tuple(self.ids[s] for s in self.merge(symbols))
            if len(piece) <= KEPT_LENGTH:
                if len(self.cache) >= KEPT_PIECES:
                    self.cache.clear()  # the common pieces soon come back
                self.cache[piece] = got
        return got

    def encode(self, text: str, limit: int | None = None) -> list[int]:
        """The ids of ``text``, or its first ``limit`` ids; the rest is then not looked at."""
        out: list[int] = []
        for piece in self.pattern.finditer(text):
            out.extend(self.piece_ids(piece.group()))
            if limit is not None and len(out) >= limit:
                return out[:limit]
        return out


class Decoder:
    """ids -> text: byte symbols back to bytes decoded as UTF-8 (U+FFFD for invalid
    sequences); special tokens kept literally."""

    def __init__(self, vocab: Vocabulary):
        self.parts: dict[int, tuple[bool, bytes | str]] = {}
        for i, tok in vocab.tokens.items():
            if i in vocab.special:
                self.parts[i] = (True, tok)
            else:
                try:
                    self.parts[i] = (False, bytes(BYTE_OF_SYMBOL[c] for c in tok))
                except KeyError:
                    self.parts[i] = (True, tok)

    def decode(self, ids) -> str | None:
        out, buf = [], bytearray()
        for i in ids:
            part = self.parts.get(int(i))
            if part is None:
                return None
            literal, value = part
            if literal:
                if buf:
                    out.append(buf.decode("utf-8", "replace"))
                    buf = bytearray()
                out.append(value)
            else:
                buf += value
        if buf:
            out.append(buf.decode("utf-8", "replace"))
        return "".join(out)


def bpe_ids_udf(spark: SparkSession, vocab: Vocabulary, limit: int | None = None):
    """A pandas UDF text -> array<int> of BPE ids (no BOS/EOS added), the first ``limit`` if given."""
    ensure_importable(spark)
    bc = spark.sparkContext.broadcast(vocab)
    key = f"bpe-{uuid.uuid4()}"

    @F.pandas_udf(ArrayType(IntegerType()))
    def bpe_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = built_once(key, lambda: BpeEncoder(bc.value))
        for texts in few_rows(batches):
            yield pd.Series([None if t is None else np.asarray(enc.encode(t, limit), dtype=np.int32) for t in texts])

    return bpe_ids


def decode_udf(spark: SparkSession, vocab: Vocabulary):
    """A pandas UDF array<int> -> text (null if any id is outside the vocabulary)."""
    ensure_importable(spark)
    bc = spark.sparkContext.broadcast(vocab)
    key = f"dec-{uuid.uuid4()}"

    @F.pandas_udf(StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dec = built_once(key, lambda: Decoder(bc.value))
        for ids in few_rows(batches):
            yield pd.Series([None if x is None else dec.decode(x) for x in ids], dtype=object)

    return decode


def framed_text_udf(spark: SparkSession, vocab: Vocabulary, first: int, last: int):
    """An Arrow UDF text -> text of its BPE ids between the ids ``first`` and ``last``. A worker decodes the ids
    of a few rows before it encodes the next: a batch of ids takes several times the room of its texts."""
    encode, decode = bpe_ids_udf(spark, vocab).func, decode_udf(spark, vocab).func

    def framed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series([None if x is None else np.concatenate(([first], x, [last])) for x in ids], dtype=object)

    @F.arrow_udf(StringType())
    def framed_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in decode(framed(encode(few_values(batches)))):
            yield pa.array(texts, pa.string())

    return framed_text


def pretoken_pieces(text: Column) -> Column:
    """The pre-tokeniser's pieces of a text, in the JVM (Java regex with Unicode classes)."""
    return F.regexp_extract_all(text, F.lit("(?U)" + PRETOKEN_PATTERN), 0)


def count_pieces(texts: DataFrame, col: str = "text") -> DataFrame:
    """(piece, n): occurrences of every distinct pre-token piece. Partial aggregation runs
    before the shuffle, so frequent pieces are combined inside each task."""
    pieces = texts.select(F.explode(pretoken_pieces(F.col(col))).alias("piece"))
    return pieces.groupBy("piece").agg(F.count("*").alias("n"))


def word_lookup(
    texts: DataFrame, vocab: DataFrame, unk_id: int, key: str = "prompt_id", col: str = "text"
) -> DataFrame:
    """Words (maximal runs of non-space characters) mapped to the vocabulary entry of
    space-symbol + word, else to ``unk_id``: key, word_no, word, token_id, token.

    The vocabulary side is the fixed-size table; Spark broadcasts it when its statistics
    show it small and falls back to a sort-merge join otherwise.
    """
    words = texts.select(
        key, F.posexplode(F.filter(F.split(col, " "), lambda w: w != "")).alias("word_no", "word")
    )
    by_token = vocab.groupBy("token").agg(F.min("token_id").alias("__hit"))
    keyed = words.withColumn("token", F.concat(F.lit(SPACE_SYMBOL), F.col("word")))
    hit = keyed.join(by_token, "token", "left")
    unk_token = vocab.filter(F.col("token_id") == unk_id).select("token").first()[0]
    return hit.select(
        key,
        F.col("word_no").cast("int").alias("word_no"),
        "word",
        F.coalesce(F.col("__hit"), F.lit(unk_id)).alias("token_id"),
        F.when(F.col("__hit").isNotNull(), F.col("token")).otherwise(F.lit(unk_token)).alias("token"),
    )
