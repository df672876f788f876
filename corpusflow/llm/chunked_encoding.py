"""Encoding that reuses the token ids of passages which several documents share.

A rolling hash over the last bytes decides where a text is cut, so equal passages are cut alike
wherever they stand. Each worker encodes a chunk once and keeps its ids. A cut may fall inside a
word, so every join is repaired: the words around it are encoded together, over a wider and
wider stretch until its outer words have the ids they have on their own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.batches import few_rows
from corpusflow.llm.byte_hash import ByteHasher
from corpusflow.llm.piece_encoder import PieceEncoder, load_tokenizer
from corpusflow.workspace import ensure_importable, read_table

WINDOW = 16
CHUNK_BYTES = 1024
MAX_CHUNKS = 20_000

# White space as tokenizers see it: Python's own also holds four control characters.
_SPACE, _SOLID = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_WORD = re.compile(f"{_SPACE}*{_SOLID}+")
_WORD_START = re.compile(f"{_SPACE}|$")
_WORD_END = re.compile(f"{_SPACE}{_SOLID}*$|$")


def cut_points(data: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[int]:
    """Where to cut UTF-8 text: after about ``chunk_bytes`` bytes on average, at least a quarter of
    that, and never inside a character."""
    codes = np.frombuffer(data, "u1")
    hashes = ByteHasher(codes).every(WINDOW)
    hits = np.flatnonzero(hashes % np.uint64(chunk_bytes) == 0) + WINDOW
    hits = hits[hits < len(codes)]
    points, last = [0], 0
    for hit in hits[codes[hits] & 0xC0 != 0x80].tolist():
        if hit - last >= chunk_bytes // 4:
            points.append(hit)
            last = hit
    return [*points, len(data)]


class ChunkEncoder:
    """Encodes texts chunk by chunk; ids equal those of ``encoder`` for the whole text."""

    def __init__(self, encoder: PieceEncoder, max_chunks: int = MAX_CHUNKS):
        self.encoder = encoder
        self.max_chunks = max_chunks
        self._ids: dict[bytes, np.ndarray] = {}

    def _chunk(self, data: bytes) -> np.ndarray:
        if data not in self._ids:
            if len(self._ids) >= self.max_chunks:
                self._ids.clear()
            self._ids[data] = self.encoder.encode(data.decode())
        return self._ids[data]

    def _repair(self, left: str, right: str) -> tuple[int, int, np.ndarray] | None:
        """Ids to drop from the end of ``left`` and the start of ``right``, and those to put there."""
        encode, words = self.encoder.encode, 2
        before, after = list(_WORD.finditer(left)), list(_WORD.finditer(right))
        while words <= min(len(before), len(after)):
            # White space at the very end of the left text belongs to the stretch.
            a, b = left[before[-words].start() :], right[: after[words - 1].end()]
            first, last = encode(before[-words].group()), encode(after[words - 1].group())
            joined = encode(a + b)
            agreed = np.array_equal(joined[: len(first)], first) and np.array_equal(joined[len(joined) - len(last) :], last)
            if agreed and len(first) + len(last) <= len(joined):
                return len(encode(a)), len(encode(b)), joined
            words *= 2
        return None

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one text as unsigned 32-bit integers; none for a null or empty text."""
        data = (text or "").encode()
        points = cut_points(data)
        chunks = [data[a:b] for a, b in zip(points, points[1:])]
        if len(chunks) == 1:
            return self._chunk(data)
        parts = [self._chunk(chunks[0])]
        edge = 8 * CHUNK_BYTES // 64
        for left, right in zip(chunks, chunks[1:]):
            # The words next to the cut usually settle it; whole chunks are tried if they do not.
            repair = self._repair(_tail(left, edge), _head(right, edge)) or self._repair(left.decode(), right.decode())
            if repair is None or repair[0] > len(parts[-1]):
                return self.encoder.encode(text)
            drop, skip, joined = repair
            ids = self._chunk(right)
            parts[-1] = parts[-1][: len(parts[-1]) - drop]
            parts += [joined, ids[skip:]]
        return np.concatenate(parts)


def _tail(data: bytes, size: int) -> str:
    """The last ``size`` bytes or so, from the start of a word on."""
    text = data[-size:].decode(errors="ignore")
    return data.decode() if len(data) <= size else text[_WORD_START.search(text).start() :]


def _head(data: bytes, size: int) -> str:
    """The first ``size`` bytes or so, up to the end of a word."""
    text = data[:size].decode(errors="ignore")
    return data.decode() if len(data) <= size else text[: _WORD_END.search(text).start()]


_encoders: dict[str, ChunkEncoder] = {}


def encode_documents(
    docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns ``doc_id, n_tokens, ids`` (little-endian unsigned 32-bit) and ``decoded``. A null text
    counts as empty: no ids, and an empty decoded text. Every row gives one row.
    """
    ensure_importable(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tokenizer_path not in _encoders:
            _encoders.clear()
            _encoders[tokenizer_path] = ChunkEncoder(PieceEncoder(load_tokenizer(tokenizer_path)))
        encoder = _encoders[tokenizer_path]
        decode = encoder.encoder.tokenizer.decode
        for batch in few_rows(batches):
            ids = [encoder.encode(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy(),
                "n_tokens": np.array([len(x) for x in ids], "i8"),
                "ids": [x.tobytes() for x in ids],
                "decoded": [decode(x.tolist(), skip_special_tokens=False) for x in ids],
            })

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"doc_id {kind}, n_tokens long, ids binary, decoded string"
    )


def encode_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids of every document of ``documents`` and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(read_table(spark, folder, "documents"), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
