"""Token-id files in a word-aligned code that decodes with array operations.

Ids are packed into 64-bit words (Simple-8b). Four bits of a word select how many ids share the
other 60, from sixty of one bit to two of thirty. An id that needs more than thirty bits takes a
word of its own under an escape selector. A decoder handles all words of one selector at once.

The files are Parquet, so that any store Spark can write to will do and a lost executor's
output is written again. A row is a block of whole documents: the packed words, the document
ids with their lengths, and the number of ids before the block in its file.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.piece_encoder import worker_encoder
from corpusflow.workspace import checkpoint_root, ensure_importable, read_table

END_ID = 2
BLOCK_IDS = 1 << 16

# Ids per word of selectors 0 to 13; each id then has 60 // count bits. Selector 15 is the escape.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
ESCAPE = 15


def pack_ids(ids: np.ndarray) -> np.ndarray:
    """Ids below 2**60 as 64-bit words."""
    n = len(ids)
    # The selector of a word that starts at each place. Running maxima grow with the count.
    selector, top, reach = np.full(n, len(COUNTS) - 1, "u1"), ids.copy(), 1
    for s in range(len(COUNTS) - 2, -1, -1):
        count = COUNTS[s]
        if count > n:
            break
        while reach < count:
            more = min(reach, count - reach)
            top[: n - more] = np.maximum(top[: n - more], top[more:])
            reach += more
        fits = top[: n - count + 1] < 1 << (60 // count)
        if not fits.any():  # then no more of them fit either
            break
        selector[: n - count + 1][fits] = s
    steps, starts, at = np.array(COUNTS)[selector].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, "i8")
    chosen, words = selector[starts], np.zeros(len(starts), "u8")
    for s in np.unique(chosen):
        mine = np.flatnonzero(chosen == s)
        values = ids[starts[mine, None] + np.arange(COUNTS[s])].astype("u8")
        shifts = np.arange(COUNTS[s], dtype="u8") * np.uint64(60 // COUNTS[s])
        words[mine] = np.bitwise_or.reduce(values << shifts, axis=1)
    chosen[chosen == len(COUNTS) - 1] = ESCAPE
    return words | chosen.astype("u8") << np.uint64(60)


def unpack_ids(words: np.ndarray) -> np.ndarray:
    """The ids that :func:`pack_ids` packed."""
    chosen = (words >> np.uint64(60)).astype("i8")
    chosen[chosen == ESCAPE] = len(COUNTS) - 1
    counts = np.array(COUNTS)[chosen]
    ends = np.cumsum(counts)
    out = np.zeros(ends[-1] if len(ends) else 0, "u8")
    for s in np.unique(chosen):
        mine, bits = chosen == s, 60 // COUNTS[s]
        shifts = np.arange(COUNTS[s], dtype="u8") * np.uint64(bits)
        values = words[mine, None] >> shifts & np.uint64((1 << bits) - 1)
        out[(ends - counts)[mine, None] + np.arange(COUNTS[s])] = values
    return out


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> None:
    """Encode every text, append ``end_id``, and write the ids to ``path`` in ascending id order.

    A null text counts as empty. Null ids come first; rows of equal ids are ordered by text.
    """
    ensure_importable(docs.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = worker_encoder(tokenizer_path), TaskContext.get().partitionId()
        doc_ids, parts, held, before = [], [], 0, 0

        def block() -> pd.DataFrame:
            words = pack_ids(np.concatenate(parts)).astype("<u8")
            row = (part, before, held, doc_ids, [len(p) for p in parts], words.tobytes())
            return pd.DataFrame([row], columns=["part", "before", "n_ids", "doc_ids", "lengths", "words"])

        for batch in batches:
            missing = batch["doc_id"].isna()
            for doc_id, none, text in zip(batch["doc_id"], missing, batch["text"]):
                parts.append(np.append(encoder.encode(text), np.uint32(end_id)))
                doc_ids.append(None if none else doc_id)
                held += len(parts[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    before += held
                    doc_ids, parts, held = [], [], 0
        if parts:
            yield block()

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = rows.mapInPandas(
        write, f"part int, before long, n_ids long, doc_ids array<{kind}>, lengths array<int>, words binary"
    )
    blocks.write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id, start`` (ids of all documents before it), ``n_tokens``
    and its ``ids`` (little-endian unsigned 32-bit)."""
    ensure_importable(spark)
    blocks = spark.read.parquet(path)
    # One row per file; the window runs over those only.
    files = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, doc_ids, lengths, words in zip(batch["start"], batch["doc_ids"], batch["lengths"], batch["words"]):
                ids = unpack_ids(np.frombuffer(words, "<u8")).astype("<u4")
                ends = np.cumsum(lengths)
                texts = [ids[b - n : b].tobytes() for b, n in zip(ends, lengths)]
                yield pd.DataFrame({
                    "doc_id": pd.Series(list(doc_ids), dtype=object), "start": start + ends - lengths,
                    "n_tokens": np.asarray(lengths, "i8"), "ids": texts,
                })

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    placed = blocks.join(files, "part").select(
        (F.col("file_start") + F.col("before")).alias("start"), "doc_ids", "lengths", "words"
    )
    return placed.mapInPandas(read, f"doc_id {kind}, start long, n_tokens long, ids binary")


def export_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` to the shared folder and report each document from them."""
    path = f"{checkpoint_root(spark)}/corpusflow/token_files/{uuid.uuid4().hex}"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
