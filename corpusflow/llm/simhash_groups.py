"""Near-duplicate documents by SimHash fingerprints that differ in two bits at most.

Two such fingerprints, cut into two halves, have a half that differs in one bit at most. Every
half is therefore indexed under each form that leaves one of its bits out, and fingerprints
that share a form are candidates; comparing all 64 bits settles them.

Only distinct fingerprints are compared, so copies cost nothing. Where many fingerprints share a
form, they are not compared in pairs: each is entered under itself and under every fingerprint
one bit away that keeps the form. Those entered under the same one differ in two bits at most,
and any two that do meet under one.

The tables of fingerprints grow with the corpus, so they are joined by sorting. None of them is
sent through the driver, which would have to hold several at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.batches import few_rows
from corpusflow.llm.components import components
from corpusflow.workspace import checkpoint_root, ensure_importable, read_table

MAX_BITS = 2
SHINGLE_WORDS = 3
PAIRED_FINGERPRINTS = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles: a bit is set if more than half the hashes have it.

    A-Z are lower-cased and words end at ASCII white space. Shorter texts are one shingle; null
    texts and texts without words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist())], "<u8")
    bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int.from_bytes(np.packbits(2 * bits > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``simhash`` and ``text_hash`` (both long) of every row."""
    ensure_importable(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in few_rows(batches):
            values = np.array([fingerprint(t, shingle_words) for t in batch["text"]], "u8").view("i8")
            yield batch[["doc_id", "text_hash"]].assign(simhash=values)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash")).mapInPandas(
        run, f"doc_id {kind}, text_hash long, simhash long"
    )


def close_fingerprints(values: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect any two distinct values of ``simhash`` which differ in two bits at most."""
    checkpoint_root(values.sparkSession)
    # Each row becomes 64, so small partitions are not merged before that.
    values = values.repartition(int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # A form is the half that holds `bit`, less that bit; the number of the bit goes before it.
    rest = F.col("simhash").bitwiseAND(F.bitwise_not(F.expr("shiftleft(1L, bit)")))
    half = F.when(F.col("bit") < 32, rest.bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(F.shiftrightunsigned(rest, 32))
    form = F.shiftleft(F.col("bit").cast("long"), 32).bitwiseOR(half).alias("form")
    forms = values.select("simhash", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select("simhash", form)
    shared = forms.groupBy("form").agg(F.count("*").alias("n")).where("n > 1")
    # Most forms stand alone, so what is left is small; it is written once for both ways below.
    candidates = forms.join(shared.hint("merge"), "form").checkpoint()

    few = candidates.where(F.col("n") <= PAIRED_FINGERPRINTS)
    group = few.groupBy("form").agg(F.sort_array(F.collect_list("simhash")).alias("group"))
    close = F.expr(
        "flatten(transform(group, (x, i) -> transform(filter(slice(group, i + 2, size(group)),"
        f" y -> bit_count(x ^ y) <= {MAX_BITS}), y -> struct(x as a, y as b))))"
    )
    pairs = group.select(F.explode(close).alias("pair")).select("pair.*")

    many = candidates.where(F.col("n") > PAIRED_FINGERPRINTS)
    # The bits that a form leaves free: the other half and the one left out.
    bit = F.shiftright("form", 32).cast("int").alias("bit")
    free = F.expr("concat(array(bit), sequence(if(bit < 32, 32, 0), if(bit < 32, 63, 31)))")
    moved = F.expr(
        "explode(concat(array(simhash), transform(free, k -> simhash ^ shiftleft(1L, k))))"
    ).alias("centre")
    entered = many.select("simhash", bit).withColumn("free", free).select("simhash", moved).distinct()
    least = entered.groupBy("centre").agg(F.min("simhash").alias("least"), F.count("*").alias("n")).where("n > 1")
    stars = entered.join(least.hint("merge"), "centre").where("simhash != least").select(F.col("simhash").alias("a"), F.col("least").alias("b"))
    return pairs.union(stars).distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, simhash, root, component_id`` of every row; ``root`` names its group."""
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words).checkpoint()
    classes = marked.groupBy("simhash").agg(F.min("doc_id").alias("least"))
    roots = components(close_fingerprints(classes.select("simhash"))).withColumnRenamed("node", "simhash")
    classes = classes.join(roots.hint("merge"), "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    named = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = classes.join(named.hint("merge"), "root").select("simhash", "root", "component_id")
    return marked.join(named.hint("merge"), "simhash")


def near_duplicate_groups(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id, simhash, component_id`` of every row.

    ``component_id`` is the smallest id that links of at most two differing bits lead to, the
    row's own included. Equal fingerprints are linked, zero among them. It is null if only
    rows without an id are reachable. An empty table gives no rows.
    """
    return _grouped(docs, id_col, text_col, shingle_words).select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each near-duplicate group: that of the smallest id.

    Of several such rows one is kept; different texts under one id belong each to its own group.
    Rows without an id can't be told apart and all stay.
    """
    first = _grouped(docs, id_col, text_col).where("doc_id = component_id")
    first = first.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")).select("kept.*")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"))
    kept = rows.join(first.hint("merge"), ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return kept.select("row.*").union(docs.where(F.col(id_col).isNull()))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document of ``documents``."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
