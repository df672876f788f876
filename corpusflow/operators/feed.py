"""Building the training feed: corpus positions, shuffling, mixing, sharding, batching,
collation and next-token shifting.

Order is always a column, randomness is always a hash of a seed and a key, and no window
is ever keyed by a rank or a source alone (there are only a few of each): positions within
a group come from :func:`corpusflow.operators.positions.dense_positions`.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.functions import draws
from corpusflow.functions import tokens as K
from corpusflow.operators.positions import BLOCK_WIDTH, dense_positions

# Corpus order: file, then line in file; doc_id only breaks ties between redelivered copies.
CORPUS_ORDER = ["shard", "line_no", "doc_id"]


def number_corpus(df: DataFrame, out: str = "pos", within: Sequence[str] = ()) -> DataFrame:
    """Dense 0-based position in corpus order (shard, line_no)."""
    return dense_positions(
        df,
        CORPUS_ORDER,
        within=within,
        blocks=[F.col("shard"), F.floor(F.col("line_no") / BLOCK_WIDTH)],
        out=out,
    )


def shuffle_positions(df: DataFrame, seed: int = 42, key: str = "doc_id", out: str = "pos") -> DataFrame:
    """A reproducible permutation: dense rank by MD5("seed:key")."""
    h = draws.hash_key(seed, F.col(key))
    keyed = df.withColumn("__h", h)
    res = dense_positions(keyed, ["__h"], blocks=[F.substring("__h", 1, 4)], out=out)
    return res.drop("__h")


def assign_shards(numbered: DataFrame, world_size: int = 4, pos: str = "pos", text: str = "text") -> DataFrame:
    """Rank ``pos mod world_size``, numbered before null texts are dropped (empty kept).

    ``text`` may also name a measure of the text, such as its length, that is null with it."""
    return numbered.withColumn("rank", F.pmod(F.col(pos), F.lit(world_size)).cast("int")).filter(
        F.col(text).isNotNull()
    )


def assign_batches(sharded: DataFrame, batch_size: int, pos: str = "pos") -> DataFrame:
    """Within each rank, consecutive rows in ``pos`` order form batches of ``batch_size``."""
    j = dense_positions(
        sharded, [pos], within=["rank"], blocks=[F.floor(F.col(pos) / BLOCK_WIDTH)], out="__j"
    )
    return (
        j.withColumn("batch_id", F.floor(F.col("__j") / batch_size).cast("long"))
        .withColumn("slot", F.pmod(F.col("__j"), F.lit(batch_size)).cast("int"))
        .drop("__j")
    )


def limit_epoch(batched: DataFrame, steps: int = 10000, offset: int = 0) -> DataFrame:
    """The batches ``offset <= batch_id < offset + steps`` of every rank."""
    return batched.filter((F.col("batch_id") >= offset) & (F.col("batch_id") < offset + steps))


def batch_width(length: Column | str) -> Column:
    """The largest ``length`` in the row's (rank, batch_id) batch."""
    return F.max(length).over(Window.partitionBy("rank", "batch_id"))


def pad_to_width(batched: DataFrame, width: str, pad_id: int, ids: str = "ids") -> DataFrame:
    """Pad ``ids`` to the column ``width`` (dropped), with a 1/0 attention ``mask``."""
    return (
        batched.withColumn("mask", K.real_mask(F.size(ids), F.col(width)))
        .withColumn(ids, K.right_pad(ids, F.col(width), pad_id))
        .drop(width)
    )


def collate(batched: DataFrame, pad_id: int, max_len: int = 512, ids: str = "ids") -> DataFrame:
    """Cut ids to ``max_len`` and pad each to the longest cut row of its (rank, batch_id)
    batch, with a 1/0 attention mask. Overflow is dropped, never carried over."""
    cut = batched.withColumn(ids, K.cut(ids, max_len))
    return pad_to_width(cut.withColumn("__width", batch_width(F.size(ids))), "__width", pad_id, ids)


def shift_targets(collated: DataFrame, ids: str = "ids", mask: str = "mask") -> DataFrame:
    """Next-token examples: input = ids without the last, target = ids without the first,
    pad_mask = (mask == 0) aligned with the input."""
    return (
        collated.withColumn("input", K.drop_last(ids))
        .withColumn("target", K.drop_first(ids))
        .withColumn("pad_mask", F.transform(K.drop_last(mask), lambda m: m == 0))
        .drop(ids, mask)
    )


def flatten_targets(shifted: DataFrame, pad_id: int) -> DataFrame:
    """One row per position whose target is not ``pad_id``: token_pos, input_id, target_id."""
    pairs = shifted.select(
        *[c for c in shifted.columns if c not in ("input", "target", "pad_mask")],
        F.posexplode(F.arrays_zip("input", "target")).alias("token_pos", "__p"),
    )
    return (
        pairs.select(
            *[c for c in pairs.columns if c not in ("token_pos", "__p")],
            F.col("token_pos").cast("int").alias("token_pos"),
            F.col("__p.input").alias("input_id"),
            F.col("__p.target").alias("target_id"),
        )
        .filter(F.col("target_id") != pad_id)
    )


def pick_source(u: Column, probabilities: Sequence[float]) -> Column:
    """Number of the first source whose cumulative probability exceeds the draw ``u``."""
    bounds = list(itertools.accumulate(probabilities))
    pick = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= u))
    # A draw can only exceed every cumulative bound through rounding; it goes to the last.
    return F.least(pick, F.lit(len(bounds) - 1))


def interleave(
    spark: SparkSession,
    numbered: DataFrame,
    sources: Sequence[str],
    probabilities: Sequence[float],
    seed: int = 42,
    source_col: str = "source",
    k: str = "k",
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """Mix sources by draw probabilities, wrapping each until all were read once in full.

    ``numbered`` holds the rows of all sources with a dense 0-based ``k`` per source
    (``sizes``, the row count per source, may be given to save a pass over it). Slot
    s draws u = uniform(seed, s) and goes to the first source whose cumulative probability
    exceeds u; the j-th slot of source i takes its row ``j mod n_i`` (repeat ``j div n_i``).
    The mix ends with the first slot after which every source had at least n_i slots.

    Two small actions run on the driver: the per-source row counts and the slot at which
    each source is exhausted (one row per source each).
    """
    if len(sources) != len(probabilities) or not sources:
        raise ValueError("give one probability per source")
    if any(p <= 0 for p in probabilities) or abs(sum(probabilities) - 1.0) > 1e-9:
        raise ValueError("probabilities must be positive and sum to 1")
    counts = sizes or {
        r[source_col]: r["count"]
        for r in numbered.filter(F.col(source_col).isin(list(sources)))
        .groupBy(source_col)
        .count()
        .collect()
    }
    empty = [s for s in sources if not counts.get(s)]
    if empty:
        raise ValueError(f"empty sources: {empty}")
    n_of = F.element_at(F.array(*[F.lit(counts[s]) for s in sources]), F.col("__src") + 1)
    name_of = F.element_at(F.array(*[F.lit(s) for s in sources]), F.col("__src") + 1)

    n_slots = int(math.ceil(max(counts[s] / p for s, p in zip(sources, probabilities)) * 1.2)) + 64
    while True:
        slots = (
            spark.range(n_slots)
            .withColumnRenamed("id", "pos")
            .withColumn("__src", pick_source(draws.uniform(seed, F.col("pos")), probabilities))
        )
        slots = dense_positions(
            slots,
            ["pos"],
            within=["__src"],
            blocks=[F.floor(F.col("pos") / BLOCK_WIDTH)],
            out="__j",
        ).checkpoint(eager=True)
        ends = (
            slots.filter(F.col("__j") == n_of - 1)
            .groupBy("__src")
            .agg(F.min("pos").alias("end"))
            .collect()
        )
        if len(ends) == len(sources):
            cut_at = max(r["end"] for r in ends)
            break
        n_slots *= 2
    mixed = (
        slots.filter(F.col("pos") <= cut_at)
        .withColumn(source_col, name_of)
        .withColumn(k, F.pmod(F.col("__j"), n_of))
        .withColumn("repeat", F.floor(F.col("__j") / n_of).cast("int"))
        .drop("__src", "__j")
    )
    return mixed.join(numbered, [source_col, k]).drop(k)
