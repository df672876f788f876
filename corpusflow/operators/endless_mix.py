"""A mix of sources that goes on without end and can be entered at any training step.

Slot ``pos`` of the mix goes to a source by a draw that depends on the seed and ``pos`` alone. The j-th
slot of a source takes its row ``j mod n``. To find the row behind a slot, one only needs to know how
many slots each source got before; an index holds these counts for every block of slots, and the
rows that each trainer rank received before the block. A stretch of steps is then built from the
blocks that hold it, whatever came before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.functions import draws
from corpusflow.operators.feed import pick_source
from corpusflow.workspace import checkpoint_root

BLOCK_SLOTS = 1 << 16


class EndlessMix:
    """The mix of ``sources`` by ``probabilities`` over ``numbered`` rows, dealt to ``world_size`` ranks.

    ``numbered`` has ``source``, a dense 0-based ``k`` per source and ``n_bytes``, null for rows without
    text, which leave their slot empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        numbered: DataFrame,
        sources: Sequence[str],
        probabilities: Sequence[float],
        world_size: int,
        seed: int,
    ):
        self._spark, self._numbered, self._sources, self._probabilities = spark, numbered, sources, probabilities
        self._world_size, self._seed = world_size, seed
        sized = numbered.groupBy("source").agg(F.count("*").alias("n"), F.count("n_bytes").alias("texts"))
        sizes = {r["source"]: r for r in sized.collect()}  # one row a source
        if missing := [s for s in sources if s not in sizes]:
            raise ValueError(f"empty sources: {missing}")
        self._rows = [sizes[s]["n"] for s in sources]
        self._filled = sum(p * sizes[s]["texts"] / sizes[s]["n"] for s, p in zip(sources, probabilities))
        if not self._filled:
            raise ValueError("no source has any text")

    def _draws(self, first: int, last: int) -> DataFrame:
        """``pos, block, drawn``: the source (by number) of every slot in the blocks from ``first`` to ``last``."""
        slots = self._spark.range(first * BLOCK_SLOTS, (last + 1) * BLOCK_SLOTS).withColumnRenamed("id", "pos")
        drawn = pick_source(draws.uniform(self._seed, F.col("pos")), self._probabilities)
        return slots.select("pos", F.floor(F.col("pos") / BLOCK_SLOTS).alias("block"), drawn.alias("drawn"))

    def _slots(self, first: int, last: int, before: DataFrame) -> DataFrame:
        """The slots of some blocks with ``rank``, ``source`` and the number ``k`` of the row in them."""
        own = Window.partitionBy("block", "drawn").orderBy("pos")
        turn = F.col("drawn_before") + F.row_number().over(own) - 1
        pick = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]), F.col("drawn") + 1)
        slots = self._draws(first, last).join(before, ["block", "drawn"])
        return slots.withColumn("turn", turn).select(
            "pos",
            "block",
            F.pmod("pos", F.lit(self._world_size)).cast("int").alias("rank"),
            pick(self._sources).alias("source"),
            F.pmod("turn", pick(self._rows)).alias("k"),
            F.floor(F.col("turn") / pick(self._rows)).cast("int").alias("repeat"),
        )

    def _index(self, blocks: int) -> tuple[DataFrame, DataFrame]:
        """For the first ``blocks`` blocks: slots of each source before a block, and filled slots of each
        rank before and in it."""
        earlier = lambda key: Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        counts = self._draws(0, blocks - 1).groupBy("block", "drawn").agg(F.count("*").alias("n"))
        before = counts.select(
            "block", "drawn", F.coalesce(F.sum("n").over(earlier("drawn")), F.lit(0)).alias("drawn_before")
        ).checkpoint()
        empty = self._numbered.where("n_bytes is null").select("source", "k")
        lost = self._slots(0, blocks - 1, before).join(empty, ["source", "k"], "left_semi").groupBy("block", "rank").count()
        # Slots of a block go round the ranks, beginning with the rank of its first slot.
        ranks = self._spark.range(blocks).select(
            F.col("id").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(self._world_size - 1))).alias("rank")
        )
        turn = F.pmod(F.col("rank") - F.col("block") * BLOCK_SLOTS, F.lit(self._world_size))
        dealt = F.ceil((F.lit(BLOCK_SLOTS) - turn) / self._world_size)
        kept = ranks.join(lost, ["block", "rank"], "left").select(
            "block", "rank", (dealt - F.coalesce("count", F.lit(0))).alias("kept")
        )
        kept = kept.withColumn("kept_before", F.coalesce(F.sum("kept").over(earlier("rank")), F.lit(0)))
        return before, kept.checkpoint()

    def steps(self, start: int, end: int, batch_size: int) -> DataFrame:
        """The rows of the batches ``start <= batch_id < end`` of every rank.

        Returns ``rank, batch_id, slot, pos, repeat`` and the columns of ``numbered`` but ``k``. Each
        batch is full. The same batch has the same rows in every call.
        """
        checkpoint_root(self._spark)
        first_row, end_row = start * batch_size, end * batch_size
        blocks = int(end_row * self._world_size / self._filled / BLOCK_SLOTS * 1.02) + 2
        while True:
            before, kept = self._index(blocks)
            reached = kept.groupBy("rank").agg(F.max(F.col("kept_before") + F.col("kept")).alias("rows"))
            if reached.agg(F.min("rows")).first()[0] >= end_row:
                break
            blocks *= 2
        wanted = kept.where((F.col("kept_before") < end_row) & (F.col("kept_before") + F.col("kept") > first_row))
        first, last = wanted.agg(F.min("block"), F.max("block")).first()
        if first is None:
            first, last = 0, -1
        rows = self._slots(first, last, before).join(self._numbered.where("n_bytes is not null"), ["source", "k"])
        own = Window.partitionBy("block", "rank").orderBy("pos")
        rows = rows.withColumn("nth", F.row_number().over(own) - 1).join(kept, ["block", "rank"])
        rows = rows.withColumn("nth", F.col("nth") + F.col("kept_before")).where((F.col("nth") >= first_row) & (F.col("nth") < end_row))
        return rows.withColumn("batch_id", F.floor(F.col("nth") / batch_size)).withColumn(
            "slot", F.pmod("nth", F.lit(batch_size)).cast("int")
        ).drop("nth", "kept", "kept_before", "block", "k")
