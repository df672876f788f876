"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Best-fit decreasing takes the longest piece first and puts it into the open sequence with the
least room that still holds it. The order of pieces of one length does not matter, so the plan
needs only how many pieces there are of each length: a table of at most ``capacity`` rows,
whatever the corpus. A segment tree over remaining capacities finds the tightest open sequences
in logarithmic time, and pieces of one length go into all sequences of equal room at once. Spark
then gives every piece its rank among the pieces of its length, which names its place in the plan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.batches import few_rows
from corpusflow.llm.piece_encoder import worker_encoder
from corpusflow.workspace import checkpoint_root, ensure_importable, read_table

CAPACITY = 1024
END_ID = 2
RANK_CELLS = 256


class OpenRooms:
    """Segment tree over capacities 0..size: which of them an open sequence has left."""

    def __init__(self, size: int):
        self.width = 1 << size.bit_length()
        self.filled = [False] * (2 * self.width)

    def set(self, room: int, filled: bool) -> None:
        node = room + self.width
        self.filled[node] = filled
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest room of at least ``length``, if any sequence has one."""
        node = length + self.width
        if self.filled[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.filled[node + 1]:
                node += 1
                while node < self.width:
                    node = 2 * node if self.filled[2 * node] else 2 * node + 1
                return node - self.width
            node //= 2
        return None


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length, best fit, longest first.

    A row places the pieces of one ``length`` from ``rank`` on: ``per_sequence`` of them in each
    sequence from ``sequence_id`` on, the first at ``offset``.
    """
    tree, rooms = OpenRooms(capacity), {}
    places, opened = [], 0

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            rooms.setdefault(room, []).append((first, n))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            else:
                first, n = rooms[room].pop()
                if not rooms[room]:
                    tree.set(room, False)
            each = room // length
            full, rest = min(n, left // each), 0
            places.append((length, rank, first, each, capacity - room))
            leave(room - each * length, first, full)
            if full < n:
                rest = left - full * each
                leave(room - rest * length, first + full, 1)
                leave(room, first + full + 1, n - full - 1)
            rank += full * each + rest
            left -= full * each + rest
    return pd.DataFrame(places, columns=["length", "rank", "sequence_id", "per_sequence", "offset"], dtype="int64")


def token_pieces(
    docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = END_ID, capacity: int = CAPACITY,
) -> DataFrame:
    """Token ids of every document with ``end_id`` after them, cut to pieces of ``capacity`` ids.

    Only longer documents are cut; then the first piece takes the odd length. A null text counts
    as empty and gives one piece holding the end id. Returns ``doc_id, piece, start, length`` and
    ``ids`` (little-endian unsigned 32-bit).
    """
    ensure_importable(docs.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer_path)
        for batch in few_rows(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode(text), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, a, b - a, ids[a:b].tobytes()))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
            yield out.astype({"doc_id": batch["doc_id"].dtype})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    ``pieces`` needs ``doc_id, piece, length``; other columns are kept. Sequences are filled
    without gaps. Equal rows are separate pieces. An empty table gives no rows.
    """
    checkpoint_root(pieces.sparkSession)
    # Encoding is the costly part and both the plan and the ranks below need its lengths.
    pieces = pieces.checkpoint().withColumn("_cell", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_CELLS)))
    cells = pieces.groupBy("length", "_cell").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in cells.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = plan_packing(counts, capacity)

    # Ranks within a length, counted per hash cell so that no length has to fit one task.
    earlier = Window.partitionBy("length").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    before = cells.select("length", "_cell", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_cell").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("_rank", F.row_number().over(own) - 1).join(before, ["length", "_cell"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_cell", "_before")

    lengths, ranks = plan["length"].to_numpy(), plan["rank"].to_numpy()
    order = np.lexsort((ranks, lengths))
    plan = plan.iloc[order].reset_index(drop=True)
    bounds = {int(n): (int(s.index[0]), s["rank"].to_numpy()) for n, s in plan.groupby("length")}
    first, each, offset = (plan[c].to_numpy() for c in ("sequence_id", "per_sequence", "offset"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("_rank").to_numpy()
            row = np.zeros(len(batch), "int64")
            for n in np.unique(length):
                at, own_ranks = bounds[int(n)]
                mine = length == n
                row[mine] = at + np.searchsorted(own_ranks, rank[mine], side="right") - 1
            step = rank - plan["rank"].to_numpy()[row] if len(batch) else rank
            batch["sequence_id"] = first[row] + step // each[row]
            batch["offset"] = offset[row] + step % each[row] * length
            yield batch

    kept = ranked.drop("_rank").schema
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    return ranked.mapInPandas(place, ", ".join([*fields, "sequence_id long", "offset long"]))


def pack_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document of ``documents`` lies in sequences of 1024 tokens."""
    return packed_layout(read_table(spark, folder, "documents"), tokenizer_dir)


def packed_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode, cut and pack ``docs``; the ids of a piece are reported by their CRC-32."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, path)
    packed = pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
