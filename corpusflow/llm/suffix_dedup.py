"""Removal of long passages that occur more than once in a corpus.

Every byte covered by a 200-byte string that also starts elsewhere goes, however often it occurs
and wherever it stands. Repeats are found by sorting suffixes, each read for 200 bytes.

Sorting all suffixes of a corpus at once would move two hundred times its size, so only suffixes
that can match are brought together. In every 200-byte string the 32-byte stretch of smallest hash
is its anchor. Equal strings have equal anchors at equal places, and consecutive strings mostly
share theirs, so a text falls into short runs of strings with one anchor:

1. Runs are counted by anchor and by content. A run whose anchor occurs once has no repeat. Equal
   runs repeat as a whole, and one stands for all of them from here on.
2. The text of the remaining runs, mostly those at the edge of a repeated passage, is grouped by
   anchor and its suffixes are sorted: multikey quicksort, eight bytes at a time, to a shallow
   depth, then blind tries for the groups that still agree. Strings that agree for all 200 bytes
   are repeats.
3. A passage that stands in very many different texts has more runs than one task can sort. The
   strings of such anchors are counted by their hashes instead, which spreads them over all tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.batches import few_rows
from corpusflow.llm.byte_hash import ByteHasher
from corpusflow.workspace import checkpoint_root, ensure_importable, read_table

LENGTH = 200
ANCHOR = 32
SHALLOW = 32
SORTED_BYTES = 1 << 22
#: Different runs of one anchor that are sorted together, at about 6 KB each.
SORTED_RUNS = 20_000


def anchor_runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of ``LENGTH``-byte strings with one anchor: first and last start, place of the anchor,
    hash of the anchor, hash of all bytes of the run."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in ("i8", "i8", "i8", "u8", "u8"))
    hasher = ByteHasher(data)
    hashes = hasher.every(ANCHOR)
    place = np.uint64((1 << 31) - 1)
    least, reach = hashes & ~place | np.arange(len(hashes), dtype="u8"), 1
    while reach < LENGTH - ANCHOR + 1:  # running minimum; of equal hashes the leftmost counts
        step = min(reach, LENGTH - ANCHOR + 1 - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchors = (least & place).astype("i8")
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(first[1:], len(anchors)) - 1
    return first, last, anchors[first], hashes[anchors[first]], hasher(first, last + LENGTH)


def strings_at(data: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, anchor hash and own hash of every ``LENGTH``-byte string whose anchor is one of ``anchors``."""
    first, last, _, anchor, _ = anchor_runs(data)
    mine = np.isin(anchor, anchors)
    sizes = (last - first + 1)[mine]
    if not len(sizes):
        return tuple(np.zeros(0, t) for t in ("i8", "u8", "u8"))
    starts = np.arange(sizes.sum()) + np.repeat(first[mine] - np.cumsum(sizes) + sizes, sizes)
    return starts, np.repeat(anchor[mine], sizes), ByteHasher(data)(starts, starts + LENGTH)


def _split(order: np.ndarray, group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort suffixes by ``key`` within their group, divide groups by it, and drop groups of one.

    Also returns which of the given suffixes, in their new order, are left."""
    by = np.lexsort((key, group))
    group, key = group[by], key[by]
    new = np.concatenate([[True], (group[1:] != group[:-1]) | (key[1:] != key[:-1])]) if len(by) else np.zeros(0, bool)
    group = np.cumsum(new)
    left = np.bincount(group, minlength=1)[group] > 1
    return order[by][left], group[left], by[left]


def repeated_suffixes(text: np.ndarray, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which suffixes of ``text`` share their first ``LENGTH`` bytes with another of their group."""
    words = np.ndarray((len(text),), ">u8", np.append(text, np.zeros(8, "u1")), strides=(1,))
    open_, found = np.arange(len(suffixes)), np.zeros(len(suffixes), bool)
    open_, group, _ = _split(open_, group, np.zeros(len(suffixes), "u1"))
    for depth in range(0, SHALLOW, 8):
        open_, group, _ = _split(open_, group, words[suffixes[open_] + depth].astype("u8"))

    # All blind tries grow by one branching a round: the bytes before it are skipped, not sorted.
    depth = np.full(len(open_), SHALLOW)
    while len(open_):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        head = np.repeat(open_[first], np.diff(first, append=len(open_)))
        agreed, active = depth.copy(), np.flatnonzero(open_ != head)
        while len(active):
            at = agreed[active]
            differ = words[suffixes[open_[active]] + at].astype("u8") ^ words[suffixes[head[active]] + at].astype("u8")
            same = differ == 0
            # The first differing byte lies behind the leading zero bytes.
            zeros = 7 - (np.frexp(np.maximum(differ >> np.uint64(1), 1).astype("f8"))[1] // 8)
            agreed[active] = np.where(same, at + 8, at + np.clip(zeros, 0, 7))
            active = active[same & (at + 8 < LENGTH)]
        agreed[open_ == head] = LENGTH
        sizes = np.diff(first, append=len(open_))
        branch = np.repeat(np.minimum.reduceat(agreed, first), sizes)
        equal = branch >= LENGTH
        found[open_[equal]] = True
        open_, group, branch = open_[~equal], group[~equal], branch[~equal]
        open_, group, kept = _split(open_, group, text[suffixes[open_] + branch])
        depth = branch[kept]
    return found


def _sort_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Stretches of the runs' texts that repeated strings cover."""
    parts = rows["bytes"].to_numpy()
    text = np.frombuffer(b"".join(parts), "u1")
    sizes = np.array([len(p) for p in parts])
    strings = sizes - LENGTH + 1
    run = np.repeat(np.arange(len(rows)), strings)
    within = np.arange(len(run)) - np.repeat(np.cumsum(strings) - strings, strings)
    suffixes = (np.cumsum(sizes) - sizes)[run] + within
    # Equal strings have their anchor, and it at the same place.
    anchors = np.unique(rows["anchor"].to_numpy(), return_inverse=True)[1]
    found = repeated_suffixes(text, suffixes, anchors[run] * LENGTH + rows["place"].to_numpy()[run] - within)
    found &= ~rows["stands_for_more"].to_numpy()[run]
    edge = np.diff(np.concatenate([[0], np.where(found, run + 1, 0), [0]]))
    starts = np.flatnonzero((edge != 0)[:-1] & found)
    ends = np.flatnonzero((edge != 0)[1:] & found)
    own = rows.iloc[run[starts]]
    base = own["first"].to_numpy()
    return pd.DataFrame({
        "row_a": own["row_a"].to_numpy(), "row_b": own["row_b"].to_numpy(),
        "start": base + within[starts], "end": base + within[ends] + LENGTH,
    })


def remove_repeats(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = (), as_text: bool = False,
    sorted_runs: int = SORTED_RUNS,
) -> DataFrame:
    """Every row's text without its repeated passages.

    Returns ``doc_id``, the columns named in ``keep``, ``n_bytes, n_removed, n_spans`` (maximal
    removed stretches) and ``kept``, the remaining bytes put together; with ``as_text`` as a string,
    without characters of which a part was removed. A null text counts as empty. Texts under 200
    bytes are kept whole. Repeated rows are copies of each other, so both lose what they share.
    ``sorted_runs`` bounds the memory of a sort and does not change the result.
    """
    ensure_importable(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.encode(F.coalesce(text_col, F.lit("")), "UTF-8")
    # Two hashes name a row, as ids may be null or repeated. Equal rows have equal spans.
    rows = docs.select(
        F.xxhash64(F.lit(1), id_col, text_col).alias("row_a"), F.xxhash64(text_col, id_col).alias("row_b"),
        F.col(id_col).alias("doc_id"), text.alias("bytes"), *[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)],
    )

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in few_rows(batches):
            found = [anchor_runs(np.frombuffer(data, "u1")) for data in batch["bytes"]]
            n = [len(f[0]) for f in found]
            first, last, place, anchor, content = (np.concatenate(x) for x in zip(*found))
            yield pd.DataFrame({
                "row_a": np.repeat(batch["row_a"].to_numpy(), n), "row_b": np.repeat(batch["row_b"].to_numpy(), n),
                "first": first, "last": last, "place": place - first,
                "anchor": anchor.view("i8"), "content": content.view("i8"),
            })

    run_fields = "row_a long, row_b long, first int, last int, place int, anchor long, content long"
    hashed = rows.select("row_a", "row_b", "bytes")
    runs = hashed.mapInPandas(find, run_fields)
    contents = runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"))
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("n")).where("n > 1")
    # Written first: a join can split a hot anchor or run only if it does not share a stage with a sum.
    spark, path = docs.sparkSession, f"{checkpoint_root(docs.sparkSession)}/corpusflow/repeats/{uuid.uuid4().hex}"
    contents.join(anchors.select("anchor", "kinds"), "anchor").write.parquet(f"{path}/contents")
    candidates = runs.join(spark.read.parquet(f"{path}/contents"), ["anchor", "content"])
    candidates.write.parquet(f"{path}/runs")
    candidates = spark.read.parquet(f"{path}/runs")

    whole = candidates.where("copies > 1")
    few = candidates.where(F.col("kinds") <= sorted_runs)
    alone = few.where("copies = 1").withColumn("stands_for_more", F.lit(False))
    models = few.where("copies > 1 and kinds > 1").dropDuplicates(["anchor", "content"]).withColumn("stands_for_more", F.lit(True))
    fields = ["first", "last", "place", "anchor", "stands_for_more"]
    wanted = alone.union(models).groupBy("row_a", "row_b").agg(F.collect_set(F.struct(*fields)).alias("runs"))
    cut = F.transform("runs", lambda r: F.struct(
        *[r[f].alias(f) for f in fields], F.substring("bytes", r["first"] + 1, r["last"] - r["first"] + LENGTH).alias("bytes")
    ))
    rows = rows.repartition("row_a", "row_b")  # both joins below read this one exchange of the texts
    texts = rows.join(wanted, ["row_a", "row_b"]).select("row_a", "row_b", F.explode(cut).alias("run"))
    texts = texts.select("row_a", "row_b", "run.*").repartition("anchor").sortWithinPartitions("anchor")

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in few_rows(batches):
            if held and size >= SORTED_BYTES and batch["anchor"].iloc[0] != held[-1]["anchor"].iloc[-1]:
                yield _sort_runs(pd.concat(held))
                held, size = [], 0
            held.append(batch)
            size += batch["bytes"].str.len().sum()
            if size >= SORTED_BYTES:  # all but the last anchor, which may go on
                ready = pd.concat(held)
                ends = ready["anchor"].to_numpy() != ready["anchor"].iloc[-1]
                if ends.any():
                    yield _sort_runs(ready[ends])
                held = [ready[~ends]]
                size = held[0]["bytes"].str.len().sum()
        if held:
            yield _sort_runs(pd.concat(held))

    span = "row_a long, row_b long, start int, end int"
    spans = whole.select("row_a", "row_b", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))
    spans = spans.union(texts.mapInPandas(sort, span))

    # At most one anchor for every ``sorted_runs`` runs of the corpus.
    many = spark.read.parquet(f"{path}/contents").where(F.col("kinds") > sorted_runs).select("anchor").distinct()
    crowded = many.toPandas()["anchor"].to_numpy("i8").view("u8")

    def hash_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in few_rows(batches):
            found = [strings_at(np.frombuffer(data, "u1"), crowded) for data in batch["bytes"]]
            n = [len(f[0]) for f in found]
            start, anchor, string = (np.concatenate(x) for x in zip(*found))
            yield pd.DataFrame({
                "row_a": np.repeat(batch["row_a"].to_numpy(), n), "row_b": np.repeat(batch["row_b"].to_numpy(), n),
                "start": start, "anchor": anchor.view("i8"), "string": string.view("i8"),
            })

    if len(crowded):
        fields = "row_a long, row_b long, start int, anchor long, string long"
        hashed.mapInPandas(hash_strings, fields).write.parquet(f"{path}/strings")
        strings = spark.read.parquet(f"{path}/strings")
        # Written first, for the same reason as the counts of runs.
        strings.groupBy("anchor", "string").count().where("count > 1").write.parquet(f"{path}/repeated")
        repeated = strings.join(spark.read.parquet(f"{path}/repeated"), ["anchor", "string"], "left_semi")
        spans = spans.union(repeated.select("row_a", "row_b", "start", (F.col("start") + LENGTH).alias("end")))

    spans = spans.groupBy("row_a", "row_b").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in few_rows(batches):
            out = []
            for data, starts, ends in zip(batch["bytes"], batch["starts"], batch["ends"]):
                covered = np.zeros(len(data) + 1, "i4")
                if starts is not None:
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, ends, -1)
                covered = np.cumsum(covered)[:-1] > 0
                n_spans = np.count_nonzero(covered[1:] & ~covered[:-1]) + int(covered[:1].sum())
                rest = np.frombuffer(data, "u1")[~covered].tobytes()
                out.append((len(data), int(covered.sum()), n_spans, rest.decode(errors="ignore") if as_text else rest))
            result = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"], index=batch.index)
            yield pd.concat([batch.drop(columns=["bytes", "starts", "ends"]), result], axis=1)

    others = [f"keep_{i}" for i in range(len(keep))]
    kinds = "".join(f"{k} {rows.schema[k].dataType.simpleString()}, " for k in others)
    cleaned = rows.join(spans, ["row_a", "row_b"], "left").select("doc_id", *others, "bytes", "starts", "ends").mapInPandas(
        remove, f"doc_id {kind}, {kinds}n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}"
    )
    return cleaned.withColumnsRenamed(dict(zip(others, keep)))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of ``documents`` repeats elsewhere, and the digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
