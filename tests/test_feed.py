"""Positions, mixing, sharding and batching on small made-up corpora."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F

from corpusflow.operators import feed as FD
from corpusflow.operators import tokenize as TK
from corpusflow.operators.positions import dense_positions
from corpusflow.plans import feed
from corpusflow.workspace import read_table
from tests.conftest import rows


def test_small_mix(spark):
    df = spark.createDataFrame(
        [("a", 0, "a0"), ("a", 1, "a1"), ("b", 0, "b0"), ("b", 1, "b1")], "source string, k long, text string"
    )
    mixed = FD.interleave(spark, df, ["a", "b"], [0.5, 0.5], seed=42)
    got = [r.text for r in mixed.orderBy("pos").collect()]
    assert got == ["b0", "a0", "a1", "a0", "b1"]


def test_shards_and_batches(spark):
    texts = ["a", None, "", "d", "e", "f", "g"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "pos long, text string")
    sh = FD.assign_shards(df, 2)
    assert [r.text for r in sh.filter("rank = 0").orderBy("pos").collect()] == ["a", "", "e", "g"]
    assert [r.text for r in sh.filter("rank = 1").orderBy("pos").collect()] == ["d", "f"]
    b = FD.assign_batches(sh, 3).filter("rank = 0")
    assert rows(b, "batch_id", "slot", "text") == [(0, 0, "a"), (0, 1, ""), (0, 2, "e"), (1, 0, "g")]
    assert rows(FD.limit_epoch(b, 1), "text") == [("",), ("a",), ("e",)]


def test_collate_shift_flatten(spark):
    data = [(0, 0, [1, 2, 3, 4, 5]), (0, 1, [6, 7]), (1, 0, [1, 9, 2]), (1, 1, [8]), (2, 0, [5])]
    df = spark.createDataFrame([(0, b, s, ids) for b, s, ids in data], "rank int, batch_id long, slot int, ids array<int>")
    c = FD.collate(df, 9, 4)
    assert rows(c, "ids", "mask") == sorted(
        [([1, 2, 3, 4], [1, 1, 1, 1]), ([6, 7, 9, 9], [1, 1, 0, 0]), ([1, 9, 2], [1, 1, 1]), ([8, 9, 9], [1, 0, 0]), ([5], [1])],
        key=repr,
    )
    s = FD.shift_targets(c)
    got = {(r.batch_id, r.slot): (r.input, r.target, r.pad_mask) for r in s.collect()}
    assert got[(0, 1)] == ([6, 7, 9], [7, 9, 9], [False, False, True])
    assert got[(2, 0)] == ([], [], [])
    flat = FD.flatten_targets(s, 9)
    per = {k: v for k, v in flat.groupBy("batch_id", "slot").count().rdd.map(lambda r: ((r[0], r[1]), r[2])).collect()}
    assert per == {(0, 0): 3, (0, 1): 1, (1, 0): 1}


def test_positions_do_not_depend_on_partitioning(spark, data_dir):
    crawl = spark.read.parquet(f"{data_dir}/sf0.01/crawl_docs.parquet").select("doc_id", "shard", "line_no")
    a = rows(FD.number_corpus(crawl.repartition(1)), "pos", "shard", "line_no", "doc_id")
    b = rows(FD.number_corpus(crawl.repartition(13, "doc_id")), "pos", "shard", "line_no", "doc_id")
    assert a == b
    assert sorted(r[0] for r in a) == list(range(len(a)))


def test_hot_copy_group_is_split_and_numbered(spark):
    """A group of identical copies larger than everything else still gets dense positions."""
    hot = [("s", 5, 1)] * 3000
    other = [("s", i, 100 + i) for i in range(40)] + [("t", 0, 7)]
    df = spark.createDataFrame(hot + other, "shard string, line_no long, doc_id long")
    got = FD.number_corpus(df).select("pos", "shard", "line_no").collect()
    assert sorted(r.pos for r in got) == list(range(len(hot) + len(other)))
    ordered = [(r.shard, r.line_no) for r in sorted(got, key=lambda r: r.pos)]
    assert ordered == sorted(ordered)


def test_texts_are_shuffled_once_at_most(spark, data_dir, capsys):
    """Ordering, dealing and batching move keys; a text crosses the network in one exchange."""
    for job in (feed.assign_batches, feed.mix_and_shard_feed, feed.collate_batches):
        job(spark, f"{data_dir}/sf0.001").explain("formatted")
        exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
        assert exchanges
        assert sum("text#" in columns for columns in exchanges) <= 1


def test_equal_rows_keep_their_own_texts(spark, tables):
    """Copies that agree in every ordering column get different positions, each with one text."""
    n = 500
    crawl = pd.DataFrame({"doc_id": [7] * n, "source": "s", "shard": "f", "line_no": [3] * n, "text": [f"t{i}" for i in range(n)]})
    got = rows(feed.assign_batches(spark, tables(crawl_docs=crawl), 4, 16), "pos", "text")
    assert [p for p, _ in got] == list(range(n))
    assert sorted(t for _, t in got) == sorted(crawl.text)


def test_shard_laws(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sh = feed.assign_shards(spark, root)
    crawl = spark.read.parquet(f"{root}/crawl_docs.parquet")
    assert sh.count() == crawl.filter(F.col("text").isNotNull()).count()
    assert sh.select("pos").distinct().count() == sh.count()
    sizes = [r["count"] for r in feed.number_rows(spark, root).withColumn("r", F.pmod("pos", F.lit(4))).groupBy("r").count().collect()]
    assert max(sizes) - min(sizes) <= 1


def test_written_shards_are_folders_sorted_by_pos(spark, data_dir, tmp_path):
    out = feed.write_training_shards(spark, f"{data_dir}/sf0.001")
    path = out.inputFiles()[0].rsplit("/rank=", 1)[0]
    n = out.count()
    again = feed.write_training_shards(spark, f"{data_dir}/sf0.001")
    assert again.count() == n
    part = spark.read.parquet(path + "/rank=1")
    pos = [r.pos for r in part.collect()]
    assert pos == sorted(pos)


def test_dense_positions_within_groups(spark):
    df = spark.createDataFrame([(g, i) for g in "xyz" for i in range(0, 50, 3)], "g string, v long")
    got = dense_positions(df, ["v"], within=["g"], blocks=[F.floor(F.col("v") / 8)]).collect()
    for g in "xyz":
        vs = sorted((r.pos, r.v) for r in got if r.g == g)
        assert [p for p, _ in vs] == list(range(len(vs))) and [v for _, v in vs] == list(range(0, 50, 3))


def test_training_feed_export_rebuilds_row_by_row(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    max_len = 64  # short, so that long texts are cut
    got = feed.training_feed_export(spark, root, max_len=max_len).toPandas()
    slots = feed.mix_and_shard_feed(spark, root).toPandas()
    key = ["rank", "batch_id", "slot", "pos", "doc_id"]
    assert sorted(map(tuple, got[key].values.tolist())) == sorted(map(tuple, slots[key].values.tolist()))

    voc = TK.load_vocabulary(read_table(spark, root, "vocab"), read_table(spark, root, "merges"))
    enc, pad = TK.BpeEncoder(voc), voc.ids["[PAD]"]
    texts = dict(zip(slots.pos, slots.text))
    for _, batch in got.groupby(["rank", "batch_id"]):
        cut = {p: enc.encode(texts[p])[:max_len] for p in batch.pos}
        longest = max(len(c) for c in cut.values())
        for row in batch.itertuples():
            n = len(cut[row.pos])
            ids = cut[row.pos] + [pad] * (longest - n)
            assert list(row.input) == ids[:-1]
            assert list(row.target) == ids[1:]
            assert list(row.pad_mask) == [i >= n for i in range(longest - 1)]
