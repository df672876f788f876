"""Feeds that are entered at any step or grouped by length, against plain Python."""

from __future__ import annotations

import hashlib

import pytest

from corpusflow.operators import tokenize as TK
from corpusflow.operators.endless_mix import EndlessMix
from corpusflow.plans import feed
from corpusflow.workspace import read_table
from tests.conftest import rows


def plain_mix(sources, probabilities, world_size, batch_size, steps):
    """(rank, batch_id, slot, pos, source, k) of the first steps; a None row leaves its slot empty."""
    turns, given, pos = dict.fromkeys(sources, 0), [0] * world_size, 0
    while min(given) < steps * batch_size:
        u, bound = int(hashlib.md5(f"42:{pos}".encode()).hexdigest()[:8], 16) / 2**32, 0
        for name, p in zip(sources, probabilities):
            bound += p
            if u < bound:
                break
        k, rank = turns[name] % len(sources[name]), pos % world_size
        turns[name] += 1
        if sources[name][k] is not None:
            if given[rank] < steps * batch_size:
                yield rank, given[rank] // batch_size, given[rank] % batch_size, pos, name, sources[name][k]
            given[rank] += 1
        pos += 1


def test_mix_entered_at_any_step(spark, monkeypatch):
    monkeypatch.setattr("corpusflow.operators.endless_mix.BLOCK_SLOTS", 50)
    sources = {"a": [0, None, 2], "b": [0, 1, 2, 3, None, None, 6], "c": [0]}
    table = [(name, k, row) for name, held in sources.items() for k, row in enumerate(held)]
    numbered = spark.createDataFrame(table, "source string, k long, n_bytes int")
    mix = EndlessMix(spark, numbered, list(sources), [0.2, 0.5, 0.3], 3, 42)
    want = sorted(plain_mix(sources, [0.2, 0.5, 0.3], 3, 4, 60))
    for start, end in [(0, 3), (17, 31), (59, 60), (5, 5)]:
        got = rows(mix.steps(start, end, 4), "rank", "batch_id", "slot", "pos", "source", "n_bytes")
        assert got == [r for r in want if start <= r[1] < end]
    with pytest.raises(ValueError):
        EndlessMix(spark, numbered.where("n_bytes is null"), ["a", "b"], [0.5, 0.5], 3, 42)
    with pytest.raises(ValueError):
        EndlessMix(spark, numbered, ["a", "missing"], [0.5, 0.5], 3, 42)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_length_grouped_feed(spark, data_dir, folder):
    root, stretch = f"{data_dir}/{folder}", 128
    encoder = TK.BpeEncoder(TK.load_vocabulary(read_table(spark, root, "vocab"), read_table(spark, root, "merges")))
    pad = feed._pad_id(spark, root)
    texts = [(r.pos, r.doc_id, r.text) for r in feed.shuffle_corpus(spark, root).orderBy("pos").collect() if r.text is not None]
    ids = [(d, encoder.encode(t, 512)) for _, d, t in texts]
    want = {}
    for s in range(0, len(ids), stretch):
        part = sorted(ids[s : s + stretch], key=lambda r: len(r[1]))
        groups = [part[i : i + 64] for i in range(0, len(part), 64)]
        draw = lambda g: hashlib.md5(f"42:{s // stretch}:{g}".encode()).hexdigest()
        for at, g in enumerate(sorted(range(len(groups)), key=lambda g: (len(groups[g]) < 64, draw(g)))):
            for i in range(0, len(groups[g]), 16):
                batch = groups[g][i : i + 16]
                width = max(len(x) for _, x in batch)
                for slot, (doc_id, x) in enumerate(batch):
                    want[s // 64 + at, i // 16, slot] = (len(x), x + [pad] * (width - len(x)))
    got = {(r.step, r.rank, r.slot): (r.n_real, r.ids) for r in feed.length_grouped_feed(spark, root, stretch=stretch).collect()}
    assert got.keys() == want.keys()
    assert [len(x) for _, x in got.values()] == [len(want[key][1]) for key in got]
    assert sorted(x for _, x in got.values()) == sorted(x for _, x in want.values())


def test_length_groups_waste_less_padding(spark, data_dir):
    fed = feed.length_grouped_feed(spark, f"{data_dir}/sf0.01").selectExpr("sum(n_real)", "sum(size(ids))").first()
    plain = feed.padding_waste_report(spark, f"{data_dir}/sf0.01").selectExpr("sum(real_tokens)", "sum(batch_padded)").first()
    assert 1 - fed[0] / fed[1] < 0.5 * (1 - plain[0] / plain[1])


def test_export_encodes_only_what_the_epoch_uses(spark, data_dir, monkeypatch):
    monkeypatch.setattr(feed, "write_table", lambda df, *args: df)
    examples = feed.training_feed_export(spark, f"{data_dir}/sf0.001", steps=1)
    plan = examples._jdf.queryExecution().optimizedPlan().toString().splitlines()
    encoder = next(i for i, line in enumerate(plan) if "ArrowEvalPython" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    below = []
    for line in plan[encoder + 1 :]:
        if depth(line) <= depth(plan[encoder]):
            break
        below.append(line)
    assert any("Join" in line and "row_no" in line for line in below)
