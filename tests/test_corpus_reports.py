"""Reports on what a model gets to see, and on saved checkpoints, against plain Python."""

from __future__ import annotations

import math
import pickle
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpusflow.operators.decoder import Decoder, erf, save_weights
from corpusflow.plans import feed, modeling, tokens
from corpusflow.workspace import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vocab_usage(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    used, docs = Counter(), defaultdict(set)
    for r in tokens.tokenize_bpe(spark, root).collect():
        used.update(r.ids)
        for i in set(r.ids):
            docs[i].add(r.doc_id)
    got = tokens.vocab_usage_report(spark, root).collect()
    assert len(got) == read_table(spark, root, "vocab").count()
    for r in got:
        assert (r.occurrences, r.docs) == (used[r.token_id], len(docs[r.token_id]))
        assert math.isclose(r.share, used[r.token_id] / used.total())


@pytest.mark.parametrize("steps", [1, 10000])
def test_epoch_coverage(spark, data_dir, steps):
    root = f"{data_dir}/sf0.001"
    sizes = {r.doc_id: r.n_tokens for r in tokens.tokenize_bpe(spark, root).collect()}
    crawl = read_table(spark, root, "crawl_docs").where("text is not null").select("source", "doc_id").distinct().collect()
    slots = feed.mix_and_shard_feed(spark, root, steps=steps).collect()
    for r in feed.epoch_coverage_report(spark, root, steps=steps).collect():
        docs = {c.doc_id for c in crawl if c.source == r.source}
        drawn = [s.doc_id for s in slots if s.source == r.source]
        seen = sum(min(sizes[d], 512) for d in set(drawn))
        assert (r.docs, r.docs_seen, r.tokens) == (len(docs), len(set(drawn)), sum(sizes[d] for d in docs))
        assert (r.tokens_seen, r.tokens_trained) == (seen, sum(min(sizes[d], 512) for d in drawn))
        assert math.isclose(r.coverage, seen / r.tokens)


def test_erf():
    x = np.linspace(-8, 8, 4001)
    assert np.allclose(erf(x), [math.erf(v) for v in x], atol=1e-12, rtol=0)


def decode_by_hand(w, ids):
    """Log-probabilities of the decoder's next tokens, position by position and head by head."""

    def norm(v, name):
        return (v - v.mean()) / math.sqrt(v.var() + 1e-5) * w[name + ".weight"] + w[name + ".bias"]

    xs = [w["tok_emb.weight"][i] + w["pos_emb"].reshape(-1, 32)[t] for t, i in enumerate(ids)]
    for b in ("blocks.0.", "blocks.1."):
        qkv = [w[b + "attn.in_proj_weight"] @ norm(x, b + "ln1") + w[b + "attn.in_proj_bias"] for x in xs]
        for t in range(len(xs)):
            heads = []
            for h in range(0, 32, 8):
                s = np.array([qkv[t][h : h + 8] @ qkv[u][32 + h : 40 + h] / math.sqrt(8) for u in range(t + 1)])
                p = np.exp(s) / np.exp(s).sum()
                heads.append(sum(p[u] * qkv[u][64 + h : 72 + h] for u in range(t + 1)))
            x = xs[t] + w[b + "attn.out_proj.weight"] @ np.concatenate(heads) + w[b + "attn.out_proj.bias"]
            a = w[b + "mlp.0.weight"] @ norm(x, b + "ln2") + w[b + "mlp.0.bias"]
            a = np.array([v * 0.5 * (1 + math.erf(v / math.sqrt(2))) for v in a])
            xs[t] = x + w[b + "mlp.2.weight"] @ a + w[b + "mlp.2.bias"]
    z = np.array([w["tok_emb.weight"] @ norm(x, "ln_f") for x in xs])
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def test_checkpoints_on_held_out_texts(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    table = read_table(spark, root, "model_weights")
    texts = [r for r in read_table(spark, root, "heldout_docs").collect() if r.text is not None]
    got = {(r.checkpoint, r.source): r for r in modeling.compare_checkpoints(spark, root).collect()}
    names = sorted({c for c, _ in got})
    assert len(names) == table.select("checkpoint").distinct().count()
    assert len(got) == len(names) * len({t.source for t in texts})

    w = {r["name"]: np.array(r["weights"]).reshape(r["shape"]) for r in table.where(table["checkpoint"] == names[0]).collect()}
    short = list(b"some words")
    by_hand = decode_by_hand(w, short)
    z = Decoder(w).logits(np.array([short + [0, 0]]))[0, : len(short)]
    assert np.allclose(z - np.log(np.exp(z).sum(axis=1, keepdims=True)), by_hand)

    source = min({t.source for t in texts}, key=lambda s: sum(len(t.text) for t in texts if t.source == s))
    losses = []
    for text in (t.text for t in texts if t.source == source):
        ids = list(text.encode())
        for start in range(0, len(ids) - 1, 256):
            part, after = ids[start : min(start + 256, len(ids) - 1)], ids[start + 1 : start + 257]
            losses += [-p[i] for p, i in zip(decode_by_hand(w, part), after)]
    row = got[names[0], source]
    assert row.docs == sum(t.source == source for t in texts) and row.n_targets == len(losses)
    assert math.isclose(row.loss, np.mean(losses), rel_tol=1e-9) and math.isclose(row.perplexity, math.exp(row.loss))


def test_saved_weights_travel_as_names_only(spark):
    sizes = [(3, 400_000), (7,), (0, 4)]
    rows = [("step 1", f"part.{i}", list(shape), np.arange(np.prod(shape), dtype="f8").tolist()) for i, shape in enumerate(sizes)]
    table = spark.createDataFrame(rows, "checkpoint string, name string, shape array<int>, weights array<float>")
    (saved,) = save_weights(table).values()
    carried = pickle.dumps(saved)
    assert len(carried) < 2000
    for i, shape in enumerate(sizes):
        assert saved.outline()[f"part.{i}"].shape == shape
        assert np.array_equal(pickle.loads(carried)[f"part.{i}"], np.arange(np.prod(shape)).reshape(shape))
