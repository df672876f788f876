"""Model application: loss arithmetic, the stand-in model, scoring and generation."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpusflow.operators import decoder
from corpusflow.plans import modeling
from corpusflow.workspace import read_table
from tests.conftest import rows


def test_corpus_perplexity_consistent(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for source, docs, n, mean, ppl in rows(modeling.corpus_perplexity(spark, root)):
        assert n > 0 and abs(np.exp(mean) - ppl) < 1e-9 * ppl


class PrefixSumLoader:
    """Loads a model without shortcuts whose logits depend on all real tokens so far, so wrong
    masks or lost context change its results. ``calls`` counts the batches it is given."""

    def __init__(self, calls=None, max_context=None):
        self.calls, self.max_context = calls, max_context

    def __call__(self):
        loader = self

        class Model:
            vocab_size = 11
            max_context = loader.max_context

            def logits(self, ids, pad_mask):
                if loader.calls is not None:
                    loader.calls.add(1)
                seen = np.cumsum(np.where(pad_mask, 1000, ids + 1), axis=-1)
                return np.sin(seen[..., None] * (1.0 + np.arange(self.vocab_size)))

        return Model()


def alone(ids):
    ids = np.asarray(ids)[None, :]
    return PrefixSumLoader()().logits(ids, np.zeros_like(ids, dtype=bool))[0]


def test_texts_without_tokens_have_no_vectors(spark, tables, data_dir):
    vectors = pd.read_parquet(f"{data_dir}/sf0.001/token_vectors.parquet")
    for texts in ([""], ["", "ab", ""]):
        crawl = pd.DataFrame({"doc_id": range(len(texts)), "source": "a", "text": texts})
        got = rows(modeling.encode_sequences(spark, tables(crawl_docs=crawl, token_vectors=vectors)), "doc_id", "token_pos")
        assert got == [(i, k) for i, t in enumerate(texts) for k in range(len(t))]


def test_perplexity_lists_sources_without_kept_texts(spark, tables, data_dir):
    crawl = pd.DataFrame({"doc_id": [1, 2], "source": ["good", "bad"], "text": ["plain words " * 40, "<div>"]})
    vectors = pd.read_parquet(f"{data_dir}/sf0.001/token_vectors.parquet")
    got = {r.source: r for r in modeling.corpus_perplexity(spark, tables(crawl_docs=crawl, token_vectors=vectors)).collect()}
    assert got["good"].docs == 1 and got["good"].perplexity > 0
    assert tuple(got["bad"]) == ("bad", 0, 0, None, None)


def test_held_out_windows_are_dealt_to_all_tasks(spark, tmp_path):
    texts = pd.DataFrame({"source": "a", "text": [f"made up text {i}" for i in range(400)]})
    texts.to_parquet(tmp_path / "t.parquet", index=False)  # one row group, so one task reads all
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        windows = modeling._windows(spark.read.parquet(str(tmp_path / "t.parquet")), 4)
        used = windows.select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert used >= spark.sparkContext.defaultParallelism


def test_attention_in_blocks_equals_whole_attention(monkeypatch):
    rng, d = np.random.default_rng(3), 8
    shapes = {"tok_emb.weight": (20, d), "pos_emb": (1, 30, d), "ln_f.weight": (d,), "ln_f.bias": (d,)}
    for name, shape in {
        "ln1.weight": (d,), "ln1.bias": (d,), "ln2.weight": (d,), "ln2.bias": (d,), "attn.in_proj_weight": (3 * d, d),
        "attn.in_proj_bias": (3 * d,), "attn.out_proj.weight": (d, d), "attn.out_proj.bias": (d,),
        "mlp.0.weight": (16, d), "mlp.0.bias": (16,), "mlp.2.weight": (d, 16), "mlp.2.bias": (d,),
    }.items():
        shapes[f"blocks.0.{name}"] = shape
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    ids = rng.integers(0, 20, (3, 29))
    whole = decoder.Decoder(weights).logits(ids)
    monkeypatch.setattr(decoder, "QUERY_BLOCK", 7)
    assert np.allclose(decoder.Decoder(weights).logits(ids), whole, rtol=1e-12, atol=1e-12)
    # What comes later changes nothing before it.
    assert np.allclose(decoder.Decoder(weights).logits(ids[:, :10]), whole[:, :10], rtol=1e-12, atol=1e-12)
