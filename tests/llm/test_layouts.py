"""Packing, shards, token files and vector search against plain versions or round trips."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusflow.llm import best_fit_packing, exact_search, stratified_shards, token_files
from corpusflow.llm.piece_encoder import load_tokenizer


def best_fit(lengths: list[int], capacity: int) -> Counter:
    """Contents of the sequences when each piece in turn takes the tightest open one."""
    bins: list[list[int]] = []
    for n in sorted(lengths, reverse=True):
        fitting = [b for b in bins if capacity - sum(b) >= n]
        if fitting:
            min(fitting, key=lambda b: capacity - sum(b)).append(n)
        else:
            bins.append([n])
    return Counter(tuple(b) for b in bins)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_plan_equals_piece_by_piece_best_fit(lengths):
    plan = best_fit_packing.plan_packing(Counter(lengths), 20)
    placed, left = [], Counter(lengths)
    for i, p in plan.iterrows():
        after = plan[(plan["length"] == p["length"]) & (plan["rank"] > p["rank"])]["rank"].min()
        n = int((after if after == after else left[p["length"]]) - p["rank"])
        for k in range(n):
            placed.append((p["sequence_id"] + k // p["per_sequence"], p["offset"] + k % p["per_sequence"] * p["length"], p["length"]))
    got: dict[int, list] = {}
    for sequence, offset, length in sorted(placed):
        assert offset == sum(got.setdefault(sequence, []))
        got[sequence].append(length)
    assert len(placed) == len(lengths)
    assert len(got) == sum(best_fit(lengths, 20).values())


def test_packed_documents_fill_sequences_without_gaps(tokenizer_dir, odd_docs, no_docs):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    tokenizer = load_tokenizer(path)
    pieces = best_fit_packing.token_pieces(odd_docs, path, capacity=64)
    rows = best_fit_packing.pack_pieces(pieces, 64).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    text = next(r["text"] for r in odd_docs.collect() if r["doc_id"] == 5)
    ids = b"".join(bytes(r["ids"]) for r in sorted(rows, key=lambda r: r["start"]) if r["doc_id"] == 5)
    assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
    assert sum(r["start"] == 0 for r in rows) == odd_docs.count()
    assert best_fit_packing.packed_layout(no_docs, tokenizer_dir).count() == 0


@pytest.mark.parametrize("shards", [1, 3, 24])
def test_shards_are_even_in_rows_and_sources(spark, shards):
    docs = spark.range(1000).selectExpr("id as doc_id", "if(id % 3 = 0, 'a', if(id % 3 = 1, null, string(id % 7))) as source", "1 as shard_size")
    rows = stratified_shards.stratified_shards(docs, shards).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == 1000 and set(sizes) == set(range(shards)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    parts = Counter((r["source"], r["shard"]) for r in rows)
    for source in {r["source"] for r in rows}:
        own = [parts[source, s] for s in range(shards)]
        assert max(own) - min(own) <= 2


def test_shards_keep_odd_rows(odd_docs, no_docs):
    rows = stratified_shards.stratified_shards(odd_docs, 4).collect()
    assert sorted(Counter(r["shard"] for r in rows).values()) == [3, 3, 4, 4]
    assert stratified_shards.stratified_shards(no_docs).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.just(0), st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**32 - 1)), max_size=400))
def test_packed_ids_come_back(ids):
    words = token_files.pack_ids(np.array(ids, "u4"))
    assert token_files.unpack_ids(words).tolist() == ids


def test_token_files_hold_documents_in_order(spark, tmp_path, tokenizer_dir, odd_docs, no_docs):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    token_files.write_token_files(odd_docs, str(tmp_path / "ids"), path)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    tokenizer, start = load_tokenizer(path), 0
    want = sorted(((r["doc_id"], r["text"]) for r in odd_docs.collect()), key=lambda r: tuple((x is not None, x or 0 if i == 0 else x or "") for i, x in enumerate(r)))
    for row, (doc_id, text) in zip(rows, want, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(bytes(row["ids"]), "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(no_docs, str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_search_equals_full_comparison(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-4, 5, (300, 10)).astype(float)  # small whole numbers tie often
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [float("nan")] * 10, "x"), (903, [None] * 10, "x"), (904, [1.0, 2.0], "x"), (None, [9.0] * 10, "x")]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>, score string").repartition(4)
    found = exact_search.top_k(table.where("id % 50 = 0 or id > 899"), table, k=5, block_rows=64).collect()
    got = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in found}
    want = {}
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        want |= {(q, rank): (i, scores[i]) for rank, i in enumerate(best, 1)}
    assert got == want
    assert exact_search.top_k(table.limit(0), table).count() == 0
