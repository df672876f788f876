"""Runs of repeating words against a check of every start and period."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusflow.llm.periodic_runs import all_runs, collapse, find_runs, periodic_runs


def plain_runs(words, min_length, min_repeats):
    found, n = {}, len(words)
    for period in range(1, n // min_repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_length, min_repeats * period):
                found.setdefault((start, length), period)  # the smallest period of a stretch comes first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.sampled_from([(2, 2), (5, 2), (6, 3), (9, 4)]))
def test_runs_of_short_sequences(codes, limits):
    assert [tuple(r) for r in find_runs(codes, *limits).tolist()] == plain_runs(codes, *limits)
    if codes:
        assert [tuple(r) for r in all_runs(codes, *limits).tolist()] == plain_runs(codes, *limits)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(1, 4), min_size=1, max_size=9), st.integers(1, 12)), max_size=8))
def test_runs_among_repeated_blocks(blocks):
    words = [w for block, times in blocks for w in block * times]
    assert [tuple(r) for r in find_runs(words).tolist()] == plain_runs(words, 24, 3)


def test_collapse_keeps_the_first_period():
    words = list("xabcabcabcaby")
    assert "".join(collapse(words, np.array([[1, 11, 3]]))) == "xabcy"


def test_odd_rows_keep_their_columns(spark, odd_docs, no_docs):
    loop = spark.createDataFrame([(20, "start " + "one two three\tfour\n" * 30 + "end")], "doc_id long, text string")
    rows = periodic_runs(odd_docs.unionByName(loop, allowMissingColumns=True), into="row").collect()
    assert len(rows) == 15 and {"length", "ids", "lang"} <= set(rows[0].asDict())
    for r in rows:
        words = (r["text"] or "").encode().split()
        runs = list(zip(r["row"]["starts"], r["row"]["lengths"], r["row"]["periods"]))
        if len(words) < 1000:
            assert runs == plain_runs(words, 24, 3)
        if r["doc_id"] == 20:
            assert runs == [(1, 90, 3)] and r["row"]["collapsed"] == "start one two three four end"
        elif not runs:
            assert r["row"]["collapsed"].encode() == b" ".join(words)
    assert periodic_runs(no_docs).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(no_docs, min_repeats=1)


def test_very_long_loop():
    words = [b"a", b"b", b"a", b"c"] * 50_000
    assert find_runs(words).tolist() == [[0, 200_000, 4]]
