"""Numbering rows where they are read."""

from __future__ import annotations

import json
import re

import pandas as pd
from hypothesis import given
from hypothesis import strategies as st

from corpusflow.operators.in_place import count_along
from corpusflow.sources import paths as P
from tests.conftest import rows


@given(st.lists(st.lists(st.integers(0, 2), max_size=6), max_size=6))
def test_count_along_goes_on_across_batches(batches):
    values = [v for b in batches for v in b]
    want = [next((k for k in range(i + 1) if i - k == 0 or values[i - k - 1] != values[i]), i) for i in range(len(values))]
    assert [n for b in count_along(pd.Series(b, dtype="i8") for b in batches) for n in b] == want


def test_split_files_are_numbered_without_moving_texts(spark, tmp_path):
    # Made-up records, a third of them without usable text.
    files = {}
    for name in ("b", "a"):
        lines = ["{broken" if i % 3 == 0 else json.dumps({"text": f"{name} {i}  {'x' * (i % 90)}"}) for i in range(4000)]
        (tmp_path / f"{name}.jsonl").write_text("\n".join(lines), encoding="utf-8")
        files[name] = [(i, " ".join(json.loads(line)["text"].split())) for i, line in enumerate(lines) if i % 3]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        corpus = P.load_corpus(spark, [str(tmp_path / f"{name}.jsonl") for name in ("b", "a", "b")])
        assert corpus.rdd.getNumPartitions() > 10
        got = rows(corpus, "pos", "record_no", "text")
        plan = corpus._sc._jvm.PythonSQLUtils.explainString(corpus._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(pos, *row) for pos, row in enumerate(files["b"] + files["a"] + files["b"])]
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert moved and not any(re.search(r"\b(text|line|value)#", columns) for columns in moved)
    assert "SortMergeJoin" not in plan
