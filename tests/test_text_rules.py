"""Whitespace normalisation and the training gate on hand-made edge rows."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpusflow.functions import text as T
from corpusflow.plans import crawl_text
from tests.conftest import rows


def crawl_frame(texts):
    n = len(texts)
    return pd.DataFrame(
        {
            "doc_id": range(n),
            "source": ["s"] * n,
            "shard": ["s/0.jsonl"] * n,
            "line_no": range(n),
            "host": ["h"] * n,
            "lang": ["en"] * n,
            "text": texts,
        }
    )


def test_normalize_cases(spark, tables):
    texts = ["  a \t b\r\nc ", "a\xa0b\x1fc", "a​b", " \n ", None, "　x y\u0085"]
    root = tables(crawl_docs=crawl_frame(texts))
    got = dict(rows(crawl_text.normalize_whitespace(spark, root)))
    assert got == {0: "a b c", 1: "a b c", 2: "a​b", 3: "", 4: None, 5: "x y"}
    kept = dict(rows(crawl_text.drop_empty_text(spark, root)))
    assert set(kept) == {0, 1, 2, 5}


def test_gate_verdicts(spark, tables):
    a = "a" * 200
    cases = {
        a: "keep",
        "a" * 190 + "é" * 10: "keep",
        "": "too_short",
        "a" * 199: "too_short",
        "a" * 198 + "\U0001F600": "too_short",
        "https://x": "too_short",
        "a" * 189 + "é" * 11: "non_ascii",
        a + "<html>": "markup",
        a + "</html>": "markup",
        a + "https://x": "markup",
        a + "{a}": "markup",
        a + "{}}": "markup",
        a + "{a\rb}": "markup",
        a + "<HTML>": "keep",
        a + '<html lang="en">': "keep",
        a + "HTTP://x": "keep",
        a + "ftp://x": "keep",
        a + "{}": "keep",
        a + "{a\nb}": "keep",
    }
    texts = list(cases)
    root = tables(crawl_docs=crawl_frame(texts))
    got = {texts[d]: v for d, _, v in rows(crawl_text.corpus_quality_gate(spark, root))}
    assert got == cases
    ratio = dict((d, r) for d, _, r in rows(crawl_text.filter_ascii_ratio(spark, root)))
    assert texts.index("a" * 190 + "é" * 10) in ratio
    assert texts.index("a" * 189 + "é" * 11) not in ratio


WS = [chr(c) for c in (0x9, 0xA, 0xD, 0x1C, 0x1F, 0x20, 0x85, 0xA0, 0x2003, 0x2028, 0x3000, 0x200B)]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(WS + list("ab é")), max_size=12), min_size=1, max_size=20))
def test_normalize_idempotent_and_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    once = df.select(T.normalize_whitespace("text").alias("t"))
    twice = once.select(T.normalize_whitespace("t").alias("t"))
    a = [r.t for r in once.collect()]
    assert a == [r.t for r in twice.collect()]
    # str.split() splits on exactly the cleaner's whitespace set
    assert a == [" ".join(t.split()) for t in texts]


def test_gate_filters_push_into_scan(spark, data_dir):
    df = crawl_text.filter_min_length(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(text)]" in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    for job in (crawl_text.corpus_quality_gate, crawl_text.quality_report_by_lang, crawl_text.drop_empty_text):
        p = job(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in p


def test_normalising_regex_evaluated_once(spark, data_dir):
    df = crawl_text.quality_report_by_lang(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(regexp_replace(text") == 1


def test_sweep_at_the_default_setting_equals_the_language_report(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sweep = crawl_text.gate_threshold_sweep(spark, root).filter("min_length = 200 AND min_ascii_ratio = 0.95")
    report = crawl_text.quality_report_by_lang(spark, root)
    assert rows(sweep, "lang", "docs_in", "docs_kept", "chars_kept") == rows(report)
