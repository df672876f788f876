"""Readers of files on storage paths, checked against a line-by-line Python reading."""

from __future__ import annotations

import json
import re

import pytest

from corpusflow.sources import paths as P
from tests.conftest import rows

WS = re.compile(r"\s+")

# Files made up for the test: well-formed, odd and malformed records.
JSONL = [
    '{"text":"first   line"}',
    "",
    '{"text":"a","text":"b"}',
    "{'text':'single quotes'}",
    '{"text":"cut',
    '{"text":"  spaced\\t out  "}',
    '{"text":0}',
    '{"text":"   "}',
    '"bare string"',
    '{"id":1}',
]
CSV = 'id,text,label\n1,"quoted, with comma",x\n2,"two\nlines",y\n3,NA,z\n4,"say ""hi""",w\n'
JSON_COLUMNS = {"text": {"0": "col zero", "1": None, "2": "col two"}}


def expected_jsonl(lines):
    out = []
    for n, line in enumerate(lines):
        try:
            v = json.loads(line)
        except ValueError:
            continue
        if isinstance(v, dict) and isinstance(v.get("text"), str) and v["text"]:
            out.append((n, v["text"]))
    return out


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "a.jsonl").write_text("\n".join(JSONL) + "\n", encoding="utf-8")
    big = [json.dumps({"text": f"row {i}"}) for i in range(3000)]
    (tmp_path / "b.jsonl").write_text("\n".join(big) + "\n", encoding="utf-8")
    (tmp_path / "c.csv").write_text(CSV, encoding="utf-8")
    (tmp_path / "d.json").write_text(json.dumps(JSON_COLUMNS), encoding="utf-8")
    (tmp_path / "e.csv").write_text("id,body\n1,no text column\n", encoding="utf-8")
    (tmp_path / "f.txt").write_text("  one  \n\n two\tthree \n", encoding="utf-8")
    (tmp_path / "g.md").write_text("ignored", encoding="utf-8")
    return tmp_path


def test_jsonl_line_numbers_follow_the_file(spark, folder):
    got = rows(P.read_jsonl(spark, str(folder / "a.jsonl")), "line_no", "text")
    assert got == expected_jsonl(JSONL)
    many = rows(P.jsonl_lines(spark, str(folder / "b.jsonl")), "line_no", "line")
    assert many == [(i, json.dumps({"text": f"row {i}"})) for i in range(3000)]


def test_csv_and_json_files(spark, folder):
    got = rows(P.read_table_files(spark, [str(folder / "c.csv"), str(folder / "d.json")]), "record_no", "text")
    assert got == [(0, "col zero"), (0, "quoted, with comma"), (1, "two\nlines"), (2, "col two"), (3, 'say "hi"')]


def test_text_lines(spark, folder):
    assert rows(P.read_lines(spark, str(folder / "f.txt")), "line_no", "text") == [(0, "one"), (2, "two\tthree")]


def test_load_corpus_in_argument_order(spark, folder):
    args = [str(folder / "c.csv"), str(folder / "a.jsonl"), str(folder / "g.md"), str(folder / "d.json")]
    got = [r[1] for r in rows(P.load_corpus(spark, args), "pos", "text")]
    csv_texts = ["quoted, with comma", "two lines", 'say "hi"']
    jsonl_texts = [WS.sub(" ", t).strip() for _, t in expected_jsonl(JSONL) if t.strip()]
    assert got == csv_texts + jsonl_texts + ["col zero", "col two"]


def test_load_corpus_errors(spark, folder):
    with pytest.raises(FileNotFoundError):
        P.load_corpus(spark, str(folder / "missing.jsonl"))
    with pytest.raises(ValueError):
        P.load_corpus(spark, str(folder / "e.csv"))
    assert P.load_corpus(spark, str(folder / "e.csv"), on_missing_text="skip").count() == 0


def test_paths_are_literal_and_may_repeat(spark, folder):
    odd = folder / "set [1] *{a}% é.jsonl"
    odd.write_text('{"text":"odd name"}\n', encoding="utf-8")
    (folder / "set 1 x.jsonl").write_text('{"text":"not asked for"}\n', encoding="utf-8")
    args = [str(odd), str(folder / "d.json"), str(odd)]
    got = [tuple(r) for r in P.load_corpus(spark, args).orderBy("pos").collect()]
    assert got == [(0, args[0], 0, "odd name"), (1, args[1], 0, "col zero"), (2, args[1], 2, "col two"), (3, args[0], 0, "odd name")]


def test_set_aside_files_are_listed(spark, folder, tmp_path):
    listing = str(tmp_path / "listing")
    P.load_corpus(spark, [str(folder / "e.csv"), str(folder / "c.csv")], "skip", listing)
    aside = spark.read.option("recursiveFileLookup", "true").parquet(listing).collect()
    assert [r.path for r in aside] == [str(folder / "e.csv")] and aside[0].reason
