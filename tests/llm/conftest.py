"""Small made-up documents with every kind of odd row."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, length long, ids string"
PASSAGE = " ".join(f"shared{i} passage" for i in range(40))


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def odd_docs(spark):
    """Null ids and texts, empty and long texts, copies, repeated rows, and extra columns whose
    names operators use themselves."""
    long_text = " ".join(f"word{i % 977} and {i}." for i in range(8000))
    texts = [
        (1, "The cat sat on the mat.\nIt's 5 o'clock, <|endoftext|> said."), (2, None), (3, ""), (4, " \n\t "),
        (5, long_text), (6, PASSAGE), (7, f"Before it. {PASSAGE} After it."), (8, PASSAGE), (8, PASSAGE),
        (None, "No id here."), (None, None), (9, "a" * 5000), (10, "Größe für Mädchen, 中文 😀 é"), (11, "12345 !!!"),
    ]
    rows = [(i, t, None if n % 3 else "en", None if n % 4 else "web", None, "x", 7, "y") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
