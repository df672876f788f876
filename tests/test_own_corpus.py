"""A user's files become token ids of a vocabulary learned on them."""

from __future__ import annotations

import json
from collections import Counter

import regex

from corpusflow.functions.bytesyms import BYTE_OF_SYMBOL, PRETOKEN_PATTERN
from corpusflow.plans.own_corpus import prepare_corpus
from corpusflow.sources.sinks import read_written
from tests.conftest import rows
from tests.test_tokens import naive_train


def test_own_files_are_prepared(spark, tmp_path):
    # Made-up records; the second file has no text column.
    texts = ["low lower  lowest", "Größe é 😀", "low lower  lowest", "the newest and the widest " * 40]
    (tmp_path / "a b.jsonl").write_text("\n".join(json.dumps({"text": t}) for t in [*texts, " "]), encoding="utf-8")
    (tmp_path / "c.csv").write_text("id,body\n1,x\n", encoding="utf-8")
    (tmp_path / "d.csv").write_text("text\nlower and wider\n", encoding="utf-8")
    paths, folder = [str(tmp_path / n) for n in ("d.csv", "a b.jsonl", "c.csv")], str(tmp_path / "out")
    for _ in range(2):
        examples = prepare_corpus(spark, paths, folder, vocab_size=290, max_len=50)
    clean = [" ".join(t.split()) for t in ["lower and wider", *texts]]
    counts = Counter(p for t in clean for p in regex.findall(PRETOKEN_PATTERN, t))
    merges = rows(read_written(spark, f"{folder}/merges"))
    assert merges == naive_train(counts, 290 - 256 - 6)
    vocab = {i: t for i, t, _ in rows(read_written(spark, f"{folder}/vocab"))}
    assert [vocab[256 + r] for r, *_ in merges] == [m[4] for m in merges] and vocab[len(vocab) - 1] == "[BOS]"
    assert [r["path"] for r in read_written(spark, f"{folder}/set_aside").collect()] == [paths[2]]

    found = examples.orderBy("pos").collect()
    assert [r["path"] for r in found] == [paths[0]] + [paths[1]] * 4
    for r, text in zip(found, clean, strict=True):
        raw = b"".join(bytes(BYTE_OF_SYMBOL[c] for c in vocab[i]) for i in r["ids"][: r["n_real"]])
        assert len(r["ids"]) == 50 and r["n_real"] == min(r["n_tokens"], 50)
        assert text.encode().startswith(raw) and (raw == text.encode() or r["n_tokens"] > 50)
        assert {vocab[i] for i in r["ids"][r["n_real"] :]} <= {"[PAD]"}
    assert found[1]["ids"] == found[3]["ids"]
