"""Byte-level BPE encoding, decoding and training against plain-Python references."""

from __future__ import annotations

import collections

import pandas as pd
import pyarrow as pa
import pytest
import regex

from corpusflow.functions.bytesyms import BYTE_OF_SYMBOL, PRETOKEN_PATTERN, SYMBOL_OF_BYTE
from corpusflow.operators import bpe_train
from corpusflow.operators import tokenize as TK
from corpusflow.plans import tokens
from corpusflow.workspace import read_table
from tests.conftest import rows


def naive_encode(text, ranks, ids):
    out = []
    for piece in regex.findall(PRETOKEN_PATTERN, text):
        word = [SYMBOL_OF_BYTE[b] for b in piece.encode("utf-8")]
        while True:
            pairs = [(ranks[p], i) for i, p in enumerate(zip(word, word[1:])) if p in ranks]
            if not pairs:
                break
            r = min(pairs)[0]
            a, b = [p for p in ranks if ranks[p] == r][0]
            word = bpe_train.merge_pair(word, a, b)
        out.extend(ids[s] for s in word)
    return out


def test_byte_symbols_match_vocabulary(spark, data_dir):
    v = {r.token_id: r.token for r in read_table(spark, f"{data_dir}/sf0.01", "vocab").collect()}
    assert [v[i] for i in range(256)] == SYMBOL_OF_BYTE
    assert BYTE_OF_SYMBOL["Ġ"] == 0x20


def test_tokenize_bpe_matches_naive(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    ranks = {(r.left, r.right): r.rank for r in read_table(spark, root, "merges").collect()}
    ids = {r.token: r.token_id for r in read_table(spark, root, "vocab").orderBy("token_id").collect()}
    texts = {r.doc_id: r.text for r in read_table(spark, root, "crawl_docs").collect() if r.text is not None}
    got = rows(tokens.tokenize_bpe(spark, root))
    for doc_id, ids_, n in got:
        assert list(ids_) == naive_encode(texts[doc_id], ranks, ids) and n == len(ids_)


def test_detokenize_law(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in read_table(spark, root, "crawl_docs").collect() if r.text is not None}
    for doc_id, text in rows(tokens.detokenize(spark, root)):
        assert text == "[BOS]" + texts[doc_id] + "[PAD]"


def test_pretoken_counts_match_python(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    c = collections.Counter()
    for r in read_table(spark, root, "crawl_docs").collect():
        if r.text is not None:
            n = " ".join(r.text.split())
            if n:
                c.update(regex.findall(PRETOKEN_PATTERN, n))
    assert dict(rows(tokens.pretoken_counts(spark, root))) == dict(c)


def naive_train(counts, rounds):
    words = [[[SYMBOL_OF_BYTE[b] for b in p.encode()], n] for p, n in counts.items()]
    out = []
    for r in range(rounds):
        pc = collections.Counter()
        for w, n in words:
            for p in zip(w, w[1:]):
                pc[p] += n
        if not pc:
            break
        (a, b), c = min(pc.items(), key=lambda kv: (-kv[1], kv[0]))
        out.append((r, a, b, c, a + b))
        for w in words:
            w[0] = bpe_train.merge_pair(w[0], a, b)
    return out


@pytest.mark.parametrize("suggesting", [1, 5])
def test_train_small_word_table(spark, suggesting):
    counts = {"low": 5, "lower": 2, "newest": 6, "widest": 3, "aaa": 1}
    df = spark.createDataFrame(list(counts.items()), "piece string, n long").repartition(3)
    got = rows(bpe_train.learn_merges(df, 4, suggesting))
    assert got == [(0, "e", "s", 9, "es"), (1, "es", "t", 9, "est"), (2, "l", "o", 7, "lo"), (3, "lo", "w", 7, "low")]
    assert rows(bpe_train.learn_merges(df, 100, suggesting)) == naive_train(counts, 100)
    assert rows(bpe_train.learn_merges(df.limit(0), 4, suggesting)) == []


@pytest.mark.parametrize("suggesting", [100, 1000, 200_000])
def test_train_on_corpus_equals_sequential(spark, data_dir, suggesting):
    pieces = tokens.pretoken_counts(spark, f"{data_dir}/sf0.001")
    counts = dict(rows(pieces))
    assert rows(bpe_train.learn_merges(pieces, 300, suggesting)) == naive_train(counts, 300)


def test_vocab_lookup_unknown(spark, tables, data_dir):
    vocab = read_table(spark, f"{data_dir}/sf0.001", "vocab").toPandas()
    # prompts made up for the test
    prompts = pd.DataFrame(
        {"prompt_id": [1, 2], "text": ["pfah zzz  ", "   "], "lang": "en", "created_at": pd.Timestamp("2023-01-01")}
    )
    root = tables(vocab=vocab, prompts=prompts)
    got = rows(tokens.vocab_lookup(spark, root))
    known = dict(zip(vocab.token, vocab.token_id))
    exp_first = known.get("Ġpfah", known["[UNK]"])
    assert got[0][:4] == (1, 0, "pfah", exp_first)
    assert got[1] == (1, 1, "zzz", known["[UNK]"], "[UNK]") and len(got) == 2


def test_encoder_keeps_a_bounded_number_of_short_pieces(monkeypatch):
    monkeypatch.setattr(TK, "KEPT_PIECES", 10)
    encoder = TK.BpeEncoder(TK.Vocabulary(dict(enumerate(SYMBOL_OF_BYTE)), set(), {}))
    for n in range(100):
        assert encoder.encode(f"{n}") == [*f"{n}".encode()]
        assert len(encoder.cache) <= 10
    assert encoder.encode("a" * 1000) == [97] * 1000
    assert all(len(piece) <= TK.KEPT_LENGTH for piece in encoder.cache)


def test_workers_encode_and_decode_few_rows_at_a_time(spark):
    voc = TK.Vocabulary(dict(enumerate(SYMBOL_OF_BYTE)), set(), {})
    texts = pd.Series(["ab", None] * 1000)
    encoded = list(TK.bpe_ids_udf(spark, voc).func(iter([texts])))
    decoded = list(TK.decode_udf(spark, voc).func(iter(encoded)))
    for parts in (encoded, decoded):
        assert max(map(len, parts)) <= 500 and sum(map(len, parts)) == 2000
    assert pd.concat(decoded).tolist() == texts.tolist()


def test_detokenize_keeps_ids_in_one_worker(spark, data_dir, capsys):
    tokens.detokenize(spark, f"{data_dir}/sf0.001").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_framed_text_decodes_few_rows_before_it_encodes_the_next(spark, monkeypatch):
    encoded = []
    encode = TK.BpeEncoder.encode
    monkeypatch.setattr(TK.BpeEncoder, "encode", lambda self, *args: encoded.append(1) or encode(self, *args))
    voc = TK.Vocabulary({**dict(enumerate(SYMBOL_OF_BYTE)), 256: "[BOS]", 257: "[PAD]"}, {256, 257}, {})
    texts = pa.array(["né", None, "", "[PAD]"] * 500)
    parts = TK.framed_text_udf(spark, voc, 256, 257).func(iter([texts]))
    first = next(parts)
    assert len(first) <= 500 and len(encoded) <= 500
    expected = ["[BOS]né[PAD]", None, "[BOS][PAD]", "[BOS][PAD][PAD]"] * 500
    assert pa.concat_arrays([first, *parts]).to_pylist() == expected
    unknown = TK.framed_text_udf(spark, voc, 256, 999).func(iter([texts]))
    assert pa.concat_arrays(list(unknown)).to_pylist() == [None] * 2000
