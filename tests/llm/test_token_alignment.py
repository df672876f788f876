"""Tokens of two tokenizers linked by their bytes, against a comparison of all pairs."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusflow.functions.bytesyms import BYTE_OF_SYMBOL
from corpusflow.llm import token_alignment
from corpusflow.llm.piece_encoder import load_tokenizer


@pytest.fixture(scope="module")
def plain(tokenizer_dir):
    """A function from a text to its groups and linked pairs, by comparing all tokens."""
    a = load_tokenizer(f"{tokenizer_dir}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")

    def spans(tokens):
        at, out = 0, []
        for i, raw in tokens:
            out.append((i, at, at + len(raw)))
            at += len(raw)
        return out

    def piece_bytes(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def align(text):
        whole = (" " + (text or "")).encode()
        left = [(i, bytes(BYTE_OF_SYMBOL[c] for c in a.id_to_token(i))) for i in a.encode(whole.decode(), add_special_tokens=False).ids]
        right = [(i, piece_bytes(i)) for i in b.encode(text or "")]
        if not text or any(b"".join(raw for _, raw in side) != whole for side in (left, right)):
            return 0, 0, [], []
        left, right = spans(left), spans(right)
        links = [(x, y) for x, s, e in left for y, t, f in right if max(s, t) < min(e, f)]
        groups, start = [], 0
        for end in sorted({e for *_, e in left} & {e for *_, e in right}):
            groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in (left, right)))
            start = end
        return len(left), len(right), groups, links

    return align


TEXTS = st.text(st.sampled_from("aeit  nrs\n.,'-'1▁é中😀\x00\x1c<|>"), max_size=60)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_alignment_of_random_texts(tokenizer_dir, plain, texts):
    aligner = token_alignment._aligner(f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model")
    for text, row in zip(texts, aligner.align(texts), strict=True):
        n_a, n_b, groups, links = plain(text)
        assert row[:5] == (n_a, n_b, len(groups), len(links), ";".join(groups))


def test_support_of_odd_documents(spark, tmp_path, tokenizer_dir, plain, odd_docs, no_docs):
    extra = spark.createDataFrame([(30, "the </s> <|endoftext|> cat"), (31, "a ▁ b"), (32, "the cat sat")], "doc_id long, text string")
    docs = odd_docs.where("doc_id != 5 or doc_id is null").select("doc_id", "text").union(extra)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = [(r["doc_id"], *plain(r["text"])) for r in docs.collect()]
    support, highest = Counter(p for *_, links in rows for p in set(links)), defaultdict(int)
    for (a, _), n in support.items():
        highest[a] = max(highest[a], n)
    want = [
        (i, n_a, n_b, len(groups), len(links), sum(support[p] == highest[p[0]] for p in links), sum(support[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if n_a else "")
        for i, n_a, n_b, groups, links in rows
    ]
    got = [tuple(r) for r in token_alignment.align_documents(spark, str(tmp_path), tokenizer_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(r[1] == 0 for r in got) == 4

    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert token_alignment.align_documents(spark, f"{tmp_path}/none", tokenizer_dir).count() == 0
