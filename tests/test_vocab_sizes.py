"""The sweep over vocabulary sizes, against encoding every text with each part of the merges."""

from __future__ import annotations

import pytest

from corpusflow.functions.bytesyms import SYMBOL_OF_BYTE
from corpusflow.operators import tokenize as TK
from corpusflow.operators.vocab_sizes import SizeMeter
from corpusflow.plans import tokens
from corpusflow.workspace import read_table
from tests.conftest import rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sweep_equals_encoding_with_each_part(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    voc = TK.load_vocabulary(read_table(spark, root, "vocab"), read_table(spark, root, "merges"))
    texts = [r["text"] for r in read_table(spark, root, "crawl_docs").collect() if r["text"] is not None]
    got = rows(tokens.vocab_size_sweep(spark, root, every=600, max_len=100))
    n = read_table(spark, root, "merges").count()
    assert [r[0] for r in got] == [*range(0, n, 600), n]
    size = sum(len(t.encode()) for t in texts)
    for m, entries, n_tokens, per_token, cut, seen in got:
        part = TK.BpeEncoder(TK.Vocabulary(voc.tokens, voc.special, {p: r for p, r in voc.ranks.items() if r < m}))
        ids = [part.encode(t) for t in texts]
        assert (entries, n_tokens, cut) == (m + 262, sum(map(len, ids)), sum(len(x) > 100 for x in ids))
        assert seen == sum(len(voc.tokens[i]) for x in ids for i in x[:100]) and per_token == size / n_tokens
    assert got[0][2] == size


def test_equal_splits_of_a_piece_are_kept_once():
    vocabulary = TK.Vocabulary(dict(enumerate(SYMBOL_OF_BYTE)), set(), {("a", "b"): 0, ("y", "z"): 1, ("x", "y"): 2})
    meter = SizeMeter(vocabulary, [0, 1, 2, 3])
    assert meter.measure("ab", 10).tolist() == [[2, 2, 0, 2], *[[2, 1, 0, 2]] * 3]
    assert len({id(sizes) for sizes in meter._sizes[0]}) == 2
