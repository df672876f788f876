"""A tokenizer.json file loads into the same vocabulary, and the BPE jobs then give the ids
that the `tokenizers` package gives for the same file."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpusflow.operators import tokenize as TK
from corpusflow.workspace import read_table
from tests.conftest import rows

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tokenizer_file(spark, data_dir, tmp_path_factory, request):
    root = f"{data_dir}/{request.param}"
    vocab = read_table(spark, root, "vocab").toPandas()
    merges = read_table(spark, root, "merges").toPandas().sort_values("rank")
    plain = vocab[~vocab.special]
    model = tokenizers.models.BPE(
        vocab={t: int(i) for t, i in zip(plain.token, plain.token_id)},
        merges=list(zip(merges.left, merges.right)),
    )
    tok = tokenizers.Tokenizer(model)
    tok.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    tok.decoder = tokenizers.decoders.ByteLevel()
    tok.add_special_tokens(
        [tokenizers.AddedToken(t, special=True) for t in vocab[vocab.special].sort_values("token_id").token]
    )
    path = tmp_path_factory.mktemp("tok") / "tokenizer.json"
    tok.save(str(path))
    return tok, str(path), root


def test_file_and_tables_give_the_same_vocabulary(spark, tokenizer_file):
    _, path, root = tokenizer_file
    from_file = TK.load_tokenizer_json(spark, path)
    from_tables = TK.load_vocabulary(read_table(spark, root, "vocab"), read_table(spark, root, "merges"))
    assert from_file.tokens == from_tables.tokens
    assert from_file.special == from_tables.special
    assert from_file.ranks == from_tables.ranks


def test_ids_equal_the_package_on_crawl_texts(spark, tokenizer_file):
    tok, path, root = tokenizer_file
    voc = TK.load_tokenizer_json(spark, path)
    crawl = read_table(spark, root, "crawl_docs").filter(F.col("text").isNotNull()).select("doc_id", "text")
    got = rows(crawl.select("doc_id", TK.bpe_ids_udf(spark, voc)(F.col("text")).alias("ids")))
    texts = dict(rows(crawl))
    expected = [(d, tok.encode(texts[d]).ids) for d, _ in got]
    assert [(d, list(i)) for d, i in got] == expected


def test_tables_round_trip(spark, tokenizer_file):
    _, path, _ = tokenizer_file
    voc = TK.load_tokenizer_json(spark, path)
    v, m = TK.vocabulary_tables(spark, voc)
    back = TK.load_vocabulary(v, m)
    assert (back.tokens, back.special, back.ranks) == (voc.tokens, voc.special, voc.ranks)
    assert isinstance(v.toPandas(), pd.DataFrame) and m.count() == len(voc.ranks)


def test_decode_inverts_encode_on_any_text(spark, data_dir):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    voc = TK.load_vocabulary(
        read_table(spark, f"{data_dir}/sf0.001", "vocab"), read_table(spark, f"{data_dir}/sf0.001", "merges")
    )
    enc, dec = TK.BpeEncoder(voc), TK.Decoder(voc)

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=200))
    def round_trip(text):
        assert dec.decode(enc.encode(text)) == text

    round_trip()
