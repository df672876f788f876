"""From a user's own files to training data: clean texts, a vocabulary learned on them, and token ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import tokens as K
from corpusflow.functions.bytesyms import SYMBOL_OF_BYTE
from corpusflow.operators import tokenize as TK
from corpusflow.operators.bpe_train import learn_merges
from corpusflow.operators.vocab import PAD, SPECIALS
from corpusflow.sources.paths import load_corpus
from corpusflow.sources.sinks import write_table


def vocabulary_of(merges: DataFrame) -> DataFrame:
    """The vocabulary table of ranked ``merges``: the 256 bytes, the merged tokens in the order of their
    merge (a token that two merges make counts at the first), and the special tokens."""
    merged = [r["token"] for r in merges.orderBy("rank").collect()]  # no more than the vocabulary has entries
    tokens = [*dict.fromkeys([*SYMBOL_OF_BYTE, *merged]), *SPECIALS]
    rows = [(i, t, i >= len(tokens) - len(SPECIALS)) for i, t in enumerate(tokens)]
    return merges.sparkSession.createDataFrame(rows, "token_id int, token string, special boolean")


def prepare_corpus(
    spark: SparkSession, paths: str | Sequence[str], folder: str, vocab_size: int = 2000, max_len: int = 512
) -> DataFrame:
    """Clean JSONL, JSON and CSV files, learn a sub-word vocabulary on their texts and encode them.

    Writes tables under ``folder``, each replaced by the next run: ``texts``, ``set_aside`` (files without
    a text column, with the reason), ``merges`` and ``vocab`` for later runs, and ``examples``, which is returned:
    pos, path, ids (cut and padded to ``max_len``), n_real (ids that aren't padding) and n_tokens (before cutting).
    Read them with ``sinks.read_written``.
    """
    corpus = load_corpus(spark, paths, on_missing_text="skip", set_aside_to=f"{folder}/set_aside")
    texts = write_table(corpus, f"{folder}/texts")
    merges = learn_merges(TK.count_pieces(texts), vocab_size - len(SYMBOL_OF_BYTE) - len(SPECIALS))
    merges = write_table(merges, f"{folder}/merges")
    vocab = write_table(vocabulary_of(merges), f"{folder}/vocab")
    voc = TK.load_vocabulary(vocab, merges)
    encoded = texts.select("pos", "path", TK.bpe_ids_udf(spark, voc)(F.col("text")).alias("all_ids"))
    n_tokens = F.size("all_ids")
    examples = encoded.select(
        "pos",
        "path",
        K.pad_fixed("all_ids", max_len, voc.ids[PAD]).alias("ids"),
        F.least(n_tokens, F.lit(max_len)).alias("n_real"),
        n_tokens.alias("n_tokens"),
    )
    return write_table(examples, f"{folder}/examples")
