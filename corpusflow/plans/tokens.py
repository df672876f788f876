"""Sub-word tokenisation jobs over the crawl and the prompts, with the fixed vocabulary
``vocab`` and its merge rules ``merges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.functions import text as T
from corpusflow.plans import crawl_text as _CT
from corpusflow.functions import tokens as K
from corpusflow.functions.bytesyms import SYMBOL_OF_BYTE
from corpusflow.operators import quality as Q
from corpusflow.operators import tokenize as TK
from corpusflow.operators.positions import spread_for_cpu
from corpusflow.operators.vocab import BOS, PAD, SPECIALS, UNK, special_id
from corpusflow.operators.vocab_sizes import token_costs
from corpusflow.sources.sinks import write_table
from corpusflow.workspace import job_folder, read_table


def _vocabulary(spark, root, tokenizer_path: str | None = None) -> TK.Vocabulary:
    """The ``vocab`` and ``merges`` tables, or a ``tokenizer.json`` file when one is given."""
    if tokenizer_path is not None:
        return TK.load_tokenizer_json(spark, tokenizer_path)
    return TK.load_vocabulary(read_table(spark, root, "vocab"), read_table(spark, root, "merges"))


def _texts(spark, root):
    df = read_table(spark, root, "crawl_docs").filter(F.col("text").isNotNull()).select("doc_id", "source", "text")
    return spread_for_cpu(df)


def _bpe(spark, root, tokenizer_path=None):
    voc = _vocabulary(spark, root, tokenizer_path)
    return voc, _texts(spark, root).withColumn("ids", TK.bpe_ids_udf(spark, voc)(F.col("text")))


def tokenize_bpe(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """BPE ids of every crawl text with its token count (vocabulary from the tables, or
    from a pretrained ``tokenizer.json`` file)."""
    _, df = _bpe(spark, root, tokenizer_path)
    return df.select("doc_id", "ids", F.size("ids").alias("n_tokens"))


def vocab_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """How often the crawl uses each vocabulary entry, and in how many documents, to find tokens
    that a model could not learn. Unused entries are listed with zeros."""
    _, df = _bpe(spark, root)
    used = df.select("doc_id", F.explode("ids").alias("token_id"))
    # Counting per document first spreads a token that is in every text over all tasks.
    per_doc = used.groupBy("token_id", "doc_id").agg(F.count("*").alias("n"))
    per_token = per_doc.groupBy("token_id").agg(F.sum("n").alias("occurrences"), F.count("*").alias("docs"))
    vocab = read_table(spark, root, "vocab").select("token_id", "token")
    listed = vocab.join(per_token, "token_id", "left").fillna(0, ["occurrences", "docs"])
    total = F.sum("occurrences").over(Window.partitionBy())
    return listed.withColumn("share", F.try_divide(F.col("occurrences").cast("double"), total.cast("double")))


def vocab_size_sweep(spark: SparkSession, root: str, every: int = 250, max_len: int = 512) -> DataFrame:
    """For growing vocabularies, cut from one list of merges: tokens that the crawl takes, bytes a token, and
    how much text fits the training length, to choose the vocabulary size."""
    voc = _vocabulary(spark, root)
    ranks = sorted(r["rank"] for r in read_table(spark, root, "merges").select("rank").collect())
    steps = [(m, ranks[m]) for m in range(0, len(ranks), every)] + [(len(ranks), ranks[-1] + 1 if ranks else 0)]
    texts = spread_for_cpu(read_table(spark, root, "crawl_docs").select("text"))
    costs = token_costs(texts, voc, steps, max_len)
    return costs.select(
        F.col("merges_used").cast("int").alias("merges_used"),
        (F.col("merges_used") + len(SYMBOL_OF_BYTE) + len(SPECIALS)).cast("int").alias("vocab_size"),
        "tokens",
        F.try_divide(F.col("bytes").cast("double"), F.col("tokens").cast("double")).alias("bytes_per_token"),
        "texts_cut",
        "bytes_seen",
    )


def detokenize(spark: SparkSession, root: str) -> DataFrame:
    """Text of [BOS] + BPE ids + [PAD]: byte symbols decoded, special tokens kept."""
    voc = _vocabulary(spark, root)
    framed_text = TK.framed_text_udf(spark, voc, voc.ids[BOS], voc.ids[PAD])
    return _texts(spark, root).select("doc_id", framed_text(F.col("text")).alias("text"))


def pretoken_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every pre-token piece of the normalised, non-empty crawl texts."""
    texts = Q.drop_empty(read_table(spark, root, "crawl_docs").select("text"))
    return TK.count_pieces(texts)


def train_bpe_vocab(spark: SparkSession, root: str, vocab_size: int = 2000) -> DataFrame:
    """Ranked merge rules of a byte-level BPE vocabulary of ``vocab_size`` entries (256 byte
    symbols, the merges and six special tokens) learned from the normalised crawl."""
    from corpusflow.operators.bpe_train import learn_merges

    rounds = vocab_size - 256 - len(SPECIALS)
    return learn_merges(pretoken_counts(spark, root), rounds)


def vocab_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each prompt word mapped to its vocabulary id, or to [UNK]."""
    vocab = read_table(spark, root, "vocab")
    unk = special_id(vocab, UNK)
    return TK.word_lookup(read_table(spark, root, "prompts"), vocab, unk)


def clean_tokenize_export(spark: SparkSession, root: str, max_len: int = 512) -> DataFrame:
    """Gated, normalised crawl texts as BPE ids padded to ``max_len``, written partitioned
    by source and read back."""
    voc = _vocabulary(spark, root)
    pad = voc.ids[PAD]
    crawl = read_table(spark, root, "crawl_docs").select("doc_id", "source", "text")
    kept = spread_for_cpu(Q.clean_and_gate(crawl))
    # One id more than is kept tells whether the text was longer.
    ids = kept.withColumn("__ids", TK.bpe_ids_udf(spark, voc, max_len + 1)(F.col("text")))
    out = ids.select(
        "doc_id",
        "source",
        K.pad_fixed("__ids", max_len, pad).alias("ids"),
        F.least(F.size("__ids"), F.lit(max_len)).alias("n_real"),
        (F.size("__ids") > max_len).alias("truncated"),
    )
    return write_table(out, job_folder(spark, "clean_tokenize_export", root, max_len=max_len), ["source"])


# Reference SQL (DuckDB dialect) for the jobs SQL can state.
VOCAB_LOOKUP_SQL = """
WITH w AS (
  SELECT prompt_id, list_filter(string_split(text, ' '), lambda x: x <> '') AS ws FROM prompts),
e AS (SELECT prompt_id, unnest(range(len(ws)))::INT AS word_no, ws FROM w),
k AS (SELECT prompt_id, word_no, ws[word_no + 1] AS word FROM e),
v AS (SELECT token, min(token_id) AS token_id FROM vocab GROUP BY token),
u AS (SELECT min(token_id) AS unk FROM vocab WHERE token = '[UNK]')
SELECT k.prompt_id, k.word_no, k.word, coalesce(v.token_id, u.unk) AS token_id,
       CASE WHEN v.token_id IS NULL THEN '[UNK]' ELSE v.token END AS token
FROM k LEFT JOIN v ON v.token = chr(288) || k.word, u
"""

# After whitespace normalisation a text holds single spaces between non-space characters
# only, so the pre-tokeniser's two whitespace branches never match and the statement can
# drop them (DuckDB's regex engine has no lookahead).
_PIECE_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+".replace("'", "''")
PRETOKEN_COUNTS_SQL = f"""
WITH t AS (
  SELECT {_CT.NORMALIZED_TEXT_SQL} AS text FROM crawl_docs
  WHERE text IS NOT NULL AND length({_CT.NORMALIZED_TEXT_SQL}) > 0),
p AS (SELECT unnest(regexp_extract_all(text, '{_PIECE_PATTERN}')) AS piece FROM t)
SELECT piece, count(*)::BIGINT AS n FROM p GROUP BY piece
"""
