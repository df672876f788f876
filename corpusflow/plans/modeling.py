"""Applying a language model to the crawl and the prompts.

The registered jobs use :class:`~corpusflow.operators.models.TokenVectorLM` built from the
``token_vectors`` table as the model; every job takes ``load_model`` so a user's trained
model (a picklable loader returning an object with the same interface) can replace it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import text as T
from corpusflow.functions import tokens as K
from corpusflow.operators import feed as FD
from corpusflow.operators import models as M
from corpusflow.operators import quality as Q
from corpusflow.operators import tokenize as TK
from corpusflow.operators.decoder import Decoder, save_weights
from corpusflow.operators.positions import spread_for_cpu
from corpusflow.operators.vocab import BOS, PAD, SEP, special_id
from corpusflow.plans.feed import batch_lengths, collated_bytes
from corpusflow.sources.sinks import write_table
from corpusflow.workspace import job_folder, read_table

GENERATION_TEMPERATURE = 10.0
GENERATION_STEPS = 25


def token_vector_model(spark: SparkSession, root: str):
    """Loader of the stand-in model built from ``<root>/token_vectors.parquet``."""
    weights = M.collect_vectors(read_table(spark, root, "token_vectors"))
    return M.model_loader(spark, M.TokenVectorLM, weights)


def _crawl_ids(spark, root, max_len=512, gated=False):
    df = read_table(spark, root, "crawl_docs").filter(F.col("text").isNotNull())
    df = spread_for_cpu(df.select("doc_id", "source", "text"))
    if gated:
        # The gate judges the normalised text, bound once per row; the stored text is scored.
        norm = Q.bind(df, "__t", T.normalize_whitespace("text"))
        df = Q.bind(norm, "__v", T.gate_verdict("__t")).filter(F.col("__v") == T.KEEP).drop("__t", "__v")
    return df.select("doc_id", "source", K.utf8_byte_ids("text", max_len).alias("ids"))


def score_sequences(spark: SparkSession, root: str, load_model=None, eps: float = 0.01, max_len: int = 512) -> DataFrame:
    """Summed label-smoothed next-token loss and scored targets of every crawl text."""
    load_model = load_model or token_vector_model(spark, root)
    return M.score_sequences(_crawl_ids(spark, root, max_len), load_model, eps, keep=("doc_id",))


def corpus_perplexity(spark: SparkSession, root: str, load_model=None, max_len: int = 512) -> DataFrame:
    """Per source: true per-token perplexity (no smoothing) of the texts the gate keeps. A source
    of which it keeps none has zero counts and null figures."""
    load_model = load_model or token_vector_model(spark, root)
    scored = M.score_sequences(_crawl_ids(spark, root, max_len, gated=True), load_model, 0.0, keep=("doc_id", "source"))
    agg = scored.groupBy("source").agg(
        F.count("*").alias("docs"),
        F.sum("n_targets").alias("n_targets"),
        F.sum("loss_sum").alias("__loss"),
    )
    sources = read_table(spark, root, "crawl_docs").select("source").distinct()
    agg = sources.join(agg, "source", "left").fillna(0, ["docs", "n_targets"])
    mean = F.when(F.col("n_targets") > 0, F.col("__loss") / F.col("n_targets"))
    return agg.select("source", "docs", "n_targets", mean.alias("mean_loss"), F.exp(mean).alias("perplexity"))


def compare_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Per saved checkpoint and source: the perplexity of held-out texts, to choose the checkpoint to keep.

    A text is scored in windows as long as the model's context, each from position 0. Sources
    without any target have null figures."""
    texts = read_table(spark, root, "heldout_docs").where("text is not null")
    docs = texts.groupBy("source").agg(F.count("*").alias("docs"))
    scored = []
    for checkpoint, weights in save_weights(read_table(spark, root, "model_weights")).items():
        windows = _windows(texts, Decoder(weights.outline()).max_context)
        losses = M.target_losses(windows, M.model_loader(spark, Decoder, weights), pad_id=-1, eps=0.0, keep=("source",))
        sums = losses.groupBy("source").agg(F.sum("n_targets").alias("n_targets"), F.sum("loss_sum").alias("loss_sum"))
        scored.append(docs.join(sums, "source", "left").withColumn("checkpoint", F.lit(checkpoint)))
    loss = F.try_divide("loss_sum", F.col("n_targets").cast("double"))
    return reduce(DataFrame.unionByName, scored).select(
        "checkpoint",
        "source",
        "docs",
        F.coalesce("n_targets", F.lit(0)).alias("n_targets"),
        loss.alias("loss"),
        F.exp(loss).alias("perplexity"),
    )


def _windows(texts: DataFrame, length: int) -> DataFrame:
    """source, input, target: the texts' byte ids in windows of ``length``; a target is the id after its input.

    They are dealt out evenly: a scan of few row groups can have many partitions of which most are empty."""
    ids = texts.select("source", K.utf8_byte_ids("text").alias("ids")).where(F.size("ids") > 1)
    starts = ids.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("ids") - 1, F.lit(length))))
    size = F.least(F.lit(length), F.size("ids") - F.col("start"))
    windows = starts.select(
        "source", F.slice("ids", F.col("start"), size).alias("input"), F.slice("ids", F.col("start") + 1, size).alias("target")
    )
    return windows.repartition(4 * texts.sparkSession.sparkContext.defaultParallelism)


def cross_entropy_loss(spark: SparkSession, root: str, load_model=None, eps: float = 0.01) -> DataFrame:
    """Per rank: mean smoothed loss over all non-padding targets of the shifted batches."""
    load_model = load_model or token_vector_model(spark, root)
    pad = special_id(read_table(spark, root, "vocab"), PAD)
    shifted = FD.shift_targets(collated_bytes(spark, root, batch_lengths(spark, root)))
    per_row = M.target_losses(shifted.select("rank", "input", "target"), load_model, pad, eps, keep=("rank",))
    agg = per_row.groupBy("rank").agg(F.sum("n_targets").alias("n_targets"), F.sum("loss_sum").alias("loss_sum"))
    return agg.select("rank", "n_targets", "loss_sum", F.try_divide("loss_sum", F.col("n_targets").cast("double")).alias("loss"))


def _prompt_ids(spark, root):
    vocab = read_table(spark, root, "vocab")
    bos = special_id(vocab, BOS)
    p = read_table(spark, root, "prompts")
    return p.select("prompt_id", F.array_prepend(K.utf8_byte_ids("text"), F.lit(bos)).alias("ids"))


def _probs(spark, root, load_model, temperature, banned):
    load_model = load_model or token_vector_model(spark, root)
    if banned is None:
        banned = [special_id(read_table(spark, root, "vocab"), SEP)]
    return M.next_token_probs(_prompt_ids(spark, root), load_model, banned, temperature)


def next_token_probs(
    spark: SparkSession, root: str, load_model=None, temperature: float = GENERATION_TEMPERATURE, banned=None
) -> DataFrame:
    """Per prompt: next-token probabilities at the last position ([SEP] banned)."""
    return _probs(spark, root, load_model, temperature, banned)


def greedy_next(spark: SparkSession, root: str, load_model=None) -> DataFrame:
    """Per prompt: the most likely next token (lowest id among ties) and its probability."""
    probs = _probs(spark, root, load_model, GENERATION_TEMPERATURE, None)
    best = probs.select(
        "prompt_id",
        (F.array_position("probs", F.array_max("probs")) - 1).cast("int").alias("next_id"),
        F.array_max("probs").alias("prob"),
    )
    vocab = read_table(spark, root, "vocab").select(F.col("token_id").alias("next_id"), "token")
    return best.join(vocab, "next_id", "left").select("prompt_id", "next_id", "prob", "token")


def sample_next(spark: SparkSession, root: str, load_model=None, seed: int = 42) -> DataFrame:
    """Per prompt: one reproducible draw of the next token."""
    return M.sample_next(_probs(spark, root, load_model, GENERATION_TEMPERATURE, None), seed)


def _generated(spark, root, load_model, greedy, seed=42, steps=GENERATION_STEPS, prompts=None):
    vocab_df = read_table(spark, root, "vocab")
    load_model = load_model or token_vector_model(spark, root)
    sep = special_id(vocab_df, SEP)
    prompts = prompts if prompts is not None else _prompt_ids(spark, root)
    gen = M.generate(
        prompts, load_model, steps, [sep], GENERATION_TEMPERATURE, greedy=greedy, seed=seed
    )
    voc = TK.load_vocabulary(vocab_df)
    return gen.withColumn("text", TK.decode_udf(spark, voc)(F.col("ids")))


def generate_greedy(spark: SparkSession, root: str, load_model=None, steps: int = GENERATION_STEPS) -> DataFrame:
    """Every prompt continued by ``steps`` greedy tokens and decoded."""
    return _generated(spark, root, load_model, True, steps=steps).select("prompt_id", "ids", "new_ids", "text")


def generate_sampled(spark: SparkSession, root: str, load_model=None, seed: int = 42, steps: int = GENERATION_STEPS) -> DataFrame:
    """Every prompt continued by ``steps`` reproducibly sampled tokens and decoded."""
    return _generated(spark, root, load_model, False, seed, steps).select("prompt_id", "ids", "new_ids", "text")


def prompt_completion_job(spark: SparkSession, root: str, load_model=None, seed: int = 42) -> DataFrame:
    """Encode prompts with the BPE vocabulary, add [BOS], sample 25 tokens with the model,
    decode, and write the completions as a table (read back)."""
    vocab_df = read_table(spark, root, "vocab")
    voc = TK.load_vocabulary(vocab_df, read_table(spark, root, "merges"))
    bos = voc.ids[BOS]
    p = spread_for_cpu(read_table(spark, root, "prompts").select("prompt_id", "text"))
    enc = p.select(
        "prompt_id", "text", F.array_prepend(TK.bpe_ids_udf(spark, voc)(F.col("text")), F.lit(bos)).alias("ids")
    )
    gen = _generated(spark, root, load_model, False, seed, prompts=enc.select("prompt_id", "ids"))
    dec = TK.decode_udf(spark, voc)
    prompts = p.withColumnRenamed("text", "prompt")
    out = gen.drop("text").join(prompts, "prompt_id").select(
        "prompt_id", "prompt", "ids", "new_ids", dec(F.col("new_ids")).alias("completion")
    )
    return write_table(out, job_folder(spark, "prompt_completions", root))


def encode_sequences(spark: SparkSession, root: str, load_model=None, max_len: int = 512) -> DataFrame:
    """Contextual vector of every real byte token of every crawl text (up to ``max_len``),
    from an encoder applied to padded batches under a padding mask."""
    if load_model is None:
        weights = M.collect_vectors(read_table(spark, root, "token_vectors"))
        load_model = M.model_loader(spark, M.PrefixMeanEncoder, weights)
    ids = _crawl_ids(spark, root, max_len)
    return M.encode_sequences(ids, load_model, "ids", "doc_id")


def _prompt_tokens(spark, root):
    t = _prompt_ids(spark, root)
    return t.select("prompt_id", F.posexplode("ids").alias("token_pos", "token_id")).withColumn(
        "token_pos", F.col("token_pos").cast("int")
    )


def embed_tokens_lookup(spark: SparkSession, root: str, positions: DataFrame | None = None) -> DataFrame:
    """Every prompt token's vector E[id] (+ P[position] when a position table is given)."""
    tv = read_table(spark, root, "token_vectors").select("token_id", "vec")
    tok = _prompt_tokens(spark, root).join(tv, "token_id", "left")
    vec = F.transform("vec", lambda e: e.cast("double"))
    if positions is not None:
        pos = positions.select(F.col("position").cast("int").alias("token_pos"), F.col("vector").alias("__p"))
        tok = tok.join(pos, "token_pos", "left")
        vec = F.when(
            F.col("__p").isNull(), vec
        ).otherwise(F.zip_with("vec", "__p", lambda a, b: a.cast("double") + b.cast("double")))
    return tok.select("prompt_id", "token_pos", "token_id", vec.alias("vec"))


def embed_tokens_sinusoidal(spark: SparkSession, root: str) -> DataFrame:
    """Every prompt token's vector E[id] * sqrt(d) + sinusoidal position signal."""
    tv = read_table(spark, root, "token_vectors").select("token_id", "vec")
    tok = _prompt_tokens(spark, root).join(tv, "token_id", "left")
    scale = F.sqrt(F.size("vec"))
    return tok.select(
        "prompt_id", "token_pos", "token_id", M.sinusoidal_embedding(F.col("vec"), F.col("token_pos"), scale).alias("vec")
    )


def embedding_table_export(spark: SparkSession, root: str) -> DataFrame:
    """The embedding matrix keyed by token with its Euclidean norm, written and read back."""
    vocab = read_table(spark, root, "vocab").select("token_id", "token", "special")
    tv = read_table(spark, root, "token_vectors").select("token_id", "vec")
    t = vocab.join(tv, "token_id", "left")
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    out = t.select("token_id", "token", "special", "vec", norm.alias("norm"))
    return write_table(out, job_folder(spark, "embedding_table", root))


# Reference SQL (DuckDB dialect) for the jobs SQL can state.
_PROMPT_TOKENS = """pt AS (
  SELECT prompt_id, (SELECT token_id FROM vocab WHERE token = '[BOS]') AS token_id, 0 AS token_pos FROM prompts
  UNION ALL
  SELECT prompt_id, ('0x' || substr(hex(encode(text)), 2 * i + 1, 2))::INT AS token_id, (i + 1)::INT AS token_pos
  FROM (SELECT prompt_id, text, unnest(range(strlen(text))) AS i FROM prompts))"""
EMBED_TOKENS_LOOKUP_SQL = f"""
WITH {_PROMPT_TOKENS}
SELECT pt.prompt_id, pt.token_pos::INT AS token_pos, pt.token_id, list_transform(tv.vec, lambda x: x::DOUBLE) AS vec
FROM pt LEFT JOIN token_vectors tv USING (token_id)
"""
EMBED_TOKENS_SINUSOIDAL_SQL = f"""
WITH {_PROMPT_TOKENS}
SELECT pt.prompt_id, pt.token_pos::INT AS token_pos, pt.token_id,
  list_transform(range(64), lambda k: tv.vec[k + 1]::DOUBLE * 8 +
    CASE WHEN k % 2 = 0 THEN sin(pt.token_pos * pow(10000.0, -(k - k % 2) / 64.0))
         ELSE cos(pt.token_pos * pow(10000.0, -(k - k % 2) / 64.0)) END) AS vec
FROM pt LEFT JOIN token_vectors tv USING (token_id)
"""
EMBEDDING_TABLE_EXPORT_SQL = """
SELECT v.token_id, v.token, v.special, t.vec, sqrt(list_sum(list_transform(t.vec, lambda x: x::DOUBLE * x::DOUBLE))) AS norm
FROM vocab v LEFT JOIN token_vectors t USING (token_id)
"""
