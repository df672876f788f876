"""The training feed over ``crawl_docs``: positions, shuffling, shards, batches, mixing,
byte tokens, collation, next-token examples and their reports and exports.

Everything that orders, deals, batches or cuts the corpus works on row keys and text lengths;
the texts are joined once, to the rows that are left. Reports need no texts at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.functions import draws
from corpusflow.functions import tokens as K
from corpusflow.operators import feed as FD
from corpusflow.operators import logs as L
from corpusflow.operators import tokenize as TK
from corpusflow.operators.endless_mix import EndlessMix
from corpusflow.operators.vocab import BOS, PAD, special_id
from corpusflow.plans.training_logs import PARSE_TRAINING_LOGS_SQL
from corpusflow.sources.row_keys import ROW_KEY, read_keyed
from corpusflow.sources.sinks import write_table
from corpusflow.workspace import job_folder, read_table

MIX_SOURCES = ["crawl_2023_06", "crawl_2020_05", "webtext_a"]
MIX_PROBABILITIES = [0.2, 0.3, 0.5]


def crawl(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_docs")


def crawl_keys(spark: SparkSession, root: str) -> DataFrame:
    """The crawl's keys and order, with the lengths of the texts (null for null texts)."""
    return read_keyed(spark, root, "crawl_docs").select(
        *ROW_KEY,
        "doc_id",
        "source",
        "shard",
        "line_no",
        F.octet_length("text").alias("n_bytes"),
        F.length("text").alias("n_chars"),
    )


def with_text(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    """Add the texts of the crawl rows that ``keys`` names."""
    return keys.join(read_keyed(spark, root, "crawl_docs").select(*ROW_KEY, "text"), ROW_KEY)


def _pad_id(spark, root) -> int:
    return special_id(read_table(spark, root, "vocab"), PAD)


def number_rows(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based corpus position of every crawl row in (shard, line_no) order."""
    df = crawl(spark, root).select("doc_id", "shard", "line_no")
    return FD.number_corpus(df).select("pos", "doc_id", "shard", "line_no")


def read_source_split(spark: SparkSession, root: str, split: str = "crawl_2023_06") -> DataFrame:
    """One source collection of the crawl, positioned in file order."""
    keys = crawl_keys(spark, root).filter(F.col("source") == split).select(*ROW_KEY, "doc_id", "shard", "line_no")
    return with_text(spark, root, FD.number_corpus(keys)).select("pos", "doc_id", "shard", "line_no", "text")


def shuffle_corpus(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A reproducible permutation of the crawl keyed by MD5("seed:doc_id")."""
    keys = crawl_keys(spark, root).select(*ROW_KEY, "doc_id")
    return with_text(spark, root, FD.shuffle_positions(keys, seed)).select("pos", "doc_id", "text")


def _sharded(spark, root, world_size):
    return FD.assign_shards(FD.number_corpus(crawl_keys(spark, root)), world_size, text="n_bytes")


def assign_shards(spark: SparkSession, root: str, world_size: int = 4) -> DataFrame:
    """Round-robin ranks by corpus position; rows with null text dropped afterwards."""
    return with_text(spark, root, _sharded(spark, root, world_size)).select("pos", "rank", "doc_id", "text")


def _batched(spark, root, world_size, batch_size):
    return FD.assign_batches(_sharded(spark, root, world_size), batch_size)


BATCH_COLUMNS = ["rank", "batch_id", "slot", "pos", "doc_id", "text"]


def assign_batches(spark: SparkSession, root: str, world_size: int = 4, batch_size: int = 16) -> DataFrame:
    """Each rank's consecutive records grouped into batches; the last may be short."""
    return with_text(spark, root, _batched(spark, root, world_size, batch_size)).select(*BATCH_COLUMNS)


def limit_epoch(
    spark: SparkSession, root: str, world_size: int = 4, batch_size: int = 16, steps: int = 10000, offset: int = 0
) -> DataFrame:
    """The batches of one epoch of every rank, as the trainer's steps limit cuts it."""
    epoch = FD.limit_epoch(_batched(spark, root, world_size, batch_size), steps, offset)
    return with_text(spark, root, epoch).select(*BATCH_COLUMNS)


def write_training_shards(spark: SparkSession, root: str, world_size: int = 4) -> DataFrame:
    """Write the sharded corpus as one folder per rank, rows in position order; read back."""
    df = with_text(spark, root, _sharded(spark, root, world_size)).select("rank", "pos", "doc_id", "text")
    return write_table(df, job_folder(spark, "training_shards", root, world_size=world_size), ["rank"], ["pos"])


def shard_balance_report(spark: SparkSession, root: str, world_size: int = 4, batch_size: int = 16) -> DataFrame:
    """Per rank: rows, empty rows, characters, longest text and batches; every rank listed."""
    sh = _sharded(spark, root, world_size)
    agg = sh.groupBy("rank").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("n_chars") == 0, 1)).alias("empty_rows"),
        F.sum(F.col("n_chars").cast("long")).alias("chars"),
        F.max(F.col("n_chars").cast("long")).alias("max_chars"),
    )
    ranks = spark.range(world_size).select(F.col("id").cast("int").alias("rank"))
    out = ranks.join(agg, "rank", "left")
    return out.select(
        "rank",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("empty_rows", F.lit(0)).alias("empty_rows"),
        F.coalesce("chars", F.lit(0)).alias("chars"),
        F.coalesce("max_chars", F.lit(0)).alias("max_chars"),
        F.ceil(F.coalesce("rows", F.lit(0)) / F.lit(batch_size)).cast("long").alias("batches"),
    )


def _mixed(spark, root, sources=MIX_SOURCES, probabilities=MIX_PROBABILITIES, seed=42):
    keys = crawl_keys(spark, root).filter(F.col("source").isin(list(sources)))
    sizes = {r["source"]: r["count"] for r in keys.groupBy("source").count().collect()}
    numbered = FD.number_corpus(keys, out="k", within=["source"])
    return FD.interleave(spark, numbered, sources, probabilities, seed, sizes=sizes)


def interleave_sources(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Mix three source collections by probabilities 0.2 / 0.3 / 0.5 until each was read."""
    return with_text(spark, root, _mixed(spark, root, seed=seed)).select("pos", "source", "repeat", "doc_id", "text")


def source_mix_report(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Per mixed source: requested probability, rows, slots drawn, realised share, largest
    repeat and distinct documents drawn."""
    mixed = _mixed(spark, root, seed=seed)
    per = mixed.groupBy("source").agg(
        F.count("*").alias("slots"),
        F.max("repeat").alias("max_repeat"),
        F.count_distinct("doc_id").alias("distinct_docs"),
    )
    rows = crawl(spark, root).filter(F.col("source").isin(MIX_SOURCES)).groupBy("source").agg(
        F.count("*").alias("source_rows")
    )
    probs = spark.createDataFrame(list(zip(MIX_SOURCES, MIX_PROBABILITIES)), "source string, probability double")
    total = F.sum("slots").over(Window.partitionBy())
    out = probs.join(rows, "source").join(per, "source")
    return out.select(
        "source",
        "probability",
        "source_rows",
        "slots",
        (F.col("slots") / total).alias("share"),
        F.col("max_repeat").cast("int").alias("max_repeat"),
        "distinct_docs",
    )


def _mixed_epoch(spark, root, world_size, batch_size, steps, seed):
    mixed = FD.assign_shards(_mixed(spark, root, seed=seed), world_size, text="n_bytes")
    return FD.limit_epoch(FD.assign_batches(mixed, batch_size), steps)


def mix_and_shard_feed(
    spark: SparkSession, root: str, world_size: int = 4, batch_size: int = 16, steps: int = 10000, seed: int = 42
) -> DataFrame:
    """Mixed slots dealt to ranks by slot position, empty records dropped, batched, cut."""
    epoch = _mixed_epoch(spark, root, world_size, batch_size, steps, seed)
    return with_text(spark, root, epoch).select("rank", "batch_id", "slot", "pos", "source", "repeat", "doc_id", "text")


def _endless_mix(spark, root, world_size, seed):
    keys = crawl_keys(spark, root).filter(F.col("source").isin(MIX_SOURCES))
    numbered = FD.number_corpus(keys, out="k", within=["source"]).checkpoint()
    return EndlessMix(spark, numbered, MIX_SOURCES, MIX_PROBABILITIES, world_size, seed)


def resume_training_feed(
    spark: SparkSession,
    root: str,
    start: int = 19500,
    end: int = 20000,
    world_size: int = 4,
    batch_size: int = 16,
    seed: int = 42,
) -> DataFrame:
    """The batches ``start <= batch_id < end`` of the mixed feed, for a run that goes on where it stopped.

    The feed is that of ``mix_and_shard_feed``, but each source begins again whenever it was read."""
    steps = _endless_mix(spark, root, world_size, seed).steps(start, end, batch_size)
    return with_text(spark, root, steps).select("rank", "batch_id", "slot", "pos", "source", "repeat", "doc_id", "text")


def trace_loss_breakdowns(
    spark: SparkSession,
    root: str,
    every: int = 100,
    steps: int = 10000,
    world_size: int = 4,
    batch_size: int = 16,
    seed: int = 42,
) -> DataFrame:
    """Documents that runs trained on in the ``every`` steps up to a loss that turned NaN or infinite.

    Per document: the breakdowns that it preceded, and how often it was drawn for them. Every epoch
    repeats the same ``steps`` batches. No texts are read."""
    logged = L.parse_training_log(read_table(spark, root, "run_logs"))
    broken = L.loss_breakdowns(logged).select(F.xxhash64("run_id", "line_no").alias("breakdown"), "step")
    first = F.greatest(F.col("step") - every + 1, F.lit(0))
    suspected = broken.select("breakdown", F.explode(F.sequence(first, "step")).alias("step"))
    suspected = suspected.groupBy("breakdown", F.pmod("step", F.lit(steps)).alias("batch_id")).agg(F.count("*").alias("times"))
    fed = _endless_mix(spark, root, world_size, seed).steps(0, steps, batch_size).select("batch_id", "doc_id", "source")
    # Documents of a batch first, so that a batch that many breakdowns share is not multiplied by its rows twice.
    fed = fed.groupBy("batch_id", "doc_id", "source").agg(F.count("*").alias("rows"))
    drawn = fed.join(suspected, "batch_id").groupBy("doc_id", "source", "breakdown").agg(
        F.sum(F.col("rows") * F.col("times")).alias("draws")
    )
    return drawn.groupBy("doc_id", "source").agg(F.count("*").alias("breakdowns"), F.sum("draws").alias("draws"))


def length_grouped_feed(
    spark: SparkSession,
    root: str,
    stretch: int = 6400,
    world_size: int = 4,
    batch_size: int = 16,
    max_len: int = 512,
    seed: int = 42,
) -> DataFrame:
    """Batches of texts of similar length, in reproducible random order, padded to their longest row.

    The shuffled corpus is cut into stretches. Each is sorted by token count and cut into training steps
    of one batch a rank, which are then shuffled within the stretch."""
    per_step = world_size * batch_size
    if stretch % per_step:
        raise ValueError("a stretch holds whole steps")
    voc = TK.load_vocabulary(read_table(spark, root, "vocab"), read_table(spark, root, "merges"))
    keys = crawl_keys(spark, root).where("n_bytes is not null").select(*ROW_KEY, "doc_id")
    shuffled = FD.shuffle_positions(keys, seed, out="p")
    texts = with_text(spark, root, shuffled).withColumn("ids", TK.bpe_ids_udf(spark, voc, max_len)(F.col("text")))
    rows = texts.select("p", "doc_id", "ids", F.size("ids").alias("n_real"), F.floor(F.col("p") / stretch).alias("s"))
    by_length = Window.partitionBy("s").orderBy("n_real", "p")
    rows = rows.withColumn("place", F.row_number().over(by_length) - 1)
    rows = rows.withColumn("g", F.floor(F.col("place") / per_step)).withColumn("of_step", F.pmod("place", F.lit(per_step)))
    # Only the last step of the last stretch can be short; it comes last.
    short = (F.col("g") + 1) * per_step > F.count("*").over(Window.partitionBy("s"))
    order = F.struct(short.alias("short"), draws.hash_key(seed, F.col("s"), F.col("g")).alias("draw"))
    turn = F.dense_rank().over(Window.partitionBy("s").orderBy("order")) - 1
    rows = rows.withColumn("order", order).withColumn("step", F.col("s") * (stretch // per_step) + turn)
    rows = rows.withColumn("rank", F.floor(F.col("of_step") / batch_size).cast("int"))
    # A stretch is in one task already, so its steps are padded there.
    width = F.max("n_real").over(Window.partitionBy("s", "step", "rank"))
    return rows.withColumn("width", width).select(
        "step",
        "rank",
        F.pmod("of_step", F.lit(batch_size)).cast("int").alias("slot"),
        "doc_id",
        "n_real",
        K.right_pad("ids", F.col("width"), voc.ids[PAD]).alias("ids"),
    )


def epoch_coverage_report(
    spark: SparkSession,
    root: str,
    world_size: int = 4,
    batch_size: int = 16,
    steps: int = 10000,
    max_len: int = 512,
    seed: int = 42,
) -> DataFrame:
    """Per mixed source: how many of its documents and BPE tokens an epoch trains on, as every epoch
    repeats the same batches. A copied document counts once, except in ``tokens_trained``."""
    voc = TK.load_vocabulary(read_table(spark, root, "vocab"), read_table(spark, root, "merges"))
    texts = read_keyed(spark, root, "crawl_docs").filter(F.col("source").isin(MIX_SOURCES) & F.col("text").isNotNull())
    lengths = texts.select(*ROW_KEY, "source", "doc_id", F.size(TK.bpe_ids_udf(spark, voc)(F.col("text"))).alias("n"))
    epoch = _mixed_epoch(spark, root, world_size, batch_size, steps, seed)
    drawn = epoch.groupBy(*ROW_KEY).agg(F.count("*").alias("slots"))
    per_doc = (
        lengths.join(drawn, ROW_KEY, "left")
        .groupBy("source", "doc_id")
        .agg(F.max("n").cast("long").alias("n"), F.coalesce(F.sum("slots"), F.lit(0)).alias("slots"))
        .withColumn("cut", F.least("n", F.lit(max_len)))
    )
    seen = F.col("slots") > 0
    per_source = per_doc.groupBy("source").agg(
        F.count("*").alias("docs"),
        F.count(F.when(seen, 1)).alias("docs_seen"),
        F.sum("n").alias("tokens"),
        F.sum(F.when(seen, F.col("cut")).otherwise(0)).alias("tokens_seen"),
        F.sum(F.col("cut") * F.col("slots")).alias("tokens_trained"),
    )
    sources = spark.createDataFrame([(s,) for s in MIX_SOURCES], "source string")
    return sources.join(per_source, "source", "left").fillna(0).withColumn(
        "coverage", F.try_divide(F.col("tokens_seen").cast("double"), F.col("tokens").cast("double"))
    )


def tokenize_bytes(spark: SparkSession, root: str) -> DataFrame:
    """UTF-8 byte ids of every crawl text (the default tokenizer), with their count."""
    df = crawl(spark, root).filter(F.col("text").isNotNull())
    ids = df.select("doc_id", K.utf8_byte_ids("text").alias("ids"))
    return ids.select("doc_id", "ids", F.size("ids").alias("n_tokens"))


def pad_fixed(spark: SparkSession, root: str, max_len: int = 512) -> DataFrame:
    """Byte ids cut and right-padded with the [PAD] id to exactly ``max_len``."""
    pad = _pad_id(spark, root)
    df = crawl(spark, root).filter(F.col("text").isNotNull())
    cut = df.select("doc_id", K.utf8_byte_ids("text", max_len).alias("ids"))
    return cut.select("doc_id", K.right_pad("ids", max_len, pad).alias("ids"), F.size("ids").alias("n_real"))


def prepend_bos(spark: SparkSession, root: str) -> DataFrame:
    """Each prompt's byte ids after the [BOS] id; the text is not trimmed."""
    bos = special_id(read_table(spark, root, "vocab"), BOS)
    p = read_table(spark, root, "prompts")
    return p.select("prompt_id", F.array_prepend(K.utf8_byte_ids("text"), F.lit(bos)).alias("ids"))


def lookup_by_position(spark: SparkSession, root: str, positions=None, max_len: int = 512) -> DataFrame:
    """Padded byte ids of the records at the requested corpus positions (default: every
    multiple of 1000)."""
    pad = _pad_id(spark, root)
    numbered = FD.number_corpus(crawl_keys(spark, root))
    if positions is None:
        wanted = numbered.filter(F.pmod("pos", F.lit(1000)) == 0)
    else:
        req = spark.createDataFrame([(int(p),) for p in set(positions)], "pos long")
        wanted = numbered.join(req, "pos", "left_semi")
    ids = K.pad_fixed(K.utf8_byte_ids("text", max_len), max_len, pad)
    texts = with_text(spark, root, wanted)
    return texts.select("pos", "doc_id", F.when(F.col("text").isNotNull(), ids).alias("ids"))


def batch_lengths(spark, root, world_size=4, batch_size=16, max_len=512):
    """The batched keys with ``n_ids``, a row's byte ids up to ``max_len``, and ``width``, the most in its batch."""
    lengths = _batched(spark, root, world_size, batch_size).withColumn("n_ids", F.least("n_bytes", F.lit(max_len)))
    return lengths.withColumn("width", FD.batch_width("n_ids"))


def collated_bytes(spark, root, lengths, max_len=512):
    """Byte ids and masks of the rows in ``lengths``, padded to their batch's width."""
    ids = with_text(spark, root, lengths).withColumn("ids", K.utf8_byte_ids("text", max_len))
    return FD.pad_to_width(ids, "width", _pad_id(spark, root))


def _collated(spark, root):
    return collated_bytes(spark, root, batch_lengths(spark, root))


def collate_batches(spark: SparkSession, root: str) -> DataFrame:
    """Byte ids per batch padded to the batch's longest row, with attention masks."""
    return _collated(spark, root).select("rank", "batch_id", "slot", "doc_id", "ids", "mask")


def shift_targets(spark: SparkSession, root: str) -> DataFrame:
    """Input, target shifted by one and the padding mask of every collated row."""
    s = FD.shift_targets(_collated(spark, root))
    return s.select("rank", "batch_id", "slot", "doc_id", "input", "target", "pad_mask")


def flatten_targets(spark: SparkSession, root: str) -> DataFrame:
    """One row per training position whose target is not padding."""
    pad = _pad_id(spark, root)
    s = FD.shift_targets(_collated(spark, root)).select("rank", "batch_id", "slot", "doc_id", "input", "target", "pad_mask")
    return FD.flatten_targets(s, pad)


def token_budget_report(spark: SparkSession, root: str, batch_size: int = 16, max_len: int = 512, accum: int = 16) -> DataFrame:
    """Per rank and optimizer step (16 batches): batches, rows, real, padded and nominal tokens."""
    c = batch_lengths(spark, root, batch_size=batch_size, max_len=max_len)
    c = c.withColumn("opt_step", F.floor(F.col("batch_id") / accum).cast("long"))
    agg = c.groupBy("rank", "opt_step").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.count("*").alias("rows"),
        F.sum(F.col("n_ids").cast("long")).alias("real_tokens"),
        F.sum(F.col("width").cast("long")).alias("padded_tokens"),
    )
    return agg.withColumn("nominal_tokens", F.lit(accum * batch_size * max_len).cast("long"))


def padding_waste_report(spark: SparkSession, root: str, max_len: int = 512) -> DataFrame:
    """Per rank: tokens wasted by padding to the batch's longest row versus to ``max_len``."""
    c = batch_lengths(spark, root, max_len=max_len)
    agg = c.groupBy("rank").agg(
        F.count("*").alias("rows"),
        F.sum(F.col("n_ids").cast("long")).alias("real_tokens"),
        F.sum(F.col("width").cast("long")).alias("batch_padded"),
    )
    agg = agg.withColumn("fixed_padded", F.col("rows") * F.lit(max_len))
    return agg.select(
        "rank",
        "rows",
        "real_tokens",
        "batch_padded",
        "fixed_padded",
        (1 - F.try_divide(F.col("real_tokens").cast("double"), F.col("batch_padded").cast("double"))).alias("waste_batch"),
        (1 - F.try_divide(F.col("real_tokens").cast("double"), F.col("fixed_padded").cast("double"))).alias("waste_fixed"),
    )


def training_examples_export(spark: SparkSession, root: str, steps: int = 10000) -> DataFrame:
    """Write next-token examples of one epoch per rank, sorted by batch and slot; read back."""
    epoch = FD.limit_epoch(batch_lengths(spark, root), steps)
    s = FD.shift_targets(collated_bytes(spark, root, epoch))
    s = s.select("rank", "batch_id", "slot", "doc_id", "input", "target", "pad_mask")
    return write_table(s, job_folder(spark, "training_examples", root, steps=steps), ["rank"], ["batch_id", "slot"])


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what
# the jobs above return; the test suite compares each job with its statement.
_NUMBERED = """numbered AS (
  SELECT row_number() OVER (ORDER BY shard, line_no, doc_id) - 1 AS pos, * FROM crawl_docs)"""
_SHARDED = f"""{_NUMBERED},
sharded AS (SELECT pos, (pos % 4)::INT AS rank, doc_id, text FROM numbered WHERE text IS NOT NULL)"""
_BATCHED = f"""{_SHARDED},
batched AS (
  SELECT rank, ((row_number() OVER (PARTITION BY rank ORDER BY pos) - 1) // 16)::BIGINT AS batch_id,
         ((row_number() OVER (PARTITION BY rank ORDER BY pos) - 1) % 16)::INT AS slot, pos, doc_id, text
  FROM sharded)"""
_MIXED = """counts AS (
  SELECT count(*) FILTER (WHERE source = 'crawl_2023_06') AS n0,
         count(*) FILTER (WHERE source = 'crawl_2020_05') AS n1,
         count(*) FILTER (WHERE source = 'webtext_a') AS n2, count(*) * 20 AS nslots FROM crawl_docs),
src AS (
  SELECT source, row_number() OVER (PARTITION BY source ORDER BY shard, line_no, doc_id) - 1 AS k, doc_id, text
  FROM crawl_docs WHERE source IN ('crawl_2023_06', 'crawl_2020_05', 'webtext_a')),
draws AS (
  SELECT range AS pos, ('0x' || substr(md5('42:' || range), 1, 8))::UBIGINT / 4294967296.0 AS u
  FROM range((SELECT nslots FROM counts))),
slots AS (
  SELECT pos, CASE WHEN u < 0.2 THEN 0 WHEN u < 0.5 THEN 1 ELSE 2 END AS s FROM draws),
numbered_slots AS (
  SELECT pos, s, row_number() OVER (PARTITION BY s ORDER BY pos) - 1 AS j,
         CASE s WHEN 0 THEN n0 WHEN 1 THEN n1 ELSE n2 END AS n,
         CASE s WHEN 0 THEN 'crawl_2023_06' WHEN 1 THEN 'crawl_2020_05' ELSE 'webtext_a' END AS source
  FROM slots, counts),
cut AS (SELECT max(e) AS last FROM (SELECT s, min(pos) AS e FROM numbered_slots WHERE j = n - 1 GROUP BY s)),
mixed AS (
  SELECT ns.pos, ns.source, (ns.j // ns.n)::INT AS repeat, src.doc_id, src.text
  FROM numbered_slots ns JOIN src ON src.source = ns.source AND src.k = ns.j % ns.n
  WHERE ns.pos <= (SELECT last FROM cut))"""

NUMBER_ROWS_SQL = f"WITH {_NUMBERED} SELECT pos, doc_id, shard, line_no FROM numbered"
READ_SOURCE_SPLIT_SQL = """
SELECT row_number() OVER (ORDER BY shard, line_no, doc_id) - 1 AS pos, doc_id, shard, line_no, text
FROM crawl_docs WHERE source = 'crawl_2023_06'
"""
SHUFFLE_CORPUS_SQL = """
SELECT row_number() OVER (ORDER BY md5('42:' || doc_id)) - 1 AS pos, doc_id, text FROM crawl_docs
"""
ASSIGN_SHARDS_SQL = f"WITH {_SHARDED} SELECT pos, rank, doc_id, text FROM sharded"
ASSIGN_BATCHES_SQL = f"WITH {_BATCHED} SELECT * FROM batched"
LIMIT_EPOCH_SQL = f"WITH {_BATCHED} SELECT * FROM batched WHERE batch_id < 10000"
WRITE_TRAINING_SHARDS_SQL = f"WITH {_SHARDED} SELECT rank, pos, doc_id, text FROM sharded"
SHARD_BALANCE_REPORT_SQL = f"""
WITH {_SHARDED}
SELECT r.range::INT AS rank, count(s.pos) AS rows, count(*) FILTER (WHERE length(s.text) = 0) AS empty_rows,
  coalesce(sum(length(s.text)), 0) AS chars, coalesce(max(length(s.text)), 0)::BIGINT AS max_chars,
  ceil(count(s.pos) / 16)::BIGINT AS batches
FROM range(4) r LEFT JOIN sharded s ON s.rank = r.range GROUP BY r.range
"""
INTERLEAVE_SOURCES_SQL = f"WITH {_MIXED} SELECT pos, source, repeat, doc_id, text FROM mixed"
SOURCE_MIX_REPORT_SQL = f"""
WITH {_MIXED},
per AS (SELECT source, count(*) AS slots, max(repeat) AS max_repeat, count(DISTINCT doc_id) AS distinct_docs
        FROM mixed GROUP BY source),
probs AS (SELECT * FROM (VALUES ('crawl_2023_06', 0.2::DOUBLE), ('crawl_2020_05', 0.3), ('webtext_a', 0.5)) t(source, probability)),
rows_ AS (SELECT source, count(*) AS source_rows FROM crawl_docs GROUP BY source)
SELECT p.source, p.probability, r.source_rows, per.slots, per.slots / sum(per.slots) OVER () AS share,
       per.max_repeat, per.distinct_docs
FROM probs p JOIN rows_ r USING (source) JOIN per USING (source)
"""
MIX_AND_SHARD_FEED_SQL = f"""
WITH {_MIXED},
ranked AS (SELECT (pos % 4)::INT AS rank, * FROM mixed WHERE text IS NOT NULL),
batched AS (
  SELECT rank, ((row_number() OVER (PARTITION BY rank ORDER BY pos) - 1) // 16)::BIGINT AS batch_id,
         ((row_number() OVER (PARTITION BY rank ORDER BY pos) - 1) % 16)::INT AS slot,
         pos, source, repeat, doc_id, text FROM ranked)
SELECT * FROM batched WHERE batch_id < 10000
"""


def _bytes_sql(t: str, limit: str | None = None) -> str:
    n = f"strlen({t})" if limit is None else f"least(strlen({t}), {limit})"
    return f"list_transform(range({n}), lambda i: ('0x' || substr(hex(encode({t})), 2 * i + 1, 2))::INT)"


_PAD = "(SELECT token_id FROM vocab WHERE token = '[PAD]')"
_COLLATED = f"""{_BATCHED},
cut AS (SELECT *, {_bytes_sql('text', '512')} AS cids FROM batched),
sized AS (SELECT *, max(len(cids)) OVER (PARTITION BY rank, batch_id) AS L FROM cut),
collated AS (
  SELECT rank, batch_id, slot, doc_id,
         list_resize(cids, L, {_PAD}) AS ids,
         list_resize(list_transform(cids, lambda x: 1), L, 0) AS mask
  FROM sized),
shifted AS (
  SELECT rank, batch_id, slot, doc_id,
         CASE WHEN len(ids) <= 1 THEN []::INT[] ELSE ids[1:len(ids) - 1] END AS input,
         CASE WHEN len(ids) <= 1 THEN []::INT[] ELSE ids[2:len(ids)] END AS target,
         CASE WHEN len(ids) <= 1 THEN []::BOOLEAN[] ELSE list_transform(mask[1:len(mask) - 1], lambda m: m = 0) END AS pad_mask
  FROM collated)"""

TOKENIZE_BYTES_SQL = f"""
SELECT doc_id, {_bytes_sql('text')} AS ids, strlen(text)::INT AS n_tokens FROM crawl_docs WHERE text IS NOT NULL
"""
PAD_FIXED_SQL = f"""
WITH c AS (SELECT doc_id, {_bytes_sql('text', '512')} AS ids FROM crawl_docs WHERE text IS NOT NULL)
SELECT doc_id, list_resize(ids, 512, {_PAD}) AS ids, len(ids)::INT AS n_real
FROM c
"""
PREPEND_BOS_SQL = f"""
SELECT prompt_id, list_prepend((SELECT token_id FROM vocab WHERE token = '[BOS]'), {_bytes_sql('text')}) AS ids
FROM prompts
"""
LOOKUP_BY_POSITION_SQL = f"""
WITH {_NUMBERED}, c AS (SELECT pos, doc_id, text, {_bytes_sql('text', '512')} AS ids FROM numbered WHERE pos % 1000 = 0)
SELECT pos, doc_id,
  CASE WHEN text IS NULL THEN NULL ELSE list_resize(ids, 512, {_PAD}) END AS ids
FROM c
"""
COLLATE_BATCHES_SQL = f"WITH {_COLLATED} SELECT * FROM collated"
SHIFT_TARGETS_SQL = f"WITH {_COLLATED} SELECT * FROM shifted"
TRAINING_EXAMPLES_EXPORT_SQL = f"WITH {_COLLATED} SELECT * FROM shifted WHERE batch_id < 10000"
FLATTEN_TARGETS_SQL = f"""
WITH {_COLLATED},
pos AS (SELECT rank, batch_id, slot, doc_id, input, target, unnest(range(len(target))) AS p FROM shifted)
SELECT rank, batch_id, slot, doc_id, p::INT AS token_pos, input[p + 1] AS input_id, target[p + 1] AS target_id
FROM pos WHERE target[p + 1] <> {_PAD}
"""
TOKEN_BUDGET_REPORT_SQL = f"""
WITH {_COLLATED}
SELECT rank, (batch_id // 16)::BIGINT AS opt_step, count(DISTINCT batch_id) AS batches, count(*) AS rows,
       sum(list_sum(mask))::BIGINT AS real_tokens, sum(len(ids))::BIGINT AS padded_tokens, 131072::BIGINT AS nominal_tokens
FROM collated GROUP BY rank, batch_id // 16
"""
PADDING_WASTE_REPORT_SQL = f"""
WITH {_COLLATED},
a AS (SELECT rank, count(*) AS rows, sum(list_sum(mask))::BIGINT AS real_tokens, sum(len(ids))::BIGINT AS batch_padded
      FROM collated GROUP BY rank)
SELECT rank, rows, real_tokens, batch_padded, rows * 512 AS fixed_padded,
       1 - real_tokens / nullif(batch_padded, 0) AS waste_batch, 1 - real_tokens / nullif(rows * 512, 0) AS waste_fixed
FROM a
"""
STREAM_TOKENIZE_SHARDS_SQL = f"""
WITH c AS (SELECT doc_id, {_bytes_sql('text', '512')} AS ids FROM crawl_docs WHERE text IS NOT NULL)
SELECT doc_id, (doc_id % 4)::INT AS rank, list_resize(ids, 512, {_PAD}) AS ids, len(ids)::INT AS n_real FROM c
"""


def training_feed_export(
    spark: SparkSession,
    root: str,
    world_size: int = 4,
    batch_size: int = 16,
    steps: int = 10000,
    max_len: int = 512,
    seed: int = 42,
) -> DataFrame:
    """The whole training feed: mix the sources by weight, deal slots to ranks, drop empty
    records, batch, cut the epoch, tokenise with the BPE vocabulary, pad to each batch's
    longest row, shift into next-token examples, and write one folder per rank sorted by
    batch and slot. Returns the examples read back."""
    voc = TK.load_vocabulary(read_table(spark, root, "vocab"), read_table(spark, root, "merges"))
    pad = voc.ids[PAD]
    epoch = _mixed_epoch(spark, root, world_size, batch_size, steps, seed)
    # Only records that the epoch uses are encoded, and once each, however often the mix repeats them.
    texts = with_text(spark, root, epoch.select(*ROW_KEY).distinct())
    encoded = texts.select(*ROW_KEY, TK.bpe_ids_udf(spark, voc, max_len)(F.col("text")).alias("ids"))
    ids = epoch.join(encoded, ROW_KEY)
    shifted = FD.shift_targets(FD.collate(ids, pad, max_len))
    out = shifted.select("rank", "batch_id", "slot", "pos", "source", "repeat", "doc_id", "input", "target", "pad_mask")
    settings = dict(world_size=world_size, batch_size=batch_size, steps=steps, max_len=max_len, seed=seed)
    return write_table(out, job_folder(spark, "training_feed", root, **settings), ["rank"], ["batch_id", "slot"])


# The endless mix up to step 20,000, which takes fewer slots than this unless a seventh of all texts is null.
_ENDLESS = """sizes AS (SELECT source, count(*) AS n FROM crawl_docs GROUP BY source),
src AS (
  SELECT source, row_number() OVER (PARTITION BY source ORDER BY shard, line_no, doc_id) - 1 AS k, doc_id, rowid AS r,
         text IS NOT NULL AS filled
  FROM crawl WHERE source IN ('crawl_2023_06', 'crawl_2020_05', 'webtext_a')),
draws AS (SELECT range AS pos, ('0x' || substr(md5('42:' || range), 1, 8))::UBIGINT / 4294967296.0 AS u FROM range(1500000)),
slots AS (
  SELECT pos, CASE WHEN u < 0.2 THEN 'crawl_2023_06' WHEN u < 0.5 THEN 'crawl_2020_05' ELSE 'webtext_a' END AS source FROM draws),
turns AS (SELECT pos, source, row_number() OVER (PARTITION BY source ORDER BY pos) - 1 AS j FROM slots),
filled AS (
  SELECT t.pos, (t.pos % 4)::INT AS rank, t.source, (t.j // n)::INT AS repeat, src.doc_id, src.r
  FROM turns t JOIN sizes USING (source) JOIN src ON src.source = t.source AND src.k = t.j % n WHERE src.filled),
fed AS (SELECT *, row_number() OVER (PARTITION BY rank ORDER BY pos) - 1 AS i FROM filled)"""
_WITH_ROWS = "crawl AS MATERIALIZED (SELECT row_number() OVER () AS rowid, * FROM crawl_docs)"
RESUME_TRAINING_FEED_SQL = f"""
WITH {_WITH_ROWS}, {_ENDLESS}
SELECT f.rank, (i // 16)::BIGINT AS batch_id, (i % 16)::INT AS slot, f.pos, f.source, f.repeat, f.doc_id, c.text
FROM fed f JOIN crawl c ON c.rowid = f.r WHERE i // 16 BETWEEN 19500 AND 19999
"""
TRACE_LOSS_BREAKDOWNS_SQL = f"""
WITH {_WITH_ROWS}, {_ENDLESS},
parsed AS ({PARSE_TRAINING_LOGS_SQL}),
ordered AS (SELECT *, lag(loss) OVER (PARTITION BY run_id ORDER BY line_no) AS before FROM parsed),
broken AS (
  SELECT run_id, line_no, step FROM ordered
  WHERE NOT isfinite(loss) AND (before IS NULL OR isfinite(before))),
suspected AS (SELECT run_id, line_no, unnest(range(greatest(step - 99, 0), step + 1)) % 10000 AS batch_id FROM broken)
SELECT doc_id, source, count(DISTINCT (run_id, line_no)) AS breakdowns, count(*) AS draws
FROM suspected s JOIN fed f ON f.i // 16 = s.batch_id GROUP BY doc_id, source
"""
