"""Cleaning, gating and size reports over the crawl table ``crawl_docs``."""

from __future__ import annotations

import calendar
import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import text as T
from corpusflow.operators import quality as Q
from corpusflow.operators import reports as R
from corpusflow.operators.positions import spread_for_cpu
from corpusflow.sources.sinks import read_written, write_part, write_table
from corpusflow.workspace import job_folder, read_table


def crawl(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_docs")


def normalize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Every crawl row with its text trimmed and whitespace runs collapsed to one space."""
    return Q.normalize_text(crawl(spark, root).select("doc_id", "text"))


def drop_empty_text(spark: SparkSession, root: str) -> DataFrame:
    """Crawl rows whose normalised text is non-empty, with that text."""
    return Q.drop_empty(crawl(spark, root).select("doc_id", "text"))


def filter_min_length(spark: SparkSession, root: str, n: int = T.MIN_CHARS) -> DataFrame:
    """Crawl rows whose stored text has at least ``n`` code points (gate rule 1)."""
    return Q.filter_min_length(crawl(spark, root).select("doc_id", "text"), n)


def filter_markup(spark: SparkSession, root: str) -> DataFrame:
    """Crawl rows whose stored text has no html tag, web link or one-line brace group."""
    return Q.filter_markup(crawl(spark, root).select("doc_id", "text"))


def filter_ascii_ratio(
    spark: SparkSession, root: str, min_ratio: float = T.MIN_ASCII_RATIO
) -> DataFrame:
    """Crawl rows whose stored text is at least ``min_ratio`` ASCII, with the ratio."""
    return Q.filter_ascii_ratio(crawl(spark, root).select("doc_id", "text"), min_ratio)


def corpus_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The gate's verdict for every crawl row with text (stored text, not normalised)."""
    df = crawl(spark, root).filter(F.col("text").isNotNull()).select("doc_id", "source", "text")
    return Q.with_verdict(df).select("doc_id", "source", "verdict")


def quality_report_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Per declared language as stored: rows in, rows kept after normalising and gating,
    and their characters."""
    return R.kept_by(spread_for_cpu(crawl(spark, root).select("lang", "text")), "lang")


SWEEP_MIN_LENGTHS = (50, 100, 200, 400, 800)
SWEEP_MIN_RATIOS = (0.8, 0.9, 0.95, 0.99)


def gate_threshold_sweep(
    spark: SparkSession,
    root: str,
    min_lengths: tuple[int, ...] = SWEEP_MIN_LENGTHS,
    min_ratios: tuple[float, ...] = SWEEP_MIN_RATIOS,
) -> DataFrame:
    """Per declared language and gate setting: rows in, and rows and characters of normalised
    text kept, to choose the gate's minimum length and ASCII share before a training run."""
    return R.gate_sweep(spread_for_cpu(crawl(spark, root).select("lang", "text")), "lang", min_lengths, min_ratios)


def quality_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Per host: rows in and the gate's verdict counts on stored text, with the keep share."""
    return R.gate_counts(spread_for_cpu(crawl(spark, root).select("host", "text")), "host")


def quality_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per source and verdict of the normalised text: rows, characters, distinct docs."""
    return R.verdicts_by(spread_for_cpu(crawl(spark, root).select("source", "doc_id", "text")), "source")


def corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per source: rows, texts, distinct docs, characters, bytes and the longest text."""
    return R.corpus_stats(crawl(spark, root), "source")


def token_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per source: approximate byte-length percentiles and the share over 512 bytes."""
    return R.byte_length_quantiles(crawl(spark, root), "source")


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what
# the jobs above return; the test suite compares each job with its statement.
_WS = T.WHITESPACE
_NORM = f"regexp_replace(regexp_replace(text, '{_WS}+', ' ', 'g'), '^ | $', '', 'g')"
# The normalised ``text`` column as a DuckDB expression, for statements of other jobs.
NORMALIZED_TEXT_SQL = _NORM
_ASCII = "length(regexp_replace({t}, '[^\\x00-\\x7F]', '', 'g'))"
_MARKUP = T.MARKUP.replace("\\n", "\\n")


def _verdict_sql(t: str) -> str:
    return (
        f"CASE WHEN {t} IS NULL THEN NULL WHEN length({t}) < 200 THEN 'too_short' "
        f"WHEN regexp_matches({t}, '{_MARKUP}') THEN 'markup' "
        f"WHEN {_ASCII.format(t=t)} / length({t}) < 0.95 THEN 'non_ascii' ELSE 'keep' END"
    )


NORMALIZE_WHITESPACE_SQL = f"SELECT doc_id, {_NORM} AS text FROM crawl_docs"
DROP_EMPTY_TEXT_SQL = (
    f"SELECT doc_id, {_NORM} AS text FROM crawl_docs WHERE text IS NOT NULL AND length({_NORM}) > 0"
)
FILTER_MIN_LENGTH_SQL = "SELECT doc_id, text FROM crawl_docs WHERE length(text) >= 200"
FILTER_MARKUP_SQL = (
    f"SELECT doc_id, text FROM crawl_docs WHERE text IS NOT NULL AND NOT regexp_matches(text, '{_MARKUP}')"
)
FILTER_ASCII_RATIO_SQL = f"""
SELECT doc_id, text, {_ASCII.format(t='text')} / length(text) AS ascii_ratio
FROM crawl_docs WHERE length(text) > 0 AND {_ASCII.format(t='text')} / length(text) >= 0.95
"""
CORPUS_QUALITY_GATE_SQL = (
    f"SELECT doc_id, source, {_verdict_sql('text')} AS verdict FROM crawl_docs WHERE text IS NOT NULL"
)
QUALITY_REPORT_BY_LANG_SQL = f"""
WITH n AS (SELECT lang, {_NORM} AS t FROM crawl_docs),
     j AS (SELECT lang, t, (length(t) > 0 AND {_verdict_sql('t')} = 'keep') AS kept FROM n)
SELECT lang, count(*) AS docs_in, count(*) FILTER (WHERE kept) AS docs_kept,
       coalesce(sum(length(t)) FILTER (WHERE kept), 0) AS chars_kept
FROM j GROUP BY lang
"""
_SWEEP_GRID = (
    "(SELECT * FROM (VALUES "
    + ", ".join(f"({n})" for n in SWEEP_MIN_LENGTHS)
    + ") l(min_length), (VALUES "
    + ", ".join(f"({r}::DOUBLE)" for r in SWEEP_MIN_RATIOS)
    + ") r(min_ascii_ratio))"
)
GATE_THRESHOLD_SWEEP_SQL = f"""
WITH n AS (SELECT lang, {_NORM} AS t FROM crawl_docs),
f AS (SELECT lang, length(t) AS n, NOT regexp_matches(t, '{_MARKUP}') AS clean,
             {_ASCII.format(t='t')} / length(t) AS r FROM n),
k AS (SELECT f.lang, g.min_length, g.min_ascii_ratio,
             (n > 0 AND n >= g.min_length AND clean AND r >= g.min_ascii_ratio) AS kept, n
      FROM f, {_SWEEP_GRID} g)
SELECT lang, min_length, min_ascii_ratio, count(*) AS docs_in,
       count(*) FILTER (WHERE kept) AS docs_kept, coalesce(sum(n) FILTER (WHERE kept), 0) AS chars_kept
FROM k GROUP BY lang, min_length, min_ascii_ratio
"""
QUALITY_BY_HOST_SQL = f"""
WITH v AS (SELECT host, {_verdict_sql('text')} AS v FROM crawl_docs)
SELECT host, count(*) AS rows_in,
  count(*) FILTER (WHERE v = 'keep') AS keep, count(*) FILTER (WHERE v = 'too_short') AS too_short,
  count(*) FILTER (WHERE v = 'markup') AS markup, count(*) FILTER (WHERE v = 'non_ascii') AS non_ascii,
  (count(*) FILTER (WHERE v = 'keep'))::DOUBLE / count(*) AS keep_share
FROM v GROUP BY host
"""
QUALITY_BY_SOURCE_SQL = f"""
WITH n AS (SELECT source, doc_id, {_NORM} AS t FROM crawl_docs WHERE text IS NOT NULL),
     j AS (SELECT source, doc_id, t, {_verdict_sql('t')} AS verdict FROM n WHERE length(t) > 0)
SELECT source, verdict, count(*) AS docs, sum(length(t)) AS chars, count(DISTINCT doc_id) AS distinct_docs
FROM j GROUP BY source, verdict
"""
CORPUS_STATS_SQL = """
SELECT source, count(*) AS rows, count(text) AS texts, count(DISTINCT doc_id) AS distinct_docs,
  coalesce(sum(length(text)), 0) AS chars, coalesce(sum(strlen(text)), 0) AS bytes,
  max(length(text)) AS max_chars
FROM crawl_docs GROUP BY source
"""


def _gated_corpus(df: DataFrame) -> DataFrame:
    kept = Q.clean_and_gate(df.select("doc_id", "source", "shard", "line_no", "text"))
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def write_corpus_table(spark: SparkSession, root: str) -> DataFrame:
    """The normalised, gated crawl written as a table partitioned by source
    and read back."""
    return write_table(_gated_corpus(crawl(spark, root)), job_folder(spark, "corpus_table", root), ["source"])


def publish_corpus_month(spark: SparkSession, root: str, path: str, month: datetime.date) -> DataFrame:
    """Add the gated records ingested in one UTC month to the corpus published at ``path``.

    Returns the month's rows. Earlier months are not written again, and publishing a month a second
    time replaces its rows. Trainers read the path with ``sinks.read_written``.
    """
    following = (month.replace(day=1) + datetime.timedelta(days=32)).replace(day=1)
    start, end = (F.timestamp_seconds(F.lit(calendar.timegm(d.timetuple()))) for d in (month.replace(day=1), following))
    arrived = crawl(spark, root).where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))
    return write_part(_gated_corpus(arrived), path, f"{month:%Y-%m}", ["source"])


def publish_corpus_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Publish the corpus month by month at one path, and report what readers find after each step:
    per version and source, its rows, those new in that month, and characters."""
    path = job_folder(spark, "published_corpus", root)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    months = crawl(spark, root).select(F.trunc(day, "month").alias("month")).where("month is not null").distinct()
    versions = [r["month"] for r in months.orderBy("month").collect()]  # twelve a year
    reports = spark.createDataFrame([], "version string, source string, docs long, new_docs long, chars long")
    for i, month in enumerate(versions):
        new = publish_corpus_month(spark, root, path, month)
        # A run over a path that has later months already shows each version as it was.
        current = read_written(spark, path, [f"{m:%Y-%m}" for m in versions[: i + 1]])
        rows = current.groupBy("source").agg(F.count("*").alias("docs"), F.sum("n_chars").alias("chars"))
        rows = rows.join(new.groupBy("source").agg(F.count("*").alias("new_docs")), "source", "left").fillna(0, ["new_docs"])
        reports = reports.union(rows.select(F.lit(f"{month:%Y-%m}"), "source", "docs", "new_docs", "chars"))
    return reports


_KEPT = f"""kept AS (
  SELECT *, {_NORM} AS t FROM crawl_docs WHERE text IS NOT NULL),
gated AS (SELECT * FROM kept WHERE length(t) > 0 AND {_verdict_sql('t')} = 'keep')"""
WRITE_CORPUS_TABLE_SQL = f"""
WITH {_KEPT} SELECT doc_id, source, shard, line_no, t AS text, length(t)::BIGINT AS n_chars FROM gated
"""
STREAM_CLEAN_CORPUS_SQL = f"WITH {_KEPT} SELECT doc_id, source, t AS text, ingested_at FROM gated"
STREAM_SHARD_CORPUS_SQL = """
SELECT doc_id, (doc_id % 4)::INT AS rank, text FROM crawl_docs WHERE length(text) >= 200
"""
PUBLISH_CORPUS_MONTHLY_SQL = f"""
WITH m AS (SELECT *, strftime(ingested_at, '%Y-%m') AS month FROM crawl_docs),
n AS (SELECT source, month, {_NORM} AS t FROM m WHERE text IS NOT NULL),
g AS (SELECT source, month, length(t) AS chars FROM n WHERE length(t) > 0 AND {_verdict_sql('t')} = 'keep')
SELECT v.month AS version, g.source, count(*) AS docs, count(*) FILTER (WHERE g.month = v.month) AS new_docs,
       sum(g.chars)::BIGINT AS chars
FROM (SELECT DISTINCT month FROM m) v JOIN g ON g.month <= v.month GROUP BY v.month, g.source
"""
