"""Corpus-level reports: sizes, gate outcomes and length distributions.

All are grouped aggregations with map-side partial aggregation, so a hot host or source
is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions import text as T
from corpusflow.operators.quality import bind


def corpus_stats(df: DataFrame, by: str = "source") -> DataFrame:
    """Per group: rows, texts, distinct doc ids, characters, UTF-8 bytes, longest text."""
    return df.groupBy(by).agg(
        F.count("*").alias("rows"),
        F.count("text").alias("texts"),
        F.count_distinct("doc_id").alias("distinct_docs"),
        F.coalesce(F.sum(F.length("text").cast("long")), F.lit(0)).alias("chars"),
        F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0)).alias("bytes"),
        F.max(F.length("text").cast("long")).alias("max_chars"),
    )


def gate_counts(df: DataFrame, by: str) -> DataFrame:
    """Per group: all rows, rows per gate verdict on the stored text, and the keep share."""
    v = T.gate_verdict("text")
    counts = df.select(by, v.alias("v")).groupBy(by).agg(
        F.count("*").alias("rows_in"),
        *[F.count(F.when(F.col("v") == k, 1)).alias(k) for k in (T.KEEP, T.TOO_SHORT, T.MARKUP_VERDICT, T.NON_ASCII)],
    )
    return counts.withColumn("keep_share", F.col("keep") / F.col("rows_in"))


def kept_by(df: DataFrame, by: str) -> DataFrame:
    """Per group: rows in, rows whose normalised text the gate keeps, and their characters."""
    norm = bind(df.select(by, "text"), "t", T.normalize_whitespace("text")).drop("text")
    judged = bind(norm, "v", T.gate_verdict("t"))
    kept = (F.length("t") > 0) & (F.col("v") == T.KEEP)
    return judged.groupBy(by).agg(
        F.count("*").alias("docs_in"),
        F.count(F.when(kept, 1)).alias("docs_kept"),
        F.coalesce(F.sum(F.when(kept, F.length("t").cast("long"))), F.lit(0)).alias("chars_kept"),
    )


def verdicts_by(df: DataFrame, by: str) -> DataFrame:
    """Per (group, verdict on the normalised text) of non-empty texts: rows, characters and
    distinct doc ids."""
    norm = bind(
        df.filter(F.col("text").rlike(T.NON_WHITESPACE)).select(by, "doc_id", "text"),
        "t",
        T.normalize_whitespace("text"),
    ).drop("text")
    judged = norm.select(by, "doc_id", F.length("t").alias("n"), T.gate_verdict("t").alias("verdict"))
    return judged.groupBy(by, "verdict").agg(
        F.count("*").alias("docs"),
        F.sum(F.col("n").cast("long")).alias("chars"),
        F.count_distinct("doc_id").alias("distinct_docs"),
    )


def byte_length_quantiles(df: DataFrame, by: str = "source", accuracy: int = 10000) -> DataFrame:
    """Per group: rows with text, approximate p50/p90/p99 of UTF-8 length (rank error at most
    1/accuracy of the rows) and the exact share of rows longer than 512 bytes."""
    lens = df.filter(F.col("text").isNotNull()).select(by, F.octet_length("text").alias("n"))
    agg = lens.groupBy(by).agg(
        F.count("*").alias("rows"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.count(F.when(F.col("n") > 512, 1)).alias("over"),
    )
    return agg.select(
        by,
        "rows",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
        (F.col("over") / F.col("rows")).alias("share_over_512"),
    )


def gate_sweep(
    df: DataFrame,
    by: str,
    min_lengths: tuple[int, ...],
    min_ratios: tuple[float, ...],
) -> DataFrame:
    """Per group and gate setting (minimum length, minimum ASCII share): rows in, and the
    rows and characters of normalised text the gate would keep with that setting.

    Each row's length, ASCII share and markup flag are computed once; every setting is a
    conditional count and sum inside one aggregate (partial aggregation, one shuffle), and
    the wide result is unpivoted. No row is paired with the settings.
    """
    norm = bind(df.select(by, "text"), "t", T.normalize_whitespace("text")).drop("text")
    feats = norm.select(
        by, F.length("t").alias("n"), T.ascii_ratio("t").alias("r"), T.has_markup("t").alias("m")
    )
    settings = [(n, r) for n in min_lengths for r in min_ratios]
    aggs = [F.count("*").alias("docs_in")]
    for i, (n, r) in enumerate(settings):
        keep = (F.col("n") > 0) & (F.col("n") >= n) & ~F.col("m") & (F.col("r") >= F.lit(float(r)))
        aggs.append(F.count(F.when(keep, 1)).alias(f"__d{i}"))
        aggs.append(F.coalesce(F.sum(F.when(keep, F.col("n").cast("long"))), F.lit(0)).alias(f"__c{i}"))
    wide = feats.groupBy(by).agg(*aggs)
    per_setting = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(int(n)).alias("min_length"),
                    F.lit(float(r)).alias("min_ascii_ratio"),
                    F.col(f"__d{i}").alias("docs_kept"),
                    F.col(f"__c{i}").alias("chars_kept"),
                )
                for i, (n, r) in enumerate(settings)
            ]
        )
    )
    return wide.select(by, "docs_in", per_setting.alias("__s")).select(
        by, "__s.min_length", "__s.min_ascii_ratio", "docs_in", "__s.docs_kept", "__s.chars_kept"
    )
