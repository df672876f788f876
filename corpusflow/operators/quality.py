"""Cleaning and the training gate as DataFrame operators.

Every operator keeps the caller's other columns and works on the column named ``col``.
Filters are written against the stored text so that they push into the scan's projection
without copying the normalising regex into the predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions import text as T


def bind(df: DataFrame, col: str, expr) -> DataFrame:
    """Replace/add ``col`` with ``expr`` evaluated exactly once per row.

    Catalyst inlines a projected expression into every later predicate and expression that
    uses it; for the normalising regex that meant five evaluations per row in the gate.
    Producing the value through a one-element ``explode`` makes it a generator output, which
    the optimizer neither inlines nor pushes predicates across.
    """
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(F.array(expr)).alias(col))


def normalize_text(df: DataFrame, col: str = "text") -> DataFrame:
    """Trim and collapse whitespace runs to one space; null stays null."""
    return df.withColumn(col, T.normalize_whitespace(col))


def drop_empty(df: DataFrame, col: str = "text") -> DataFrame:
    """Keep rows whose text is non-null and non-empty after normalising, and normalise it.

    "Non-empty after normalising" is tested as "holds a non-whitespace character", which is
    equivalent and much cheaper than normalising inside the predicate.
    """
    kept = df.filter(F.col(col).isNotNull() & F.col(col).rlike(T.NON_WHITESPACE))
    return bind(kept, col, T.normalize_whitespace(col))


def filter_min_length(df: DataFrame, n: int = T.MIN_CHARS, col: str = "text") -> DataFrame:
    """Keep texts of at least ``n`` code points (inclusive)."""
    return df.filter(F.length(col) >= n)


def filter_markup(df: DataFrame, col: str = "text") -> DataFrame:
    """Drop texts holding an html tag, an http(s) link or a one-line brace group."""
    return df.filter(F.col(col).isNotNull() & ~T.has_markup(col))


def filter_ascii_ratio(
    df: DataFrame, min_ratio: float = T.MIN_ASCII_RATIO, col: str = "text"
) -> DataFrame:
    """Keep non-empty texts whose share of ASCII code points is at least ``min_ratio``.

    Adds ``ascii_ratio``.
    """
    rated = df.filter(F.length(col) > 0).withColumn("ascii_ratio", T.ascii_ratio(col))
    return rated.filter(F.col("ascii_ratio") >= F.lit(min_ratio))


def with_verdict(
    df: DataFrame,
    col: str = "text",
    out: str = "verdict",
    min_chars: int = T.MIN_CHARS,
    min_ratio: float = T.MIN_ASCII_RATIO,
) -> DataFrame:
    """Add the gate's verdict: 'keep', 'too_short', 'markup' or 'non_ascii' (first failure)."""
    return df.withColumn(out, T.gate_verdict(col, min_chars, min_ratio))


def clean_and_gate(df: DataFrame, col: str = "text") -> DataFrame:
    """Normalise, drop empties and keep only rows the gate passes (verdict 'keep')."""
    gated = bind(drop_empty(df, col), "__verdict", T.gate_verdict(col))
    return gated.filter(F.col("__verdict") == T.KEEP).drop("__verdict")
