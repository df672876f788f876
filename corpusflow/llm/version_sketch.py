"""Text fingerprints that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table. Each distinct paragraph is hashed to a digest,
and the digest is added to one cell in each third of the table; a cell holds how many digests it
got and their exclusive or. Subtracting two tables cancels what the versions share. A cell left
with a single digest gives it away, which frees other cells, until all differing digests are
known. If cells remain, both versions are sketched again in a table four times as large.

Everything is a column expression: rows are independent and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells in each third of the smallest table, growth per retry, retries and rounds of recovery.
WIDTH, GROWTH, RETRIES, ROUNDS = 4, 4, 10, 12


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, working out ``value`` once."""
    return F.transform(F.array(value), use)[0]


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct non-empty lines of a text; none for a null text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line != "")
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(F.lit("paragraph"), line)))


def _proof(digest: Column) -> Column:
    return F.xxhash64(F.lit("proof"), digest)


def _spots(digest: Column, width: Column) -> Column:
    """The three cells of a digest."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), width, digest), width) + width * i for i in range(3)])


def _cell(n: Column, digest: Column, proof: Column) -> Column:
    return F.struct(n.cast("long").alias("n"), digest.alias("digest"), proof.alias("proof"))


def _add(cell: Column, entries: Column, spot: Column, sign: int) -> Column:
    """``cell`` with those ``entries`` (``n, digest, proof, spots``) added that belong at ``spot``."""
    mine = F.filter(entries, lambda e: F.array_contains(e["spots"], spot))
    return F.aggregate(mine, cell, lambda c, e: _cell(
        c["n"] + e["n"] * sign, c["digest"].bitwiseXOR(e["digest"]), c["proof"].bitwiseXOR(e["proof"])
    ))


def _entries(digests: Column, width: Column) -> Column:
    return F.transform(digests, lambda d: F.struct(
        F.lit(1).cast("long").alias("n"), d.alias("digest"), _proof(d).alias("proof"), _spots(d, width).alias("spots")
    ))


def _table(digests: Column, width: Column) -> Column:
    zero = F.lit(0).cast("long")
    return _let(_entries(digests, width), lambda entries: F.transform(
        F.sequence(zero, width * 3 - 1), lambda spot: _add(_cell(zero, zero, zero), entries, spot, 1)
    ))


def fingerprint(digests: Column) -> Column:
    """The smallest table as text: the count and hexadecimal content of each cell."""
    cells = _table(digests, F.lit(WIDTH).cast("long"))
    return F.array_join(F.transform(cells, lambda c: F.concat(c["n"].cast("string"), F.lit(":"), F.hex(c["digest"]))), " ")


def _recover(cells: Column, width: Column) -> Column:
    """Digests that a subtracted table gives away, with n = 1 or -1 for their side; null if some stay hidden."""
    nothing = F.filter(_entries(F.array(F.lit(0).cast("long")), width), lambda e: F.lit(False))

    def peel(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["proof"] == _proof(c["digest"])))
        found = F.array_distinct(F.transform(single, lambda c: F.struct(
            c["n"].alias("n"), c["digest"].alias("digest"), c["proof"].alias("proof"), _spots(c["digest"], width).alias("spots")
        )))
        rest = _let(found, lambda new: F.struct(
            F.transform(state["cells"], lambda c, i: _add(c, new, i.cast("long"), -1)).alias("cells"),
            F.concat(state["found"], new).alias("found"),
        ))
        return F.when(F.size(single) > 0, rest).otherwise(state)

    start = F.struct(cells.alias("cells"), nothing.alias("found"))
    empty = lambda s: ~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["digest"] != 0) | (c["proof"] != 0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, peel, lambda s: F.when(empty(s), F.transform(
        s["found"], lambda e: F.struct(e["n"].alias("n"), e["digest"].alias("digest"))
    )))


def differing_digests(old: Column, new: Column) -> Column:
    """Paragraph digests of one version only: an array of ``n`` (1: old, -1: new) and ``digest``."""

    def attempt(width: Column) -> Column:
        cells = F.zip_with(_table(old, width), _table(new, width), lambda a, b: _cell(
            a["n"] - b["n"], a["digest"].bitwiseXOR(b["digest"]), a["proof"].bitwiseXOR(b["proof"])
        ))
        return _recover(cells, width)

    widths = F.array(*[F.lit(WIDTH * GROWTH**i).cast("long") for i in range(RETRIES)])
    unknown = F.lit(None).cast("array<struct<n:bigint,digest:bigint>>")
    return F.aggregate(widths, unknown, lambda known, width: F.when(known.isNotNull(), known).otherwise(attempt(width)))


def likeness(old: Column, new: Column, differing: Column) -> Column:
    """Shared paragraphs as a part of all distinct paragraphs of both versions; 1 if there are none."""
    both = F.size(old) + F.size(new)
    return F.when(both == 0, 1.0).otherwise((both - F.size(differing)) / (both + F.size(differing)))


def compare_versions(df: DataFrame, old_col: str, new_col: str, *, prefix: str = "") -> DataFrame:
    """Add ``old_fingerprint, new_fingerprint, differing`` and ``likeness`` of two text columns.

    ``prefix`` goes before the new names. Null and empty texts have no paragraphs; two of them
    are alike. Repeated paragraphs count once. Equal texts have equal fingerprints and likeness 1.
    """
    own = [F.col(f"`{c}`") for c in df.columns]
    digests = df.select(*own, paragraph_digests(F.col(old_col)).alias("_old"), paragraph_digests(F.col(new_col)).alias("_new"))
    compared = digests.withColumn("_differing", differing_digests(F.col("_old"), F.col("_new")))
    return compared.select(
        *own,
        fingerprint(F.col("_old")).alias(f"{prefix}old_fingerprint"), fingerprint(F.col("_new")).alias(f"{prefix}new_fingerprint"),
        F.col("_differing").alias(f"{prefix}differing"),
        likeness(F.col("_old"), F.col("_new"), F.col("_differing")).alias(f"{prefix}likeness"),
    )
