"""Reading corpus files straight from storage paths.

These readers turn files into the same row shapes as the upload tables, so every parser
and cleaning job applies unchanged:

* JSON Lines are read with the text source, which splits large files across tasks. An index of
  the lines in each split gives every line its number in the file; the lines stay in their tasks
  (:mod:`corpusflow.operators.in_place`).
* CSV, whole-file JSON and plain text cannot be split inside a file; they are read one file
  per row (``wholetext``) and parsed in parallel across files.

``load_corpus`` picks the reader by suffix, case-sensitively, and ignores other suffixes. All
files of one kind are read by one job, however many paths are given. Paths name single files
and are taken literally: spaces, brackets and stars mean themselves.
The text source skips a UTF-8 byte-order mark at the start of a file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import text as T
from corpusflow.operators import in_place as I
from corpusflow.operators.positions import dense_positions
from corpusflow.sources import files as FS
from corpusflow.sources import jsonl as J
from corpusflow.sources.sinks import write_table
from corpusflow.workspace import checkpoint_root

# What a task reads of a file in one go.
SPLIT = ["split_start", "split_length"]


def _as_list(paths: str | Sequence[str]) -> list[str]:
    # A single string is one path, not a sequence of one-character paths.
    return [paths] if isinstance(paths, str) else list(paths)


def _locate(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Each path's full address as Spark reports it; raises ``FileNotFoundError`` for a missing file."""
    sc = spark.sparkContext
    found = {}
    for p in paths:
        hp = sc._jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(sc._jsc.hadoopConfiguration())
        if not fs.exists(hp):
            raise FileNotFoundError(p)
        found[p] = fs.makeQualified(hp).toUri().toString().replace(":///", ":/")
    return found


def _read_text(spark: SparkSession, paths: Sequence[str], **options) -> DataFrame:
    """The files' text with ``file``, the path as it was given."""
    located = _locate(spark, paths)
    given = spark.createDataFrame([(u, p) for p, u in located.items()], "address string, file string")
    literal = [re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in located]
    text = spark.read.text(literal, **options).select(
        F.replace(F.col("_metadata.file_path"), F.lit(":///"), F.lit(":/")).alias("address"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_block_length").alias("split_length"),
        "value",
    )
    # The list of paths comes from the caller's memory, so it can be broadcast.
    return text.join(F.broadcast(given), "address").drop("address")


def _numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The files' lines with ``file, line_no, line`` and their split."""
    raw = _read_text(spark, paths).withColumnRenamed("value", "line")
    piece = ["file", *SPLIT]
    counts = raw.groupBy(*piece).agg(F.count("*").alias("n"))
    starts = I.piece_starts(counts, ["split_start"], ["file"]).drop("n")
    return I.number_rows(raw, starts, piece, "line_no")


def jsonl_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(file, line_no, line): every physical line of the JSONL files, blank ones included."""
    return _numbered_lines(spark, _as_list(paths)).select("file", "line_no", "line")


def whole_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(file_id, path, body): one row per file, ``file_id`` the file's rank in path order."""
    files = _read_text(spark, _as_list(paths), wholetext=True).select(
        F.col("file").alias("path"), F.col("value").alias("body")
    )
    return dense_positions(files, ["path"], out="file_id").select("file_id", "path", "body")


def read_jsonl(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Text of each JSONL object line with a non-empty string ``text``, as written."""
    return J.object_text(jsonl_lines(spark, paths)).select("file", "line_no", "text")


def read_table_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Non-null ``text`` values of CSV and JSON files, with a ``set_aside`` reason (and no
    records) for files that have no ``text`` column."""
    return FS.parse_table_files(whole_files(spark, paths))


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One document per non-blank line of plain-text files, trimmed at both ends."""
    files = whole_files(spark, paths)
    return FS.text_lines(files, suffix="").join(files.select("file_id", "path"), "file_id")


def load_corpus(
    spark: SparkSession, paths: str | Sequence[str], on_missing_text: str = "raise", set_aside_to: str | None = None
) -> DataFrame:
    """One cleaned corpus from JSONL, JSON and CSV files: normalised, empty texts dropped,
    concatenated in argument order, then file order: (pos, path, record_no, text). A path given
    twice is read twice.

    A missing path raises ``FileNotFoundError``. A JSON or CSV file without a ``text``
    column raises ``ValueError`` (``on_missing_text="raise"``) or is skipped (``"skip"``). The files
    set aside are written, with their reasons, as a table under ``set_aside_to`` if that is given.
    """
    paths = _as_list(paths)
    _locate(spark, paths)
    lines = [p for p in paths if p.endswith(".jsonl")]
    tables = [p for p in paths if p.endswith((".json", ".csv"))]
    columns = ["path", *SPLIT, "record_no", "text", "set_aside"]
    records = spark.createDataFrame([], "path string, split_start long, split_length long, record_no long, text string, set_aside string")
    if lines:
        read = J.object_text(_numbered_lines(spark, lines)).withColumn("set_aside", F.lit(None).cast("string"))
        records = records.union(read.withColumnsRenamed({"file": "path", "line_no": "record_no"}).select(*columns))
    if tables:
        # A whole file is read in one piece, so its path alone tells it apart.
        files = _read_text(spark, tables, wholetext=True).select(F.lit(0).alias("file_id"), F.col("file").alias("path"), F.col("value").alias("body"))
        parsed = FS.parse_table_files(files).withColumns({c: F.lit(0).cast("long") for c in SPLIT})
        records = records.union(parsed.select(*columns))
    clean = records.where(F.col("set_aside").isNotNull() | F.col("text").rlike(T.NON_WHITESPACE))

    # Only counts and reasons are kept of the first reading; the second one numbers the texts in place.
    checkpoint_root(spark)
    index = clean.groupBy("path", *SPLIT).agg(F.count("text").alias("n"), F.max("set_aside").alias("reason")).checkpoint()
    aside = index.where(F.col("reason").isNotNull()).select("path", "reason")
    if set_aside_to is not None:
        write_table(aside, set_aside_to)
    if on_missing_text == "raise" and (bad := aside.first()) is not None:
        raise ValueError(f"{bad['path']}: {bad['reason']}")
    order = spark.createDataFrame(list(enumerate(paths)), "arg_no long, path string")
    starts = I.piece_starts(index.join(F.broadcast(order), "path"), ["arg_no", "split_start"])
    kept = clean.where(F.col("text").isNotNull())
    numbered = I.number_rows(kept, starts.select("path", *SPLIT, "start"), ["path", *SPLIT], "pos")
    return numbered.select("pos", "path", "record_no", T.normalize_whitespace("text").alias("text"))
