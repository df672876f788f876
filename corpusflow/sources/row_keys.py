"""Keys that tell all rows of a table apart, equal rows too.

Jobs that order, mix or batch a corpus move only these keys and a few small columns, and fetch
the texts once at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.workspace import read_table

ROW_KEY = ["row_file", "row_no"]


def read_keyed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table with ``row_file`` (MD5 of the file's path) and ``row_no`` (the row's place in it)."""
    return read_table(spark, root, name).select(
        "*",
        F.unhex(F.md5(F.col("_metadata.file_path"))).alias("row_file"),
        F.col("_metadata.row_index").alias("row_no"),
    )
