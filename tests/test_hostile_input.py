"""Late files, odd records and odd names must neither end a job nor lose rows. All input is made up."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest

from corpusflow.functions import logs
from corpusflow.sources.sinks import write_table
from corpusflow.streaming import jobs
from corpusflow.workspace import job_folder
from pyspark.sql import functions as F


def test_streams_read_late_files_of_folder_tables_and_honour_settings(spark, tmp_path):
    table = tmp_path / "crawl_docs.parquet"
    docs = spark.range(40).selectExpr("id as doc_id", "repeat('x', 300) as text")
    docs.repartition(4).write.parquet(str(table))
    late = time.time() - 60 * 86400
    os.utime(sorted(table.glob("part-*.parquet"))[0], (late, late))
    four = jobs.stream_shard_corpus(spark, str(tmp_path), world_size=4)
    two = jobs.stream_shard_corpus(spark, str(tmp_path), world_size=2)
    assert (four.count(), four.select("rank").distinct().count()) == (40, 4)
    assert (two.count(), two.select("rank").distinct().count()) == (40, 2)


def test_only_one_trailing_carriage_return_is_removed(spark):
    rows = spark.createDataFrame([("Tokens/step = 5\r",), ("Tokens/step = 5\r\r",)], "line string")
    known = logs.without_trailing_cr(F.col("line")).rlike(logs.TOKENS_LINE)
    assert [r[0] for r in rows.select(known).collect()] == [True, False]


def test_tables_come_back_with_their_types(spark, tmp_path):
    back = write_table(spark.createDataFrame([("007", 1)], "source string, n long"), str(tmp_path / "t"), ["source"])
    assert [tuple(r) for r in back.collect()] == [("007", 1)]


def test_job_folders_follow_uris_and_settings(spark, monkeypatch, tmp_path):
    here = job_folder(spark, "job", "s3a://bucket/tables", ranks=2)
    monkeypatch.chdir(tmp_path)
    assert job_folder(spark, "job", "s3a://bucket/tables", ranks=2) == here
    assert job_folder(spark, "job", "s3a://bucket/tables", ranks=4) != here
