"""Written tables: a path holds exactly the last complete write."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import PySparkException

from corpusflow.plans import crawl_text, feed
from corpusflow.sources import sinks
from corpusflow.workspace import job_folder
from tests.conftest import rows


def test_a_rewrite_replaces_the_table_and_leaves_readers_alone(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        sinks.read_written(spark, path)
    sinks.write_table(spark.range(3).selectExpr("id", "'007' as kind"), path, ["kind"])
    reader = sinks.read_written(spark, path)
    sinks.write_table(spark.range(5, 7).selectExpr("id", "'008' as kind"), path, ["kind"])
    assert rows(reader) == [(0, "007"), (1, "007"), (2, "007")]
    assert rows(sinks.read_written(spark, path)) == [(5, "008"), (6, "008")]
    sinks.write_table(spark.range(0).selectExpr("id", "'' as kind"), path, ["kind"])
    assert rows(sinks.read_written(spark, path)) == []


def test_parts_are_added_and_replaced(spark, tmp_path):
    path = str(tmp_path / "table")
    for part, n in [("a", 1), ("b", 2), ("empty", 0), ("a", 3)]:
        sinks.write_part(spark.range(n).selectExpr("id", f"'{part}' as part"), path, part, ["part"])
    assert sinks.written_parts(spark, path) == ["a", "b", "empty"]
    assert rows(sinks.read_written(spark, path)) == [(0, "a"), (0, "b"), (1, "a"), (1, "b"), (2, "a")]
    assert rows(sinks.read_written(spark, path, ["b"])) == [(0, "b"), (1, "b")]
    assert rows(sinks.read_written(spark, path, ["empty"])) == []


def test_a_failed_write_keeps_the_last_version(spark, tmp_path):
    path = str(tmp_path / "table")
    sinks.write_table(spark.range(3), path)
    with pytest.raises(PySparkException):
        broken = spark.range(100).selectExpr("if(id = 99, raise_error('stopped'), id) as id")
        sinks.write_table(broken, path)
    assert rows(sinks.read_written(spark, path)) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("job,name,settings", [
    (crawl_text.write_corpus_table, "corpus_table", {}),
    (feed.write_training_shards, "training_shards", {"world_size": 4}),
    (feed.training_examples_export, "training_examples", {"steps": 10000}),
])
def test_a_rerun_of_a_job_replaces_its_table(spark, data_dir, job, name, settings):
    root = f"{data_dir}/sf0.001"
    job(spark, root)
    want = job(spark, root)
    found = sinks.read_written(spark, job_folder(spark, name, root, **settings))
    assert found.count() == want.count() > 0
    assert found.exceptAll(want).isEmpty()


def test_publishing_a_month_again_adds_nothing(spark, data_dir, tmp_path):
    root, path = f"{data_dir}/sf0.001", str(tmp_path / "corpus")
    months = [datetime.date(2023, m, 1) for m in (1, 2, 3)]
    for month in [*months, months[1]]:
        crawl_text.publish_corpus_month(spark, root, path, month)
    published = sinks.read_written(spark, path)
    crawl = crawl_text.crawl(spark, root).where("ingested_at < timestamp'2023-04-01 00:00:00Z' and ingested_at >= timestamp'2023-01-01 00:00:00Z'")
    want = crawl_text.write_corpus_table(spark, root).join(crawl.select("doc_id").distinct(), "doc_id", "left_semi")
    assert sorted(r["doc_id"] for r in published.collect()) == sorted(r["doc_id"] for r in want.collect())
