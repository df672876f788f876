"""Streaming jobs equal their batch results, also after a restart from the checkpoint."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
import pytest

from corpusflow.plans.training_logs import STREAM_STALLED_RUNS_SQL
from corpusflow.sources import sinks
from corpusflow.streaming import jobs
from tests.conftest import rows
from tests.sql_compare import duck, normalized


def test_stream_shard_restart(spark, data_dir, tmp_path):
    src = pd.read_parquet(f"{data_dir}/sf0.01/crawl_docs.parquet")
    folder = tmp_path / "in"
    folder.mkdir()
    src.to_parquet(folder / "crawl_docs.parquet", index=False)
    first = rows(jobs.stream_shard_corpus(spark, str(folder)))
    again = rows(jobs.stream_shard_corpus(spark, str(folder)))
    expected = sorted((int(d), int(d) % 4, t) for d, t in zip(src.doc_id, src.text) if t is not None and len(t) >= 200)
    assert first == again == expected


def test_stream_picks_up_new_files(spark, data_dir, tmp_path):
    src = pd.read_parquet(f"{data_dir}/sf0.01/run_logs.parquet")
    folder = tmp_path / "logs"
    folder.mkdir()
    runs = sorted(src.run_id.unique())
    src[src.run_id.isin(runs[:2])].to_parquet(folder / "run_logs.parquet", index=False)
    part = rows(jobs.stream_log_summary(spark, str(folder)))
    assert {r[0] for r in part} <= set(runs[:2])
    src[~src.run_id.isin(runs[:2])].to_parquet(folder / "run_logs-0001.parquet", index=False)
    full = rows(jobs.stream_log_summary(spark, str(folder)))
    assert {r[0] for r in full} == set(src.run_id)
    assert rows(jobs.stream_log_summary(spark, str(folder))) == full


def test_stream_shard_files_arriving_one_by_one(spark, data_dir, tmp_path):
    src = pd.read_parquet(f"{data_dir}/sf0.01/crawl_docs.parquet")
    folder = tmp_path / "arriving"
    folder.mkdir()
    parts = [src.iloc[i::3] for i in range(3)]
    for i, part in enumerate(parts):
        name = "crawl_docs.parquet" if i == 0 else f"crawl_docs-{i:04d}.parquet"
        part.to_parquet(folder / name, index=False)
        got = rows(jobs.stream_shard_corpus(spark, str(folder)))
    expected = sorted((int(d), int(d) % 4, t) for d, t in zip(src.doc_id, src.text) if t is not None and len(t) >= 200)
    assert got == expected


def arrive(src: pd.DataFrame, folder, name: str, i: int) -> None:
    src.to_parquet(folder / (f"{name}-{i:04d}.parquet" if i else f"{name}.parquet"), index=False)


def test_training_batches_fill_up_as_records_arrive(spark, data_dir, tmp_path, monkeypatch):
    src = pd.read_parquet(f"{data_dir}/sf0.01/crawl_docs.parquet")
    written: dict = {}
    for i in range(3):
        arrive(src.iloc[i::3], tmp_path, "crawl_docs", i)
        if i == 1:  # stopped between the rows of a micro-batch and its counts
            def stop(df, path, part, *args, write=sinks.write_part):
                if path.endswith("dealt"):
                    raise RuntimeError("stopped")
                return write(df, path, part, *args)

            monkeypatch.setattr(jobs, "write_part", stop)
            with pytest.raises(Exception, match="stopped"):
                jobs.stream_training_batches(spark, str(tmp_path))
            monkeypatch.undo()
        got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in jobs.stream_training_batches(spark, str(tmp_path)).collect()}
        assert written.items() <= got.items()
        written = got
    assert jobs.stream_training_batches(spark, str(tmp_path)).count() == len(written)
    want = Counter((int(d) % 4, int(d), t) for d, t in zip(src.doc_id, src.text) if t is not None)
    assert Counter((rank, *row) for (rank, _, _), row in written.items()) == want
    per_rank = defaultdict(list)
    for rank, batch, slot in written:
        per_rank[rank].append(batch * 16 + slot)
    assert all(sorted(places) == list(range(len(places))) for places in per_rank.values())


def test_stalled_runs_with_late_and_repeated_lines(spark, data_dir, tmp_path):
    src = pd.read_parquet(f"{data_dir}/sf0.01/live_logs.parquet")
    start = pd.Timestamp("2023-05-01", tz="UTC")
    edge = pd.DataFrame([  # a made-up run with silences of exactly ten minutes and just over
        ("edge", i, start + pd.Timedelta(microseconds=us), start, "x") for i, us in enumerate([0, 600_000_000, 1_200_000_001])
    ], columns=src.columns)
    src = pd.concat([src, edge.astype(src.dtypes)])
    late = src.sample(frac=1, random_state=1)
    for i in range(3):
        arrive(late.iloc[i::3], tmp_path, "live_logs", i)
        got = jobs.stream_stalled_runs(spark, str(tmp_path))
        got = normalized(tuple(r) for r in got.collect())
    (tmp_path / "whole").mkdir()
    arrive(src, tmp_path / "whole", "live_logs", 0)
    _, want = duck(str(tmp_path / "whole"), STREAM_STALLED_RUNS_SQL)
    assert got == normalized(want)
    assert sum(r[0] == "edge" for r in got) == 2
