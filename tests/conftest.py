"""Shared fixtures: one local Spark session, the test-data folder, and small made-up tables."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[8]")
        .appName("corpusflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpusflow-ckpt-"))
    yield s


@pytest.fixture
def tables(tmp_path):
    """Write made-up tables as ``<name>.parquet`` into a fresh folder and return it."""

    def write(**frames: pd.DataFrame) -> str:
        for name, pdf in frames.items():
            pdf.to_parquet(tmp_path / f"{name}.parquet", index=False)
        return str(tmp_path)

    return write


def rows(df, *cols):
    """Sorted list of tuples of a Spark DataFrame (optionally only some columns)."""
    sel = df.select(*cols) if cols else df

    def key(t):
        return tuple((x is None, "" if x is None else x) for x in t)

    return sorted((tuple(r) for r in sel.collect()), key=key)
