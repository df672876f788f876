"""Durable tables that are replaced in one step.

A table at a path is a set of named parts, each a folder of Parquet files that never changes. A small
version file lists the folders that make up the table. Writers first write their rows to a new folder
and then add the next version file; readers take the last one. So a path always holds the rows of the
last complete write, an interrupted one changes nothing, and whoever began to read an earlier version
goes on with its files. These stay until they are deleted by whoever runs the jobs.

Most tables have one part, which each write replaces (:func:`write_table`). A table that grows gets a
new part each time and keeps the others (:func:`write_part`); writing a part again replaces it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WHOLE = "all"


def _store(spark: SparkSession, path: str):
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(f"{path}/_versions")
    return place.getFileSystem(sc._jsc.hadoopConfiguration()), place, sc._jvm


def _last_version(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number and content of the table's last version; ``0, {}`` if nothing was written yet."""
    store, place, jvm = _store(spark, path)
    if not store.exists(place):
        return 0, {}
    names = [f.getPath().getName() for f in store.listStatus(place)]
    numbers = [int(n) for n in names if n.isdecimal()]
    if not numbers:
        return 0, {}
    source = store.open(jvm.org.apache.hadoop.fs.Path(place, f"{max(numbers):012d}"))
    try:
        return max(numbers), json.loads(jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
    finally:
        source.close()


def _commit(spark: SparkSession, path: str, part: str, folder: str, schema: StructType, replace_all: bool) -> None:
    """Add the version in which ``part`` is ``folder``, after any that others added meanwhile."""
    store, place, jvm = _store(spark, path)
    store.mkdirs(place)
    while True:
        number, last = _last_version(spark, path)
        parts = {} if replace_all else last.get("parts", {})
        content = {"schema": json.loads(schema.json()), "parts": {**parts, part: folder}}
        draft = jvm.org.apache.hadoop.fs.Path(place, f".{uuid.uuid4().hex}")
        out = store.create(draft, False)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        target = jvm.org.apache.hadoop.fs.Path(place, f"{number + 1:012d}")
        if not store.exists(target) and store.rename(draft, target):
            return
        store.delete(draft, False)


def _write(df: DataFrame, path: str, part: str, partition_by, sort_by, replace_all: bool) -> DataFrame:
    out = df
    if sort_by:
        keys = [*partition_by, *sort_by]
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    folder = f"written={uuid.uuid4().hex}"
    writer = out.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{folder}")
    _commit(df.sparkSession, path, part, folder, df.schema, replace_all)
    return _read(df.sparkSession, path, df.schema, [folder])


def _read(spark: SparkSession, path: str, schema: StructType, folders: Sequence[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    # With the written schema, as partition values such as 007 would come back as numbers.
    # Below one base, folders of any number are one table.
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*[f"{path}/{f}" for f in folders]).select(*schema.names)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Make ``df`` the whole table at ``path`` and return its rows as written.

    With ``sort_by``, rows are range-partitioned on (partition columns, sort columns) and
    sorted inside each task, so each partition folder holds files whose rows are in order
    and whose part numbers follow that order.
    """
    return _write(df, path, WHOLE, partition_by, sort_by, True)


def write_part(
    df: DataFrame,
    path: str,
    part: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Make ``df`` the part named ``part`` of the table at ``path``, keep its other parts, and return
    the part's rows as written. All parts have the same columns and partition columns."""
    return _write(df, path, part, partition_by, sort_by, False)


def written_parts(spark: SparkSession, path: str) -> list[str]:
    """Names of the parts of the table at ``path``; none before the first write."""
    return sorted(_last_version(spark, path)[1].get("parts", {}))


def read_written(spark: SparkSession, path: str, parts: Sequence[str] | None = None) -> DataFrame:
    """The table at ``path`` as of its last complete write, or only the named ``parts`` of it.

    The rows stay the same however often the table is replaced while they are read. Raises
    ``FileNotFoundError`` if nothing was written there.
    """
    _, last = _last_version(spark, path)
    if not last:
        raise FileNotFoundError(path)
    folders = [f for name, f in last["parts"].items() if parts is None or name in parts]
    return _read(spark, path, StructType.fromJson(last["schema"]), folders)
