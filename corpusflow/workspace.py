"""Where jobs keep durable intermediate output.

Jobs that write tables, stream sinks or lineage cuts put them under the shared folder the
cluster names in ``spark.checkpoint.dir``. The setting is read from the session. Only a
single-machine session without one gets a temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also made the context's checkpoint
    directory so ``DataFrame.checkpoint`` writes there.

    A cluster must name one (this raises otherwise). A single-machine ``local[...]`` session
    that names none gets a fresh temporary folder: there, every executor shares the local disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
        root = tempfile.mkdtemp(prefix="corpusflow-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str, **settings: object) -> str:
    """A stable folder for one job over the given inputs with the given settings: streams find their
    checkpoints there again, and tables are kept apart. Inputs named by a URI are taken as they are."""
    places = [i if ":/" in i else os.path.abspath(i) for i in inputs]
    parts = [*places, *(f"{k}={settings[k]!r}" for k in sorted(settings))]
    digest = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/corpusflow/{job}/{digest}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet input table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


_SHIPPED: set[str] = set()


def ensure_importable(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per application, so UDFs that refer
    to its classes can be unpickled on executors where it is not installed.

    The zip is written under the shared checkpoint folder, keyed by the package content.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in sorted(os.walk(pkg_dir)):
            for f in sorted(files):
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    arc = os.path.relpath(full, os.path.dirname(pkg_dir))
                    info = zipfile.ZipInfo(arc, date_time=(2020, 1, 1, 0, 0, 0))
                    with open(full, "rb") as fh:
                        zf.writestr(info, fh.read())
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:16]
    root = checkpoint_root(spark)
    target = f"{root}/corpusflow/code/corpusflow-{digest}.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        out = fs.create(hpath, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
