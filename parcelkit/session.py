"""Session-level helpers: job settings, the shared work folder, shipping the package.

Intermediate tables (staged outcomes, stream checkpoints, report outputs) go to
a folder under the cluster's shared ``spark.checkpoint.dir`` so that every
executor can read them and lineage can be cut by writing, which survives lost
executors. Only a local-mode session without that setting gets a folder of its
own.
"""

from __future__ import annotations

import io
import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TASKS_PER_CORE = 4

_lock = threading.Lock()
_shipped: set[str] = set()


def tune(spark: SparkSession) -> SparkSession:
    """Apply the settings the parcel jobs rely on.

    Adaptive execution re-plans joins at run time and splits skewed join
    partitions (one utility parcel-year may hold a large share of all listing
    lines). Arrow batches are kept small because one detail page can be tens of
    kilobytes of HTML.
    """
    conf = spark.conf
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
    ship_package(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh folder of its own; on a cluster the setting is
    required, since a machine-local folder is not visible to other executors.
    """
    with _lock:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            root = spark.sparkContext.getCheckpointDir()
        if root:
            return root
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; parcelkit needs a folder shared "
                "by all executors for staged tables and stream checkpoints"
            )
        root = tempfile.mkdtemp(prefix="parcelkit-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/parcelkit/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files, so nothing before them runs again, also after a lost executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Files read by jobs that run inside come in a few splits per core.

    By default there are hardly more splits than cores, so that a second round of heavy tasks keeps
    one or two cores busy while the others wait.
    """
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def ship_package(spark: SparkSession) -> None:
    """Make ``parcelkit`` importable on the executors' Python workers (once per context).

    The package is zipped in memory and staged in the shared work folder, from
    where Spark distributes it to every executor.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        _shipped.add(key)
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in dirpath:
                continue
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{new_work_dir(spark, 'pyfiles')}/parcelkit.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    try:
        stream.write(bytearray(buf.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
