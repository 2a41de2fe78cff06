"""A commit log of empty marker files in a shared folder.

A stage (a slice, a stream micro-batch) first writes its rows into a fresh
attempt folder, then creates ``_commits/<name>@<attempt>``. Readers only read
committed attempts, so an attempt cut short by a failure is never read and
nothing has to be deleted. Markers go through the Hadoop FileSystem API of
the session, so the folder may be on any shared file system; checking and
listing them costs no Spark job.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

SEP = "@"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def new_attempt() -> str:
    """An attempt id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def commit(spark: SparkSession, root: str, name: str, attempt: str) -> None:
    """Record that ``attempt`` of ``name`` is complete."""
    fs, p = _fs(spark, f"{root}/_commits/{name}{SEP}{attempt}")
    fs.create(p, False).close()


def committed(spark: SparkSession, root: str, prefix: str = "", latest: bool = False) -> dict[str, str]:
    """Committed names under ``root`` starting with ``prefix`` -> attempt.

    The earliest committed attempt of a name wins (a replayed stage writes the
    same rows), or the latest with ``latest=True`` (a rerun supersedes).
    """
    fs, p = _fs(spark, f"{root}/_commits")
    if not fs.exists(p):
        return {}
    out: dict[str, str] = {}
    for status in fs.listStatus(p):
        marker = status.getPath().getName()
        if SEP not in marker:
            continue
        name, attempt = marker.rsplit(SEP, 1)
        if not name.startswith(prefix):
            continue
        if name not in out or (attempt > out[name] if latest else attempt < out[name]):
            out[name] = attempt
    return out
