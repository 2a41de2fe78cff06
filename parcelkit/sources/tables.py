"""Readers for the stored input tables, always with declared schemas.

Every reader takes the folder that holds the tables; a data team points it at
its warehouse location. Declared schemas keep Parquet column pruning and filter
pushdown intact and make a changed upstream type fail loudly instead of being
inferred differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelkit import schemas


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The parcel listing export: one row per exported line, raw text."""
    return spark.read.schema(schemas.LISTING).parquet(_path(folder, "parcel_listing"))


def files_of(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and time of change of every file under ``path``, on any file system Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(target, True)
    files = []
    while found.hasNext():
        file = found.next()
        files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(files))


def read_pages(spark: SparkSession, folder: str, table: str = "parcel_pages") -> DataFrame:
    """The archive of fetched parcel detail pages, one row per landed fetch."""
    return spark.read.schema(schemas.PAGES).parquet(_path(folder, table))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Record rows written as text by earlier runs."""
    return spark.read.schema(schemas.ARCHIVE).parquet(_path(folder, "record_archive"))


def read_townships(spark: SparkSession, folder: str) -> DataFrame:
    """The township code list (small, fixed size)."""
    return spark.read.schema(schemas.TOWNSHIPS).parquet(_path(folder, "townships"))


def write_by_year(records: DataFrame, path: str) -> None:
    """Write records with a folder per tax year; each task adds a file to the years that it holds."""
    records.write.partitionBy("year").parquet(path)


def read_by_year(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Records written by :func:`write_by_year`. A filter on ``year`` opens only those years' files."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
