"""Consecutive slices of the worklist and per-slice progress.

The job processes the worklist in ten contiguous slices ending at
``floor(n * (i / 10))`` (double precision; for n = 90 the seventh cut is 62).
``ntile`` sizes buckets differently, so the cuts are computed from the row
count, which reaches each row as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def cut_points(n: int, parts: int = 10) -> list[int]:
    """Slice end positions for ``n`` rows, computed in double precision."""
    import math

    return [math.floor(n * (i / parts)) for i in range(1, parts + 1)]


def assign_batches(df: DataFrame, parts: int = 10, index_col: str = "row_idx") -> DataFrame:
    """Add ``slice`` (1..parts): row ``r`` is in slice ``i`` when ``cut_(i-1) <= r < cut_i``."""
    n = df.agg(F.count(F.lit(1)).cast("double")).scalar()
    passed = [
        F.when(F.col(index_col) >= F.floor(n * F.lit(i / parts)), 1).otherwise(0)
        for i in range(1, parts + 1)
    ]
    in_slice = F.lit(1)
    for p in passed:
        in_slice = in_slice + p
    return df.withColumn("slice", in_slice.cast("int"))


def slice_numbers(spark: SparkSession, parts: int = 10) -> DataFrame:
    schema = StructType([StructField("slice", IntegerType())])
    return spark.createDataFrame([(i,) for i in range(1, parts + 1)], schema)


def batch_progress(outcomes: DataFrame, parts: int = 10) -> DataFrame:
    """Processed, accepted and rejected rows per slice (all slices, zeros included), with running totals.

    ``outcomes`` carries ``slice`` and ``error`` (NULL when accepted). The
    per-slice table has ``parts`` rows, so the running sums are over a fixed,
    tiny table.
    """
    per = outcomes.groupBy("slice").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("error").isNull()).alias("accepted"),
        F.count_if(F.col("error").isNotNull()).alias("rejected"),
    )
    full = slice_numbers(outcomes.sparkSession, parts).join(per, "slice", "left").na.fill(
        0, ["processed", "accepted", "rejected"]
    )
    upto = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.select(
        "slice",
        *[F.col(c).cast("bigint").alias(c) for c in ("processed", "accepted", "rejected")],
        *[F.sum(c).over(upto).cast("bigint").alias(f"cum_{c}") for c in ("processed", "accepted", "rejected")],
    ).repartition(1).sortWithinPartitions("slice")
