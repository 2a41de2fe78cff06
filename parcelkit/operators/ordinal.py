"""Dense row positions without a global single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task.
Instead, rows are range-partitioned and sorted on the ordering key, each task
numbers its own rows, and a tiny per-partition count table (one row per shuffle
partition, so its size is bounded by configuration, not data) gives each
partition its starting offset. The partitioned rows are written first: the bounds of
a range partitioning come from a sample, so rows and counts must share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.session import stage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def dense_index(
    df: DataFrame,
    order_cols: list[str],
    name: str = "row_idx",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely so that the numbering is
    deterministic (and so identical when a lost task is recomputed).
    """
    n = _partitions(df, num_partitions)
    ranged = stage(
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_dx_id", F.monotonically_increasing_id())
        .withColumn("_dx_part", F.shiftright("_dx_id", _LOCAL_BITS))
        .withColumn("_dx_local", F.col("_dx_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))),
        "ordinal",
    )
    counts = ranged.groupBy("_dx_part").agg(F.count(F.lit(1)).alias("_dx_n"))
    before = Window.orderBy("_dx_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_dx_part", F.coalesce(F.sum("_dx_n").over(before), F.lit(0)).alias("_dx_off")
    )
    return (
        ranged.join(F.broadcast(offsets), "_dx_part")
        .withColumn(name, (F.col("_dx_off") + F.col("_dx_local")).cast("bigint"))
        .drop("_dx_id", "_dx_part", "_dx_local", "_dx_off")
    )
