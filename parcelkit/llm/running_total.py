"""Running totals within groups, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame, group: list[str], bucket: str, order: list[str], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's earlier rows, in bucket and row order.

    ``bucket`` is a number that rises with the order and cuts each group into parts
    of bounded size. A part is summed where its rows lie; only the parts' sums are
    added up per group. Rows with equal order columns are taken in any order.
    """
    parts = df.groupBy(*group, bucket).agg(F.sum(value).alias("_part_sum"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *[F.col(c).alias(f"_{c}") for c in [*group, bucket]],
        F.coalesce(F.sum("_part_sum").over(before), F.lit(0)).alias("_part_start"),
    )
    within = (
        Window.partitionBy(*group, bucket)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = df.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    on = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, bucket]]
    return (
        local.join(parts, on, "inner")
        .withColumn(name, (F.col("_part_start") + F.col("_local")).cast("long"))
        .select(*df.columns, name)
    )
