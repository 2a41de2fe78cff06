"""Counts of the distinct values of many columns: a state that can be merged and profiled.

Counting combines map-side, so a value in a third of all rows is one row per task. Counts
of separate sets of rows add up, so a growing table is profiled from the counts of what was
there before and the new rows alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_PER_E = 200  # buckets of values up to e times as large: neighbours in one differ by half a percent


def is_numeric(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, NUMERIC_TYPES)


def count_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """``pos, text, number, n``: how often each value occurs in the column at ``pos``; NULL isn't counted."""

    def cell(pos: int, column: str) -> Column:
        value = F.col(f"`{column}`")
        text, number = (F.lit(None), value) if is_numeric(df, column) else (value, F.lit(None))
        return F.struct(F.lit(pos).alias("pos"), text.cast("string").alias("text"), number.cast("double").alias("number"))

    cells = F.array(*(cell(i, c) for i, c in enumerate(columns)))
    present = df.select(F.explode(cells).alias("cell")).select("cell.*").where("text IS NOT NULL OR number IS NOT NULL")
    return present.groupBy("pos", "text", "number").agg(F.count(F.lit(1)).alias("n"))


def merge_counts(*counts: DataFrame) -> DataFrame:
    """The counts of all rows together."""
    keys = [c for c in counts[0].columns if c != "n"]
    return reduce(DataFrame.unionByName, counts).groupBy(*keys).agg(F.sum("n").alias("n"))


def _bucket(number: Column) -> Column:
    """Rises with ``number`` and puts only close numbers together."""
    size = F.rint((F.ln(F.abs(number)) + 746) * _PER_E) + 1
    return F.signum(number) * F.coalesce(size, F.lit(0.0))


def profile_counts(counts: DataFrame, keys: tuple[str, ...] = ("pos",)) -> DataFrame:
    """Per ``keys``: ``count``, for texts ``n_unique, top, freq``, for numbers ``mean, std, min``, quartiles and ``max``.

    ``counts`` is read several times, so it should be a written table. Quartiles are exact, by linear
    interpolation. The numbers are counted per bucket first, and only buckets that hold a needed rank
    are sorted, each in a task of its own.
    """
    keys = list(keys)
    n, number = F.col("n"), F.col("number")
    totals = counts.groupBy(*keys).agg(
        F.sum("n").alias("count"),
        F.nullif(F.count("text"), F.lit(0)).alias("n_unique"),
        F.min_by("text", F.struct(-n, "text")).alias("top"),
        F.max(F.when(F.col("text").isNotNull(), n)).alias("freq"),
        (F.sum(n * number) / F.sum("n")).alias("mean"),
        F.min("number").alias("min"),
        F.max("number").alias("max"),
    )
    # One row per column, so the totals may go to every task.
    numbers = counts.where("number IS NOT NULL").join(F.broadcast(totals.select(*keys, "count", "mean")), keys)
    numbers = numbers.withColumn("bucket", _bucket(number))

    every = Window.partitionBy(*keys)
    buckets = (
        numbers.groupBy(*keys, "count", "bucket")
        .agg(F.sum("n").alias("n_here"), F.sum(n * (number - F.col("mean")) ** 2).alias("squares"))
        .withColumn("before", F.sum("n_here").over(every.orderBy("bucket")) - F.col("n_here"))
        .withColumn("std", F.sqrt(F.sum("squares").over(every) / F.nullif(F.col("count") - 1, F.lit(0))))
    )

    def holds(rank: Column, first: str, size: str) -> Column:
        return (F.col(first) <= rank) & (rank < F.col(first) + F.col(size))

    ranks = {name: (F.col("count") - 1) * F.lit(q) for name, q in QUARTILES.items()}
    ends = [end(rank) for rank in ranks.values() for end in (F.floor, F.ceil)]
    needed = buckets.where(reduce(Column.__or__, (holds(rank, "before", "n_here") for rank in ends)))

    in_order = Window.partitionBy(*keys, "bucket").orderBy("number")
    placed = (
        numbers.drop("mean", "count")
        .join(F.broadcast(needed.drop("squares", "n_here")), [*keys, "bucket"])  # six buckets per column at most
        .withColumn("first", F.col("before") + F.sum("n").over(in_order) - n)
    )

    def quartile(name: str) -> Column:
        rank = ranks[name]
        low, high = (F.max(F.when(holds(end(rank), "first", "n"), number)) for end in (F.floor, F.ceil))
        return (low + (high - low) * F.first(rank - F.floor(rank))).alias(name)

    quartiles = placed.groupBy(*keys).agg(F.first("std").alias("std"), *(quartile(name) for name in QUARTILES))
    return totals.join(quartiles, keys, "left")
