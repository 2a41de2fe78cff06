"""Column profiles, as the job reports after writing: counts, distinct values, top value, numeric statistics.

One row per input column, in input column order. Numeric columns (integer,
decimal, floating) get ``count, mean, std, min, p25, p50, p75, max``; other
columns get ``count, n_unique, top, freq`` (ties for the top value go to the
smallest value by code point). A column with no values gives ``count`` 0 and
NULL elsewhere.

Scale notes:

* everything comes from one count of the distinct values of all columns (see
  ``value_counts``), so the rows are read once and a value that holds a third
  of them is combined before the shuffle;
* :func:`profile` with ``approx=True`` uses ``percentile_approx`` for the
  quartiles, which keeps no distinct numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from parcelkit import schemas
from parcelkit.operators.value_counts import count_values, is_numeric, profile_counts
from parcelkit.session import stage

QUARTILES = (0.25, 0.5, 0.75)


def _positions(df: DataFrame, columns: list[str]) -> DataFrame:
    spark = df.sparkSession
    schema = StructType([StructField("pos", IntegerType()), StructField("column_name", StringType())])
    return spark.createDataFrame([(i, c) for i, c in enumerate(columns)], schema)


def _long(df: DataFrame, columns: list[tuple[int, str]], cast: str) -> DataFrame:
    """Unpivot ``columns`` to ``(pos, v)`` rows, NULL values dropped."""
    cells = F.array(
        *[F.struct(F.lit(i).alias("pos"), F.col(c).cast(cast).alias("v")) for i, c in columns]
    )
    return df.select(F.explode(cells).alias("e")).select("e.pos", "e.v").where(F.col("v").isNotNull())


def text_statistics(df: DataFrame, columns: list[tuple[int, str]]) -> DataFrame:
    """``pos, count, n_unique, top, freq`` of text columns (only columns with values)."""
    counts = _long(df, columns, "string").groupBy("pos", "v").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("pos").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("n_unique"),
        F.min_by("v", F.struct((-F.col("n")).alias("k"), F.col("v").alias("t"))).alias("top"),
        F.max("n").alias("freq"),
    )


def moment_statistics(df: DataFrame, columns: list[tuple[int, str]]) -> DataFrame:
    """``pos, count, mean, std, min, max`` of numeric columns, in one global aggregation."""
    aggs = []
    for i, c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"c{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"),
                F.col(f"c{i}").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("std"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, _ in columns
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def approx_quantiles(
    long: DataFrame, probs: tuple[float, ...] = QUARTILES, accuracy: int = 10000
) -> DataFrame:
    """Quantiles within ``1/accuracy`` of rank, from ``percentile_approx`` sketches."""
    q = F.percentile_approx(F.col("v").cast("double"), list(probs), accuracy)
    return long.groupBy("pos").agg(q.alias("_q")).select(
        "pos", *[F.col("_q")[k].alias(f"q{k}") for k in range(len(probs))]
    )


def _approx_statistics(df: DataFrame, columns: list[str]) -> DataFrame:
    numeric = [(i, c) for i, c in enumerate(columns) if is_numeric(df, c)]
    text = [(i, c) for i, c in enumerate(columns) if not is_numeric(df, c)]
    parts = []
    if text:
        parts.append(text_statistics(df, text))
    if numeric:
        quartiles = approx_quantiles(_long(df, numeric, "double"))
        parts.append(moment_statistics(df, numeric).join(quartiles, "pos", "left").withColumnsRenamed({"q0": "p25", "q1": "p50", "q2": "p75"}))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def as_profile(columns: DataFrame, statistics: DataFrame, keys: tuple[str, ...] = ("pos",)) -> DataFrame:
    """``columns`` (``keys`` and ``column_name``) with their ``statistics``, in order; without values only a count of 0."""
    out = columns.join(statistics, list(keys), "left")
    count = F.coalesce("count", F.lit(0)).cast("bigint")
    typed = []
    for field in schemas.PROFILE.fields[2:]:
        value = F.col(field.name) if field.name in out.columns else F.lit(None)
        typed.append(F.when(count > 0, value).cast(field.dataType).alias(field.name))
    # One row per column: sorting in a single partition needs no range sampling.
    result = out.select(*keys, "column_name", count.alias("count"), *typed)
    return result.repartition(1).sortWithinPartitions(*keys)


def profile(df: DataFrame, columns: list[str] | None = None, approx: bool = False) -> DataFrame:
    """Profile ``columns`` (default: all) of ``df``; see the module docstring."""
    cols = list(columns or df.columns)
    statistics = _approx_statistics(df, cols) if approx else profile_counts(stage(count_values(df, cols), "value-counts"))
    return as_profile(_positions(df, cols), statistics).drop("pos")


def infer_column_types(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """How a reader that infers types would read each text column, judged from all values.

    ``integer`` if no value is missing and all are an optional sign and ASCII
    digits; else ``floating`` if every present value is a decimal number
    (including when all are missing); else ``text``. Missing: NULL, '' or a
    missing-value token. Returns ``column_name, inferred_type, n_missing``.
    """
    from parcelkit.operators.html_reader import MISSING_TOKENS

    cols = list(columns or df.columns)
    tokens = sorted(MISSING_TOKENS)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("string")
        missing = v.isNull() | (v == "") | v.isin(tokens)
        aggs += [
            F.count_if(missing).alias(f"miss{i}"),
            F.bool_and(missing | v.rlike(r"^[+-]?[0-9]+\z")).alias(f"int{i}"),
            F.bool_and(
                missing | v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
            ).alias(f"flt{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(c).alias("column_name"),
                F.when((F.col(f"miss{i}") == 0) & F.coalesce(F.col(f"int{i}"), F.lit(False)), "integer")
                .when(F.coalesce(F.col(f"flt{i}"), F.lit(True)), "floating")
                .otherwise("text")
                .alias("inferred_type"),
                F.col(f"miss{i}").cast("bigint").alias("n_missing"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*").sortWithinPartitions("pos").drop("pos")


def profile_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Profile of numeric ``columns`` only (count, mean, std, min, quartiles, max)."""
    return profile(df.select(*columns))


def profile_categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    """Profile of ``columns`` read as text (count, distinct values, top value and its frequency)."""
    return profile(df.select(*[F.col(c).cast("string").alias(c) for c in columns]))


def count_rows(df: DataFrame) -> DataFrame:
    """One row: ``n``, the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))
