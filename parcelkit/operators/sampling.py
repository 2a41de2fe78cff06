"""Previews and samples. Limits here are the feature (a preview, a spot check, a sample)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def head(df: DataFrame, n: int = 5, order_col: str = "line_no") -> DataFrame:
    """The first ``n`` rows in ``order_col`` order (a distributed top-k, no full sort)."""
    return df.orderBy(order_col).limit(n)


def stride_sample(df: DataFrame, step: int = 1000, index_col: str = "row_idx") -> DataFrame:
    """Every ``step``-th row by dense index, starting with the first (a narrow filter)."""
    return df.where(F.col(index_col) % F.lit(step) == 0)


def random_sample(df: DataFrame, key: str, n: int = 7, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows chosen by a seeded hash of ``key``.

    The same seed and input give the same rows whatever the partitioning, and
    any row can be chosen. Plans as a top-k, so no full sort.
    """
    score = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_score", score).orderBy("_score", key).limit(n).drop("_score")
