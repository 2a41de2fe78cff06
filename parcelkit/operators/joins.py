"""Joins with a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup table may have to be shipped to every executor.
BROADCAST_MAX_ROWS = 100_000
# Rows of one key from which on they are joined where they lie.
HOT_ROWS = 5_000


def join_small(
    big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Join ``big`` to a lookup table, broadcasting it only if it has at most ``max_rows`` rows.

    The row count is checked with a small aggregation first (it reads only the
    lookup table); beyond the bound the ordinary shuffle join is used.
    """
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def join_counted(
    big: DataFrame, lookup: DataFrame, on: str, rows: str = "n_rows", hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Inner join of ``big`` to ``lookup``, which has one row per key and says in ``rows`` how often ``big`` has it.

    A key in more than ``hot_rows`` rows is not shuffled: such keys are few, at most one in
    ``hot_rows`` rows of ``big``, and go to every task if ``join_small`` allows. So one key
    that holds a large share of ``big`` does not end in one task. ``big`` is read twice.
    """
    often = lookup.where(F.col(rows) > hot_rows)
    if often.isEmpty():
        return big.join(lookup.drop(rows), on)
    hot = join_small(big, often.drop(rows), on)
    others = join_small(big, often.select(on), on, "left_anti")
    return hot.unionByName(others.join(lookup.where(F.col(rows) <= hot_rows).drop(rows), on))
