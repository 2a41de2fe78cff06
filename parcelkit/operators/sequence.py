"""Previous and next rows within a key, without a window over the key.

A window partitioned by url puts every fetch of one url in one task; a url
fetched very often (a utility parcel) would then hold a large share of all
rows in a single task. Instead rows get a global dense sequence number in
``(key, order...)`` order (range-partitioned, see ``ordinal``), and the
previous row is found by an equi-join on ``seq - 1``, which hashes evenly
whatever the key distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.operators.ordinal import dense_index


def with_neighbour(
    df: DataFrame,
    key: str,
    order_cols: list[str],
    cols: list[str],
    prefix: str = "prev_",
    offset: int = -1,
    seq_col: str = "_seq",
) -> DataFrame:
    """Attach ``<prefix><c>`` for each of ``cols`` from the row ``offset`` places away within ``key``.

    ``offset=-1`` is the previous row, ``+1`` the next. Adds ``<prefix>exists``
    (whether such a row exists) and the sequence column. ``(key, *order_cols)``
    must identify rows uniquely.
    """
    seq = df if seq_col in df.columns else dense_index(df, [key, *order_cols], name=seq_col)
    other = seq.select(
        (F.col(seq_col) - F.lit(offset)).alias(seq_col),
        F.col(key).alias("_nb_key"),
        *[F.col(c).alias(prefix + c) for c in cols],
    )
    joined = seq.join(other, seq_col, "left")
    same = F.col("_nb_key").isNotNull() & F.col("_nb_key").eqNullSafe(F.col(key))
    out = joined.select(
        *seq.columns,
        same.alias(prefix + "exists"),
        *[F.when(same, F.col(prefix + c)).alias(prefix + c) for c in cols],
    )
    return out
