"""Where test tables lie, and comparison helpers."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same(spark_df, duck_rows, duck_columns):
    cols = spark_df.columns
    assert [c for c in duck_columns] == cols, (duck_columns, cols)
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    want = rows_of([dict(zip(duck_columns, r)) for r in duck_rows], cols)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
