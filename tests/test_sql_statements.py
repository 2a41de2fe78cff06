"""Reports checked against their SQL statements, run by DuckDB over the same tables."""

import os

import duckdb
import pytest
from helpers import data
from helpers import assert_same

from parcelkit.plans import queries
from parcelkit.plans.sql import statements

TABLES = ["parcel_listing", "parcel_pages", "record_archive", "townships"]
FOLDERS = ["sf0.01", "odd"]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(statements()))
def test_report_matches_sql(spark, folder, name):
    path = data(folder)
    if not os.path.isdir(path):
        pytest.skip("no such test folder")
    con = duck(path)
    res = con.execute(statements()[name])
    cols = [d[0] for d in res.description]
    rows = res.fetchall()
    assert_same(getattr(queries, name)(spark, path), rows, cols)
