from helpers import data
from helpers import rows_of

from parcelkit.operators.archive import type_archive, upsert_archive
from parcelkit.operators.history import BILLING_SPEC, distinct_fetch_fields
from parcelkit.operators.records import PARCEL_SPEC
from parcelkit.plans import queries as q
from parcelkit.sources.tables import read_archive, read_pages

FOLDER = data("sf0.01")
NAMES = [r.name for r in PARCEL_SPEC]


def _fetches(spark, spec):
    df = distinct_fetch_fields(read_pages(spark, FOLDER), spec).toPandas()
    return df.sort_values(["url", "fetched_at", "page_id"])


def test_record_history_against_sequential_scan(spark):
    f = _fetches(spark, PARCEL_SPEC)
    want = []
    for url, g in f.groupby("url", sort=False):
        versions = []
        prev = None
        for row in g.itertuples(index=False):
            fp = tuple(getattr(row, n) for n in NAMES)
            if prev is None or fp != prev:
                versions.append([row.page_id, row.fetched_at])
            prev = fp
        for i, (pid, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            want.append((url, i + 1, pid, start, end, i + 1 == len(versions)))
    got = q.record_history(spark, FOLDER)
    cols = got.columns
    assert rows_of([r.asDict() for r in got.collect()], cols) == rows_of([dict(zip(cols, w)) for w in want], cols)


def test_billing_changes_against_sequential_scan(spark):
    f = _fetches(spark, BILLING_SPEC)
    want = []
    for url, g in f.groupby("url", sort=False):
        rows = list(g.itertuples(index=False))
        for a, b in zip(rows, rows[1:]):
            if (a.total_billed, a.total_unpaid) != (b.total_billed, b.total_unpaid):
                want.append((url, a.page_id, b.page_id, b.fetched_at, a.total_billed, b.total_billed, a.total_unpaid, b.total_unpaid))
    got = q.billing_changes_between_fetches(spark, FOLDER)
    cols = got.columns
    assert rows_of([r.asDict() for r in got.collect()], cols) == rows_of([dict(zip(cols, w)) for w in want], cols)


def test_upsert_replaces_run_keys_and_is_idempotent(spark):
    archive = type_archive(read_archive(spark, FOLDER))
    run = q.tax_run(spark, FOLDER).records
    merged = upsert_archive(archive, run)
    keys = {(r[0], r[1]) for r in run.select("parcel_number", "year").distinct().collect()}
    m = merged.toPandas()
    from_run = m[m.source == "run"]
    assert len(from_run) == len(keys) and set(zip(from_run.parcel_number, from_run.year)) == keys
    assert not any((p, y) in keys for p, y in zip(m[m.source == "archive"].parcel_number, m[m.source == "archive"].year))
    again = upsert_archive(merged, run)
    cols = merged.columns
    assert rows_of([r.asDict() for r in again.collect()], cols) == rows_of([r.asDict() for r in merged.collect()], cols)


def test_archive_differences_only_for_shared_keys(spark):
    diffs = q.archive_run_differences(spark, FOLDER).toPandas()
    run = q.tax_run(spark, FOLDER).records.toPandas()
    keys = set(zip(run.parcel_number, run.year))
    assert all((p, y) in keys for p, y in zip(diffs.parcel_number, diffs.year))
    assert (diffs.run_value.fillna("<n>") != diffs.archive_value.fillna("<n>")).all()


def test_extending_history_with_later_landings_equals_full_rebuild(spark):
    from pyspark.sql import functions as F

    from parcelkit.operators.history import extend_history, history_from_fields

    fields = q.tax_run(spark, FOLDER).fetch_fields
    # Landing order is page_id; some fetches land after later-made ones.
    cut = fields.agg(F.percentile_approx("page_id", 0.6)).collect()[0][0]
    early = fields.where(F.col("page_id") <= cut)
    import tempfile

    root = tempfile.mkdtemp(prefix="history-")
    # The history and its seen fetches are stored tables, as between two runs.
    history_from_fields(early).write.parquet(f"{root}/h0")
    early.select("url", "page_id").distinct().write.parquet(f"{root}/s0")
    history0, seen0 = spark.read.parquet(f"{root}/h0"), spark.read.parquet(f"{root}/s0")
    h1, s1 = extend_history(history0, seen0, fields)
    h1.write.parquet(f"{root}/h1")
    s1.write.parquet(f"{root}/s1")
    history1, seen1 = spark.read.parquet(f"{root}/h1"), spark.read.parquet(f"{root}/s1")
    full = history_from_fields(fields)
    cols = full.columns
    assert rows_of([r.asDict() for r in history1.collect()], cols) == rows_of([r.asDict() for r in full.collect()], cols)
    assert seen1.select("page_id").distinct().count() == fields.select("page_id").distinct().count()
    # Versions of urls without late arrivals are only closed or added.
    old = {(r["url"], r["version"]): r for r in history0.collect()}
    new = {(r["url"], r["version"]): r for r in history1.collect()}
    same_start = [k for k in old if k in new and old[k]["page_id"] == new[k]["page_id"]]
    assert len(same_start) >= 0.9 * len(old)
    again, _ = extend_history(history1, seen1, fields)
    assert rows_of([r.asDict() for r in again.collect()], cols) == rows_of([r.asDict() for r in full.collect()], cols)


def test_maintained_history_table_grows_by_closing_and_adding(spark):
    import tempfile

    from pyspark.sql import functions as F

    from parcelkit.operators.history import history_from_fields, maintain_history

    fields = q.tax_run(spark, FOLDER).fetch_fields
    cut = fields.agg(F.percentile_approx("page_id", 0.5)).collect()[0][0]
    table = tempfile.mkdtemp(prefix="history-table-") + "/t"
    first = maintain_history(spark, fields.where(F.col("page_id") <= cut), table)
    n_first = first.count()
    second = maintain_history(spark, fields, table)
    full = history_from_fields(fields)
    cols = full.columns
    assert rows_of([r.asDict() for r in second.collect()], cols) == rows_of([r.asDict() for r in full.collect()], cols)
    assert second.count() >= n_first
