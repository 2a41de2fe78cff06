"""Stream and slice-wise forms give the batch job's tables; restarts add nothing."""

import os
import tempfile

from helpers import data, norm, rows_of
from pyspark.sql import functions as F

from parcelkit import schemas
from parcelkit.operators.profile import profile
from parcelkit.operators.worklist import worklist
from parcelkit.plans import queries as q
from parcelkit.plans.sliced_run import committed, new_attempt, run_in_slices, slice_attempt_path
from parcelkit.operators.reports import reject_reasons
from parcelkit.operators.records import route_outcomes, validate_records
from parcelkit.sources.tables import read_listing, read_pages
from parcelkit.streaming import ingest

FOLDER = data("sf0.01")


def same(a, b):
    cols = a.columns
    return rows_of([r.asDict() for r in a.collect()], cols) == rows_of([r.asDict() for r in b.select(*cols).collect()], cols)


def land(spark, landing, lo, hi):
    pages = read_pages(spark, FOLDER).where((F.col("page_id") >= lo) & (F.col("page_id") < hi))
    pages.coalesce(1).write.mode("append").parquet(landing)


def test_stream_equals_batch_and_restart_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    worklist(read_listing(spark, FOLDER)).write.parquet(f"{root}/work")
    work = spark.read.parquet(f"{root}/work")
    # Later half of the fetches lands first, so late arrivals are exercised.
    land(spark, landing, 400, 10**9)
    ingest.tax_records_stream(ingest.read_page_stream(spark, landing, 1), work, out, ckpt)
    land(spark, landing, 0, 400)
    ingest.tax_records_stream(ingest.read_page_stream(spark, landing, 1), work, out, ckpt)
    ingest.finish_tax_stream(spark, work, out)
    records, rejects = ingest.current_tables(spark, out)
    batch = q.tax_run(spark, FOLDER)
    assert same(batch.records, records)
    assert same(batch.rejects, rejects)
    n_log = ingest.read_log(spark, out, "outcomes").count()
    ingest.tax_records_stream(ingest.read_page_stream(spark, landing, 1), work, out, ckpt)
    ingest.finish_tax_stream(spark, work, out)
    assert ingest.read_log(spark, out, "outcomes").count() == n_log
    assert same(q.reject_reasons(spark, FOLDER), ingest.current_reject_reasons(spark, out))
    progress = ingest.batch_progress_of_stream(spark, out).collect()
    logged = ingest.read_log(spark, out, "outcomes").groupBy("_batch").agg(F.count(F.lit(1)), F.count_if(F.col("error").isNull()))
    assert [tuple(p)[:3] for p in progress[:-1]] == sorted(map(tuple, logged.collect()))
    missing = batch.rejects.where("error IN ('page_missing', 'bad_key')").count()
    assert (progress[-1].processed, progress[-1].accepted) == (missing, 0)
    assert progress[-1].cum_processed == sum(p.processed for p in progress)
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_stream_goes_on_after_a_finish_and_replays_committed_batches(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    work = worklist(read_listing(spark, FOLDER)).cache()

    def go_on():
        ingest.tax_records_stream(ingest.read_page_stream(spark, landing, 1), work, out, ckpt, fold_every=2)

    def reasons_are_current():
        _, rejects = ingest.current_tables(spark, out)
        assert same(reject_reasons(rejects), ingest.current_reject_reasons(spark, out))

    land(spark, landing, 500, 10**9)
    go_on()
    reasons_are_current()
    land(spark, landing, 0, 300)  # a later fetch has come already
    go_on()
    reasons_are_current()
    ingest.finish_tax_stream(spark, work, out)
    # Spark's own commit of the last batch is lost after ours was written.
    last = max(int(name) for name in os.listdir(f"{ckpt}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.rename(f"{ckpt}/commits/{name}", f"{root}/lost{name}")
    land(spark, landing, 300, 500)
    go_on()
    reasons_are_current()
    ingest.finish_tax_stream(spark, work, out)
    reasons_are_current()
    records, rejects = ingest.current_tables(spark, out)
    batch = q.tax_run(spark, FOLDER)
    assert same(batch.records, records)
    assert same(batch.rejects, rejects)


def test_latest_pages_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    land(spark, landing, 300, 10**9)
    ingest.latest_pages_stream(ingest.read_page_stream(spark, landing, 1), out, ckpt)
    land(spark, landing, 0, 300)
    ingest.latest_pages_stream(ingest.read_page_stream(spark, landing, 1), out, ckpt)
    assert same(q.latest_usable_pages(spark, FOLDER), ingest.current_latest_pages(spark, out))


def test_resumed_slice_run_equals_batch(spark):
    out = tempfile.mkdtemp(prefix="sliced-") + "/run"
    listing, pages = read_listing(spark, FOLDER), read_pages(spark, FOLDER)
    run_in_slices(spark, listing, pages, out, stop_after=3)
    done = committed(spark, out)
    work = spark.read.parquet(f"{out}/worklist/attempt={done['worklist']}")
    latest = spark.read.parquet(f"{out}/page_fields/attempt={done['page_fields']}")
    # Slice 4 stopped partly written: its records landed, its rejects and commit did not.
    partial = work.where(F.col("slice") == 4)
    recs, _ = route_outcomes(validate_records(partial.join(latest, "url", "left")))
    recs.write.parquet(slice_attempt_path(out, "records", 4, new_attempt()))
    records, rejects = run_in_slices(spark, listing, pages, out)
    batch = q.tax_run(spark, FOLDER)
    assert same(batch.records, records) and same(batch.rejects, rejects)
    records2, _ = run_in_slices(spark, listing, pages, out)
    assert records2.count() == records.count()


def test_profiles_after_each_slice_are_those_of_all_rows_so_far(spark):
    folder = data("odd")
    found = q.slice_cumulative_profiles(spark, folder)
    slices = q.worklist_slices(spark, folder)
    run = q.tax_run(spark, folder)
    got = {}
    for row in found.collect():
        got.setdefault((row.slice, row.side), []).append(norm(tuple(row)[2:]))
    assert len(got) == 20
    for side, rows, columns in (("records", run.records, schemas.RECORD_COLUMNS), ("rejects", run.rejects, schemas.REJECT_COLUMNS)):
        for s in (1, 6, 10):
            so_far = rows.join(slices.where(f"slice <= {s}"), "row_idx")
            want = [norm(tuple(r)) for r in profile(so_far, columns).collect()]
            assert sorted(got[s, side], key=repr) == sorted(want, key=repr)
