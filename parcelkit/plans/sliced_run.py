"""The batch job processed in ten consecutive worklist slices, restartable.

The job can work through the worklist in ten slices, appending each slice's
records and rejects to its outputs and profiling them after each slice.
Here each stage writes into a fresh attempt folder and is then committed by a
marker file (see ``commits``):

* ``worklist``: the worklist with its slice numbers (so slices never move);
* ``page_fields``: the latest usable page's field texts per url (pages are
  parsed once for the whole run);
* ``slice-<i>``: that slice's records and rejects.

A restart reads the commit log, skips committed stages and redoes the others in
new attempt folders. Readers only read committed attempts, so a slice that was
half written when the run stopped is simply never read; nothing is deleted and
every worklist row ends with exactly one outcome.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit import schemas
from parcelkit.operators.pages import latest_page_fields, page_fields
from parcelkit.operators.profile import as_profile
from parcelkit.operators.records import PARCEL_SPEC, FieldRule, route_outcomes, validate_records
from parcelkit.operators.slices import assign_batches
from parcelkit.operators.value_counts import count_values, merge_counts, profile_counts
from parcelkit.operators.worklist import worklist
from parcelkit.plans import commits

def committed(spark: SparkSession, out: str) -> dict[str, str]:
    """Committed stages of a run folder: stage -> attempt."""
    return commits.committed(spark, out)


def commit(spark: SparkSession, out: str, stage: str, attempt: str) -> None:
    commits.commit(spark, out, stage, attempt)


new_attempt = commits.new_attempt
path_exists = commits.path_exists


def _stage_table(spark: SparkSession, out: str, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
    done = committed(spark, out)
    if stage not in done:
        attempt = new_attempt()
        build().write.parquet(f"{out}/{stage}/attempt={attempt}")
        commit(spark, out, stage, attempt)
        done = committed(spark, out)
    return spark.read.parquet(f"{out}/{stage}/attempt={done[stage]}")


def slice_attempt_path(out: str, side: str, s: int, attempt: str) -> str:
    return f"{out}/{side}/slice={s}/attempt={attempt}"


def read_committed(spark: SparkSession, out: str, side: str, upto: int | None = None) -> DataFrame | None:
    """The committed rows of ``side`` ('records' or 'rejects'), optionally of slices ``<= upto``."""
    done = committed(spark, out)
    paths = []
    for stage, attempt in sorted(done.items()):
        if not stage.startswith("slice-"):
            continue
        s = int(stage.split("-", 1)[1])
        if upto is None or s <= upto:
            paths.append(slice_attempt_path(out, side, s, attempt))
    if not paths:
        return None
    return spark.read.parquet(*paths)


def run_in_slices(
    spark: SparkSession,
    listing: DataFrame,
    pages: DataFrame,
    out: str,
    parts: int = 10,
    spec: list[FieldRule] = PARCEL_SPEC,
    stop_after: int | None = None,
    on_slice: Callable[[int], None] | None = None,
) -> tuple[DataFrame | None, DataFrame | None]:
    """Run (or resume) the job slice by slice under ``out``; returns the committed records and rejects.

    ``stop_after`` ends the run after that many slices (a later call resumes);
    ``on_slice(i)`` runs after slice ``i`` is committed.
    """
    work = _stage_table(spark, out, "worklist", lambda: assign_batches(worklist(listing), parts))
    latest = _stage_table(spark, out, "page_fields", lambda: latest_page_fields(page_fields(pages, spec)))
    for s in range(1, parts + 1):
        if stop_after is not None and s > stop_after:
            break
        stage = f"slice-{s}"
        if stage not in committed(spark, out):
            attempt = new_attempt()
            outcomes = validate_records(work.where(F.col("slice") == s).join(latest, "url", "left"))
            records, rejects = route_outcomes(outcomes, spec)
            records.write.parquet(slice_attempt_path(out, "records", s, attempt))
            rejects.write.parquet(slice_attempt_path(out, "rejects", s, attempt))
            commit(spark, out, stage, attempt)
        if on_slice is not None:
            on_slice(s)
    return read_committed(spark, out, "records"), read_committed(spark, out, "rejects")


PROFILES_AT_ONCE = 4
PROFILED = {"records": schemas.RECORD_COLUMNS, "rejects": schemas.REJECT_COLUMNS}


def count_slice(spark: SparkSession, out: str, s: int) -> None:
    """Add slice ``s`` to the value counts kept after the slice before it; only its own rows are read."""
    done = committed(spark, out)
    if f"counts-{s}" in done:
        return
    attempt = new_attempt()
    counts = []
    for side, columns in PROFILED.items():
        rows = spark.read.parquet(slice_attempt_path(out, side, s, done[f"slice-{s}"]))
        counts.append(count_values(rows, columns).withColumn("side", F.lit(side)))
    if s > 1:
        counts.append(spark.read.parquet(slice_attempt_path(out, "counts", s - 1, done[f"counts-{s - 1}"])))
    merge_counts(*counts).write.parquet(slice_attempt_path(out, "counts", s, attempt))
    commit(spark, out, f"counts-{s}", attempt)


def profile_slices(spark: SparkSession, out: str, s: int) -> None:
    """Write the profile of the records and rejects of slices 1 to ``s`` from their value counts."""
    done = committed(spark, out)
    if f"profile-{s}" in done:
        return
    attempt = new_attempt()
    names = [(side, i, c) for side, columns in PROFILED.items() for i, c in enumerate(columns)]
    keys = ("side", "pos")
    statistics = profile_counts(spark.read.parquet(slice_attempt_path(out, "counts", s, done[f"counts-{s}"])), keys)
    columns_ = spark.createDataFrame(names, "side string, pos int, column_name string")
    as_profile(columns_, statistics, keys).write.parquet(slice_attempt_path(out, "profiles", s, attempt))
    commit(spark, out, f"profile-{s}", attempt)


def run_with_profiles(spark: SparkSession, listing: DataFrame, pages: DataFrame, out: str) -> DataFrame:
    """Run (or resume) the job in slices and profile all rows so far after each; the next slice doesn't wait for it."""
    with ThreadPoolExecutor(PROFILES_AT_ONCE) as pool:
        started = []

        def after(s: int) -> None:
            count_slice(spark, out, s)
            started.append(pool.submit(profile_slices, spark, out, s))

        run_in_slices(spark, listing, pages, out, on_slice=after)
        for profile in started:
            profile.result()
    return read_profiles(spark, out)


def read_profiles(spark: SparkSession, out: str) -> DataFrame:
    """``slice, side`` and the profile columns, for every slice that has been profiled."""
    done = {name: attempt for name, attempt in committed(spark, out).items() if name.startswith("profile-")}
    found = [
        spark.read.parquet(slice_attempt_path(out, "profiles", int(name.split("-")[1]), attempt)).withColumn("slice", F.lit(int(name.split("-")[1])))
        for name, attempt in done.items()
    ]
    return reduce(DataFrame.unionByName, found).select("slice", "side", *schemas.PROFILE.names)


def resume_tax_run(
    spark: SparkSession, listing: DataFrame, pages: DataFrame, out: str, spec: list[FieldRule] = PARCEL_SPEC
) -> tuple[DataFrame, DataFrame]:
    """Finish a stopped slice-wise run in ``out``: only slices without a committed outcome are processed.

    Resuming a finished run changes nothing.
    """
    records, rejects = run_in_slices(spark, listing, pages, out, spec=spec)
    return records, rejects
