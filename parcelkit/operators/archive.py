"""The accumulated record archive: typing, de-duplication, merging, comparing with a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelkit import schemas
from parcelkit.functions.text import parse_year, to_decimal

KEY = ["parcel_number", "year"]
FIELDS = [c for c in schemas.RECORD_COLUMNS if c not in KEY]


def type_archive(archive: DataFrame) -> DataFrame:
    """Archive text rows in the typed record schema (repeats kept).

    ``year`` is the integer when the trimmed text is ASCII digits; amounts lose
    outer white space, ``$`` and ``,`` and round half away from zero to their
    scale; '' and non-numbers give NULL. Lost leading zeros are not restored.
    """
    cols = []
    for c in schemas.RECORD_COLUMNS:
        t = schemas.RECORD_TYPES[c]
        if c == "year":
            cols.append(parse_year(c).alias(c))
        elif t.typeName() == "decimal":
            cols.append(to_decimal(c, t).alias(c))
        else:
            cols.append(F.col(c))
    return archive.select(*cols)


def dedupe_archive(archive: DataFrame) -> DataFrame:
    """One row per distinct stored row (all 18 columns as text, NULLs equal) with ``n_copies``.

    A grouping over all columns, combined map-side, so a row repeated very
    often is counted inside each task before the shuffle.
    """
    return archive.groupBy(*schemas.RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def one_record_per_key(records: DataFrame, tie_col: str = "row_idx") -> DataFrame:
    """One record per ``(parcel_number, year)``: the one with the largest ``tie_col``."""
    cols = [c for c in records.columns if c not in KEY]
    return records.groupBy(*KEY).agg(
        F.max_by(F.struct(*cols), F.col(tie_col)).alias("_r")
    ).select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in cols])


def upsert_archive(archive_typed: DataFrame, run_records: DataFrame) -> DataFrame:
    """Merge a run's records into the typed archive, replacing archived rows of the same key.

    Run records: one per key (largest ``row_idx``), ``source`` 'run'. Archive
    rows of other keys are kept once per distinct row with their ``source``
    ('archive' unless the archive already carries one). Merging the same run
    again gives the same table.
    """
    run = one_record_per_key(run_records).select(*schemas.RECORD_COLUMNS).withColumn(
        "source", F.lit("run")
    )
    arch = archive_typed if "source" in archive_typed.columns else archive_typed.withColumn(
        "source", F.lit("archive")
    )
    arch = arch.select(*schemas.RECORD_COLUMNS, "source")
    kept = arch.join(run.select(*KEY), KEY, "left_anti").distinct()
    return run.unionByName(kept)


def restore_ids(archive: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Archive rows with the leading zeros of ``parcel_number`` restored from ``known_ids`` (``parcel``).

    Adds ``stored_number`` and ``status``: 'known' ids stay; an id that becomes exactly one known
    id by leading zeros is 'restored'; several make it 'ambiguous' and none 'unknown'.
    """
    ids = known_ids.where("parcel != ''").select("parcel").distinct()
    zeros = F.length("parcel") - F.length(F.regexp_replace("parcel", "^0+", ""))
    cut = F.transform(F.sequence(F.lit(0), zeros), lambda n: F.struct(n.alias("n"), F.col("parcel").substr(n + 1, F.length("parcel")).alias("stored")))
    forms = ids.select("parcel", F.explode(cut).alias("cut")).where("cut.stored != ''")
    found = forms.groupBy(F.col("cut.stored").alias("stored_number")).agg(
        F.bool_or(F.col("cut.n") == 0).alias("_known"),
        F.count_if(F.col("cut.n") > 0).alias("_longer"),
        F.min(F.when(F.col("cut.n") > 0, F.col("parcel"))).alias("_restored"),
    )
    status = (
        F.when(F.col("_known"), "known")
        .when(F.col("_longer") == 1, "restored")
        .when(F.col("_longer") > 1, "ambiguous")
        .otherwise("unknown")
    )
    joined = archive.withColumn("stored_number", F.col("parcel_number")).join(found, "stored_number", "left")
    number = F.when(F.col("status") == "restored", F.col("_restored")).otherwise(F.col("stored_number"))
    return (
        joined.withColumn("status", status)
        .withColumn("parcel_number", number)
        .select(*schemas.RECORD_COLUMNS, "stored_number", "status")
    )


def year_gaps(known: DataFrame, rejects: DataFrame) -> DataFrame:
    """Missing years between successive known years of a parcel, and how many rejects fall into them.

    ``known`` has ``parcel_number, year``. A parcel's distinct years are few, so they fit one window.
    """
    years = known.where("parcel_number IS NOT NULL AND year IS NOT NULL").select(*KEY).distinct()
    following = F.lead("year").over(Window.partitionBy("parcel_number").orderBy("year"))
    gaps = years.select("parcel_number", F.col("year").alias("last_year"), following.alias("next_year")).where(
        "next_year - last_year > 1"
    )
    rejected = (
        rejects.select(F.col("parcel").alias("parcel_number"), parse_year("year").alias("year"))
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    inside = gaps.join(rejected, "parcel_number").where("year > last_year AND year < next_year")
    counts = inside.groupBy("parcel_number", "last_year").agg(F.sum("n").alias("n_rejected"))
    return gaps.join(counts, ["parcel_number", "last_year"], "left").select(
        "parcel_number",
        "last_year",
        "next_year",
        (F.col("next_year") - F.col("last_year") - 1).cast("bigint").alias("n_missing"),
        F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
    )


def run_differences(run_records: DataFrame, archive_typed: DataFrame) -> DataFrame:
    """Per key in both and field among the 16, each distinct archive value that differs from the run's.

    NULL equals NULL and differs from any value; values are shown as text
    (decimals in plain notation at their scale).
    """
    run = one_record_per_key(run_records).select(*KEY, F.struct(*FIELDS).alias("run"))
    arch = archive_typed.select(*schemas.RECORD_COLUMNS).distinct().select(*KEY, F.struct(*FIELDS).alias("arch"))
    values = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.col(f"run.{c}").cast("string").alias("run_value"),
                F.col(f"arch.{c}").cast("string").alias("archive_value"),
            )
            for c in FIELDS
        ]
    )
    differing = F.filter(values, lambda v: ~v["run_value"].eqNullSafe(v["archive_value"]))
    return run.join(arch, KEY).select(*KEY, F.inline(differing)).distinct()
