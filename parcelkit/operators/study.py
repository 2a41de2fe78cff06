"""The multi-year study: one record per parcel and tax year, and what changes from year to year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelkit import schemas
from parcelkit.functions.text import strip_ws
from parcelkit.operators.archive import FIELDS, KEY, one_record_per_key
from parcelkit.operators.joins import join_small


def agreed_records(archive: DataFrame) -> DataFrame:
    """One record per key of typed ``archive`` rows: each field's only value, or NULL with its name in ``conflicts``.

    NULL and '' are no values, and texts are compared without outer white space. The least and the
    greatest value of a field tell whether there are several, so no key's rows are gathered.
    """
    texts = [f for f in FIELDS if isinstance(schemas.RECORD_TYPES[f], StringType)]
    values = archive.where("parcel_number != '' AND year IS NOT NULL").withColumns(
        {f: F.nullif(strip_ws(f), F.lit("")) for f in texts}
    )
    ends = values.groupBy(*KEY).agg(*(end(f).alias(f"{name}_{f}") for f in FIELDS for name, end in (("min", F.min), ("max", F.max))))
    differing = F.array(*(F.when(F.col(f"min_{f}") != F.col(f"max_{f}"), F.lit(f)) for f in FIELDS))
    return ends.select(
        *KEY,
        *(F.when(F.col(f"min_{f}") == F.col(f"max_{f}"), F.col(f"min_{f}")).alias(f) for f in FIELDS),
        F.array_compact(differing).alias("conflicts"),
    )


def multi_year_records(run_records: DataFrame, archive: DataFrame) -> DataFrame:
    """The run's records, and for all other parcel-years what the typed ``archive`` rows agree on.

    Adds ``source`` ('run' or 'archive') and ``conflicts``, the fields on which archive rows differ.
    """
    run = one_record_per_key(run_records).select(*schemas.RECORD_COLUMNS)
    run = run.withColumn("source", F.lit("run")).withColumn("conflicts", F.array().cast("array<string>"))
    archived = agreed_records(archive).join(run.select(*KEY), KEY, "left_anti").withColumn("source", F.lit("archive"))
    return run.unionByName(archived)


def land_use_changes(study: DataFrame, townships: DataFrame) -> DataFrame:
    """Parcels and acres by property class of one year and of the year before, per township and year."""
    classed = study.where("property_class != ''").select("parcel_number", "year", "property_class", "township", "acreage")
    before = classed.select("parcel_number", (F.col("year") + 1).alias("year"), F.col("property_class").alias("from_class"))
    codes = townships.groupBy(F.upper(strip_ws("township_name")).alias("name")).agg(F.min("township_code").alias("township_code"))
    pairs = classed.join(before, KEY).withColumn("name", F.upper(strip_ws("township")))
    return (
        join_small(pairs, codes, "name", "left")
        .groupBy("township_code", "year", "from_class", F.col("property_class").alias("to_class"))
        .agg(F.count(F.lit(1)).alias("n_parcels"), F.sum("acreage").cast("decimal(22,4)").alias("sum_acreage"))
    )


def unpaid_streaks(study: DataFrame) -> DataFrame:
    """Runs of consecutive years in which a parcel's tax stays unpaid, with the sum and the last owner.

    A parcel has one record per year, so a window over its years is small.
    """
    unpaid = study.where("total_unpaid > 0").select("parcel_number", "year", "total_unpaid", "owner")
    years = Window.partitionBy("parcel_number").orderBy("year")
    return (
        unpaid.withColumn("streak", F.col("year") - F.row_number().over(years))
        .groupBy("parcel_number", "streak")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count(F.lit(1)).alias("n_years"),
            F.sum("total_unpaid").cast("decimal(28,2)").alias("sum_unpaid"),
            F.max_by("owner", "year").alias("owner"),
        )
        .drop("streak")
    )
