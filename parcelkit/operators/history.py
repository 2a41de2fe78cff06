"""How a parcel-year page's extracted fields change across successive usable fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.operators.pages import page_fields
from parcelkit.operators.records import PARCEL_SPEC, FieldRule
from parcelkit.operators.sequence import with_neighbour

ORDER = ["fetched_at", "page_id"]


def distinct_fetch_fields(pages: DataFrame, spec: list[FieldRule] = PARCEL_SPEC) -> DataFrame:
    """Field texts of every distinct usable fetch (copies of a page_id collapsed after parsing)."""
    return page_fields(pages, spec).dropDuplicates(["page_id"])


def record_history(pages: DataFrame, spec: list[FieldRule] = PARCEL_SPEC) -> DataFrame:
    """Versions of each url's field texts, parsing the pages first."""
    return history_from_fields(page_fields(pages, spec), spec)


def history_from_fields(fields: DataFrame, spec: list[FieldRule] = PARCEL_SPEC) -> DataFrame:
    """Versions of each url's field texts: ``url, version, page_id, valid_from, valid_to, is_current``.

    ``fields`` holds the field texts of usable fetches (copies allowed). A
    fetch starts a version when it is the url's first usable fetch or any field
    text differs from the previous fetch's (NULL counts as a value).
    """
    names = [r.name for r in spec]
    fetches = fields.dropDuplicates(["page_id"]).select(
        "url", "page_id", "fetched_at", F.struct(*names).alias("fp")
    )
    with_prev = with_neighbour(fetches, "url", ORDER, ["fp"])
    starts = with_prev.where(~F.col("prev_exists") | ~F.col("fp").eqNullSafe(F.col("prev_fp"))).select(
        "url", "page_id", F.col("fetched_at").alias("valid_from"), "_seq"
    )
    # Renumber the starts; the first start of each url gives its version base.
    numbered = with_neighbour(
        starts.drop("_seq"), "url", ["valid_from", "page_id"], ["valid_from"], prefix="next_", offset=1, seq_col="_v"
    )
    base = numbered.groupBy("url").agg(F.min("_v").alias("_v0"))
    return numbered.join(base, "url").select(
        "url",
        (F.col("_v") - F.col("_v0") + 1).cast("int").alias("version"),
        "page_id",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        (~F.col("next_exists")).alias("is_current"),
    )


BILLING_SPEC = [r for r in PARCEL_SPEC if r.name in ("total_billed", "total_unpaid")]


def billing_changes(pages: DataFrame) -> DataFrame:
    """Billing changes between successive usable fetches, parsing only the Billing panels."""
    return billing_changes_from_fields(page_fields(pages, BILLING_SPEC))


def billing_changes_from_fields(fields: DataFrame) -> DataFrame:
    """Consecutive usable fetches of a url whose billed or unpaid text differs (copies allowed)."""
    fetches = fields.dropDuplicates(["page_id"]).select(
        "url", "page_id", "fetched_at", "total_billed", "total_unpaid"
    )
    paired = with_neighbour(fetches, "url", ORDER, ["page_id", "total_billed", "total_unpaid"])
    changed = ~F.col("total_billed").eqNullSafe(F.col("prev_total_billed")) | ~F.col(
        "total_unpaid"
    ).eqNullSafe(F.col("prev_total_unpaid"))
    return paired.where(F.col("prev_exists") & changed).select(
        "url",
        F.col("prev_page_id").alias("page_id_before"),
        F.col("page_id").alias("page_id_after"),
        F.col("fetched_at").alias("fetched_at_after"),
        F.col("prev_total_billed").alias("billed_before"),
        F.col("total_billed").alias("billed_after"),
        F.col("prev_total_unpaid").alias("unpaid_before"),
        F.col("total_unpaid").alias("unpaid_after"),
    )


def _fingerprints(fields: DataFrame, spec: list[FieldRule]) -> DataFrame:
    names = [r.name for r in spec]
    return fields.dropDuplicates(["page_id"]).select("url", "page_id", "fetched_at", F.struct(*names).alias("fp"))


def extend_history(
    history: DataFrame, seen: DataFrame, fields: DataFrame, spec: list[FieldRule] = PARCEL_SPEC
) -> tuple[DataFrame, DataFrame]:
    """Bring a history table up to date with newly landed fetches.

    ``history`` is a table made by :func:`history_from_fields` (or by this
    function); ``seen`` holds ``url, page_id`` of the fetches already folded
    into it; ``fields`` holds the field texts of all usable fetches, old and
    new. For a url whose new fetches were all made after its current version
    started, the current version is closed and versions are added; nothing
    else changes. A url with a new fetch made earlier than that (a late
    arrival) is rebuilt from all its fetches, and a url without history is
    built. Returns ``(history, seen)`` as they are after the update.
    """
    fetches = _fingerprints(fields, spec)
    new = fetches.join(seen.select("page_id"), "page_id", "left_anti")
    cur = history.where(F.col("is_current")).select(
        "url",
        F.col("version").alias("cur_version"),
        F.col("page_id").alias("cur_page"),
        F.col("valid_from").alias("cur_from"),
    )
    before_current = (F.col("fetched_at") < F.col("cur_from")) | (
        (F.col("fetched_at") == F.col("cur_from")) & (F.col("page_id") < F.col("cur_page"))
    )
    touched = new.join(cur, "url", "left")
    rebuild = touched.where(F.col("cur_version").isNull() | before_current).select("url").distinct()
    extend = touched.select("url").distinct().join(rebuild, "url", "left_anti")

    rebuilt = history_from_fields(fields.join(rebuild, "url", "left_semi"), spec)

    tail = (
        fetches.join(extend, "url", "left_semi")
        .join(cur, "url")
        .where(~before_current)
        .select("url", "page_id", "fetched_at", "fp")
    )
    with_prev = with_neighbour(tail, "url", ORDER, ["fp"])
    starts = with_prev.where(F.col("prev_exists") & ~F.col("fp").eqNullSafe(F.col("prev_fp"))).select(
        "url", "page_id", F.col("fetched_at").alias("valid_from")
    )
    numbered = with_neighbour(
        starts, "url", ["valid_from", "page_id"], ["valid_from"], prefix="next_", offset=1, seq_col="_v"
    )
    base = numbered.groupBy("url").agg(F.min("_v").alias("_v0"), F.min("valid_from").alias("_first_new"))
    added = numbered.join(base, "url").join(cur.select("url", "cur_version"), "url").select(
        "url",
        (F.col("cur_version") + F.col("_v") - F.col("_v0") + 1).cast("int").alias("version"),
        "page_id",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        (~F.col("next_exists")).alias("is_current"),
    )
    closing = base.select("url", "_first_new")
    kept = (
        history.join(rebuild, "url", "left_anti")
        .join(closing, "url", "left")
        .select(
            "url",
            "version",
            "page_id",
            "valid_from",
            F.when(F.col("is_current") & F.col("_first_new").isNotNull(), F.col("_first_new"))
            .otherwise(F.col("valid_to"))
            .alias("valid_to"),
            (F.col("is_current") & F.col("_first_new").isNull()).alias("is_current"),
        )
    )
    cols = ["url", "version", "page_id", "valid_from", "valid_to", "is_current"]
    updated = kept.select(*cols).unionByName(added.select(*cols)).unionByName(rebuilt.select(*cols))
    seen_after = seen.select("url", "page_id").unionByName(new.select("url", "page_id"))
    return updated, seen_after


def maintain_history(spark, fields: DataFrame, table_dir: str, spec: list[FieldRule] = PARCEL_SPEC) -> DataFrame:
    """Write the next state of the history table kept in ``table_dir`` and return it.

    The first call builds the table from ``fields``; later calls extend the
    latest committed state with the fetches not yet folded in (see
    :func:`extend_history`). Each state is a new committed attempt, so an
    interrupted update is never read and nothing is deleted.
    """
    from parcelkit.plans import commits

    done = commits.committed(spark, table_dir, prefix="history", latest=True)
    attempt = commits.new_attempt()
    if "history" in done:
        prev = done["history"]
        history = spark.read.parquet(f"{table_dir}/history/attempt={prev}")
        seen = spark.read.parquet(f"{table_dir}/seen/attempt={prev}")
        updated, seen_after = extend_history(history, seen, fields, spec)
    else:
        updated = history_from_fields(fields, spec)
        seen_after = fields.select("url", "page_id").distinct()
    updated.write.parquet(f"{table_dir}/history/attempt={attempt}")
    seen_after.write.parquet(f"{table_dir}/seen/attempt={attempt}")
    commits.commit(spark, table_dir, "history", attempt)
    return spark.read.parquet(f"{table_dir}/history/attempt={attempt}")
