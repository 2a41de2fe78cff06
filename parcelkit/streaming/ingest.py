"""Incremental forms of the job with Structured Streaming.

Detail pages land as Parquet files in a folder; ``readStream`` picks them up in
landing order with a declared schema. Per-url state (the latest usable fetch,
fetch counts) lives in Spark's checkpointed state store, so a stop and restart
neither loses nor double counts a row. Each micro-batch's output is written by
``foreachBatch`` into a fresh attempt folder of that batch and committed with a
marker file; a replayed batch writes identical rows and readers take one
committed attempt per batch. Current tables are views over the committed log: per key,
the row from the latest batch. Every few batches the log is folded into the current rows, and
from then on only these and later batches are read.

* :func:`latest_pages_stream`: one row per url, kept current.
* :func:`tax_records_stream`: pages matched to the static worklist; outcomes
  upserted by ``row_idx``; :func:`finish_tax_stream` adds ``page_missing`` (and
  ``bad_key``) outcomes once the stream has ended, since a stream cannot know a
  page will never come. Each batch also keeps which reject reasons it brought and
  which earlier ones it took back, so :func:`current_reject_reasons` is a sum.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelkit import schemas
from parcelkit.operators.html_tables import parse_pages
from parcelkit.operators.pages import is_usable
from parcelkit.operators.records import PARCEL_SPEC, FieldRule, assemble_fields, route_outcomes, spec_titles, validate_records
from parcelkit.operators.reports import reject_reasons
from parcelkit.plans import commits

PROGRESS = "processed bigint, accepted bigint"
REASONS = "error string, parcel string, change bigint"
FOLD_EVERY = 16  # batches
# Keeps state on local disk and in snapshots of the checkpoint, not on the executors' heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_page_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed detail pages as a stream, oldest files first, with the declared page schema."""
    reader = spark.readStream.schema(schemas.PAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _commit(spark: SparkSession, out: str, stream: str, batch: int, attempt: str) -> None:
    commits.commit(spark, out, f"{stream}-{batch}", attempt)


def _committed(spark: SparkSession, out: str, stream: str) -> list[tuple[int, str]]:
    found = commits.committed(spark, out, prefix=f"{stream}-")
    return sorted((int(name.rsplit("-", 1)[1]), a) for name, a in found.items())


def _batch_path(out: str, stream: str, batch: int, attempt: str) -> str:
    return f"{out}/{stream}/batch={batch}/attempt={attempt}"


def _progress_path(out: str, batch: str, attempt: str) -> str:
    return f"{out}/progress/batch={batch}/attempt={attempt}"


def _write_counted(outcomes: DataFrame, path: str, progress: str) -> None:
    """Write ``outcomes``, and how many rows were processed and accepted, counted as they are written."""
    seen = Observation()
    accepted = F.count_if(F.col("error").isNull())
    outcomes.observe(seen, F.count(F.lit(1)).alias("processed"), accepted.alias("accepted")).write.parquet(path)
    counts = [(seen.get["processed"], seen.get["accepted"])]
    outcomes.sparkSession.createDataFrame(counts, PROGRESS).coalesce(1).write.parquet(progress)


def _reasons_path(out: str, batch: str, attempt: str) -> str:
    return f"{out}/reasons/batch={batch}/attempt={attempt}"


def _write_reasons(before: DataFrame, after: DataFrame, path: str) -> None:
    """Write by how much each parcel's rejects changed, per reason, between two states of the same rows."""
    states = (rows.select("error", "parcel", F.lit(n).alias("n")) for rows, n in ((before, -1), (after, 1)))
    both = next(states).unionByName(next(states)).where("error IS NOT NULL")
    changed = both.groupBy("error", "parcel").agg(F.sum("n").alias("change")).where("change != 0")
    changed.write.parquet(path)


def _writer(out: str, stream: str, key: str, transform=None, fold_every: int = FOLD_EVERY):
    """Writes each batch and commits it; ``transform`` makes outcomes of it, whose progress and reasons are kept."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        if any(batch == batch_id for batch, _ in _committed(spark, out, stream)):
            # A replayed batch has its rows here already, but its state must reach Spark's checkpoint.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        rows = transform(batch_df) if transform is not None else batch_df
        attempt = uuid.uuid4().hex[:12]
        rows = rows.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        path = _batch_path(out, stream, batch_id, attempt)
        if transform is not None:
            _write_counted(rows, path, _progress_path(out, str(batch_id), attempt))
            after = spark.read.schema(rows.schema).parquet(path)
            before = _current_errors(spark, out)
            before = after.limit(0) if before is None else before.join(after.select(key), key, "left_semi")
            _write_reasons(before, after, _reasons_path(out, str(batch_id), attempt))
        else:
            rows.write.parquet(path)
        _commit(spark, out, stream, batch_id, attempt)
        if (batch_id + 1) % fold_every == 0:
            folded = current(_recent_log(spark, out, stream), key).withColumn("_batch", F.lit(batch_id).cast("bigint"))
            folded.write.parquet(_batch_path(out, f"{stream}_folded", batch_id, attempt))
            _commit(spark, out, f"{stream}_folded", batch_id, attempt)

    return write_batch


def read_log(spark: SparkSession, out: str, stream: str) -> DataFrame | None:
    """All committed batch outputs of ``stream`` (one attempt per batch), with ``_batch``."""
    paths = [_batch_path(out, stream, b, a) for b, a in _committed(spark, out, stream)]
    return spark.read.parquet(*paths) if paths else None


def _recent_log(spark: SparkSession, out: str, stream: str) -> DataFrame | None:
    """What :func:`current` needs of the log: the rows folded last, and the batches since."""
    folded = _committed(spark, out, f"{stream}_folded")[-1:]
    paths = [_batch_path(out, f"{stream}_folded", b, a) for b, a in folded]
    since = folded[0][0] if folded else -1
    paths += [_batch_path(out, stream, b, a) for b, a in _committed(spark, out, stream) if b > since]
    return spark.read.parquet(*paths) if paths else None


def current(log: DataFrame, key: str) -> DataFrame:
    """Per key, the row of the latest batch (an upsert view over the log)."""
    cols = [c for c in log.columns if c not in (key, "_batch")]
    return log.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("_r")).select(key, "_r.*")


def _run(query_df: DataFrame, name: str, checkpoint: str, write_batch, output_mode: str = "update") -> StreamingQuery:
    # A stream that was started with another store goes on with the one its checkpoint names.
    query_df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    q = (
        query_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .queryName(f"{name}_{uuid.uuid4().hex[:6]}")
        .start()
    )
    q.awaitTermination()
    return q


# --- latest usable fetch per url ---------------------------------------------------


def latest_pages_state(page_stream: DataFrame) -> DataFrame:
    """Streaming per-url aggregate: copies of a page_id are dropped by the dedupe state first."""
    order = F.struct("fetched_at", "page_id")
    return (
        page_stream.dropDuplicates(["page_id"])
        .select("url", "page_id", "fetched_at", is_usable().alias("usable"))
        .groupBy("url")
        .agg(
            F.max_by(F.struct("page_id", "fetched_at"), F.when(F.col("usable"), order)).alias("_latest"),
            F.count(F.lit(1)).alias("n_fetches"),
            F.count_if("usable").alias("n_usable"),
        )
        .select(
            "url",
            F.col("_latest.page_id").alias("page_id"),
            F.col("_latest.fetched_at").alias("fetched_at"),
            "n_fetches",
            "n_usable",
        )
    )


def latest_pages_stream(page_stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Run (or resume) the per-url stream until the landed files are processed."""
    return _run(latest_pages_state(page_stream), "latest_pages", checkpoint, _writer(out, "latest_pages", "url"))


def current_latest_pages(spark: SparkSession, out: str) -> DataFrame:
    """The per-url table as of the last committed batch (urls with a usable fetch)."""
    log = _recent_log(spark, out, "latest_pages")
    if log is None:
        return spark.createDataFrame([], "url string, page_id bigint, fetched_at timestamp_ntz, n_fetches bigint, n_usable bigint")
    return current(log, "url").where(F.col("n_usable") > 0).select(
        "url", "page_id", "fetched_at", "n_fetches", "n_usable"
    )


# --- whole job as a stream -------------------------------------------------------------


def page_fields_state(page_stream: DataFrame, spec: list[FieldRule] = PARCEL_SPEC) -> DataFrame:
    """Streaming per-url state: the field texts of the latest usable fetch seen so far."""
    usable = page_stream.where(is_usable())
    # A landed file is one task; spread each micro-batch over the cores before the parse.
    usable = usable.repartition(page_stream.sparkSession.sparkContext.defaultParallelism, "page_id")
    parsed = parse_pages(usable, keep=["page_id", "url", "fetched_at"], titles=spec_titles(spec), spread=False)
    fields = assemble_fields(parsed, spec)
    cols = [c for c in fields.columns if c != "url"]
    return (
        fields.groupBy("url")
        .agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id")).alias("_p"))
        .select("url", "_p.*")
    )


def tax_records_stream(
    page_stream: DataFrame,
    work: DataFrame,
    out: str,
    checkpoint: str,
    spec: list[FieldRule] = PARCEL_SPEC,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Run (or resume) the job over landed pages; each batch upserts the outcomes of the affected worklist rows."""

    def outcomes_of(updated: DataFrame) -> DataFrame:
        return validate_records(work.join(updated, "url", "inner"))

    write_batch = _writer(out, "outcomes", "row_idx", outcomes_of, fold_every)
    return _run(page_fields_state(page_stream, spec), "tax_outcomes", checkpoint, write_batch)


def _finishes(spark: SparkSession, out: str) -> list[str]:
    """The attempts of every finish so far, the last one at the end."""
    return sorted(commits.committed(spark, out, prefix="final").values())


def _final_path(out: str, attempt: str) -> str:
    return f"{out}/final/attempt={attempt}"


def _with_final(spark: SparkSession, out: str, batch: int) -> DataFrame | None:
    """The outcome log and the rows of the last finish, which count as ``batch``."""
    log = _recent_log(spark, out, "outcomes")
    finishes = _finishes(spark, out)
    if not finishes:
        return log
    rows = spark.read.parquet(_final_path(out, finishes[-1])).withColumn("_batch", F.lit(batch).cast("bigint"))
    return rows if log is None else log.unionByName(rows)


def current_outcomes(spark: SparkSession, out: str) -> DataFrame | None:
    """Per worklist row its latest outcome; any batch overrules what a finish found missing."""
    log = _with_final(spark, out, -1)
    return current(log, "row_idx") if log is not None else None


def _current_errors(spark: SparkSession, out: str) -> DataFrame | None:
    """``row_idx, parcel, error`` of the current outcomes; other columns are not read."""
    log = _with_final(spark, out, -1)
    return current(log.select("row_idx", "parcel", "error", "_batch"), "row_idx") if log is not None else None


def finish_tax_stream(spark: SparkSession, work: DataFrame, out: str) -> None:
    """After the stream has ended: worklist rows that never got a usable page get their outcome.

    Kept apart from the batches, so the stream can go on when more pages land. Each
    finish replaces the rows of the one before.
    """
    log = _recent_log(spark, out, "outcomes")
    missing = work if log is None else work.join(log.select("row_idx"), "row_idx", "left_anti")
    empty = {
        "page_id": F.lit(None).cast("bigint"),
        "fetched_at": F.lit(None).cast("timestamp_ntz"),
        "parse_ok": F.lit(None).cast("boolean"),
        "field_error": F.lit(None).cast("string"),
    }
    for r in PARCEL_SPEC:
        empty[r.name] = F.lit(None).cast("string")
    rows = validate_records(missing.select("*", *[v.alias(k) for k, v in empty.items()]))
    attempt = commits.new_attempt()
    if log is not None:
        rows = rows.select(*(c for c in log.columns if c != "_batch"))
    _write_counted(rows, _final_path(out, attempt), _progress_path(out, "final", attempt))
    after = spark.read.schema(rows.schema).parquet(_final_path(out, attempt))
    before = after.limit(0)
    for last in _finishes(spark, out)[-1:]:
        before = spark.read.schema(rows.schema).parquet(_final_path(out, last))
        if log is not None:  # batches have taken back the reasons of the others
            before = before.join(log.select("row_idx"), "row_idx", "left_anti")
    _write_reasons(before, after, _reasons_path(out, "final", attempt))
    commits.commit(spark, out, f"final-{attempt}", attempt)


def current_tables(spark: SparkSession, out: str, spec: list[FieldRule] = PARCEL_SPEC):
    """(records, rejects) as of the last committed batch."""
    cur = current_outcomes(spark, out)
    if cur is None:
        return None, None
    return route_outcomes(cur, spec)


def current_reject_reasons(spark: SparkSession, out: str) -> DataFrame:
    """Rejects per reason as of the last committed batch, summed from the changes kept with each batch."""
    paths = [_reasons_path(out, str(batch), attempt) for batch, attempt in _committed(spark, out, "outcomes")]
    paths += [_reasons_path(out, "final", attempt) for attempt in _finishes(spark, out)]
    changes = spark.read.schema(REASONS).parquet(*paths) if paths else spark.createDataFrame([], REASONS)
    held = changes.groupBy("error", "parcel").agg(F.sum("change").alias("n_rejects")).where("n_rejects > 0")
    return reject_reasons(held, F.col("n_rejects"))


def batch_progress_of_stream(spark: SparkSession, out: str) -> DataFrame:
    """Per committed micro-batch: worklist rows (re)processed, accepted and rejected, with running totals.

    Read from the counts kept with each batch, not from its rows. What the last finish found
    missing counts as one more batch.
    """
    kept = [(batch, _progress_path(out, str(batch), attempt)) for batch, attempt in _committed(spark, out, "outcomes")]
    for last in _finishes(spark, out)[-1:]:
        kept.append((max((batch for batch, _ in kept), default=-1) + 1, _progress_path(out, "final", last)))
    places = spark.createDataFrame(kept, "_batch long, path string")
    counts = spark.read.schema(PROGRESS).parquet(*(path for _, path in kept)) if kept else spark.createDataFrame([], PROGRESS)
    from_file = F.regexp_extract(F.col("_metadata.file_path"), "attempt=([^/]+)", 1) if kept else F.lit(None)
    per = (
        counts.withColumn("attempt", from_file)
        .join(places.withColumn("attempt", F.regexp_extract("path", "attempt=([^/]+)", 1)), "attempt")
        .withColumn("rejected", F.col("processed") - F.col("accepted"))
    )
    upto = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select(
        F.col("_batch").alias("batch"),
        "processed",
        "accepted",
        "rejected",
        *[F.sum(c).over(upto).cast("bigint").alias(f"cum_{c}") for c in ("processed", "accepted", "rejected")],
    ).repartition(1).sortWithinPartitions("batch")
