"""Exact duplicates by skew-safe combining.

Equal texts are combined in three steps, so that a text with copies in every
input file never meets in one task row by row:

1. each task combines the copies among its own rows,
2. tasks are dealt to salts, and what the tasks of a salt found is combined,
3. the winners of the salts are combined for the whole corpus.

Every step groups by the digest *and the whole text*, so two texts that share a
digest stay apart. Only digests travel to the rows' final join with their group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.columns import lower_ascii, text_or_empty
from parcelkit.session import stage


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256_hex,
    salts: int = 64,
) -> DataFrame:
    """For each row of ``docs``, the group of equal texts it belongs to.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. Returns ``id_col, keep_id, group_size, kept, digest``: the largest
    id of the group, the group's rows, whether this row has that id, and the
    digest of the normalised text. Rows with a null id count in ``group_size``
    but are kept only if the whole group has no id. Rows repeated with id and
    text all carry the same verdict. An empty table gives an empty result;
    other columns of ``docs`` are ignored.
    """
    text = lower_ascii(text_or_empty(F.col(text_col)))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn(
        "digest", digest(F.col("text"))
    )
    winner = [F.max("keep_id").alias("keep_id"), F.sum("n").alias("n")]
    per_salt = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    )
    found = per_salt.groupBy("digest", "text").agg(*winner)
    groups = stage(found.select("digest", "keep_id", "n"), "duplicate-groups")

    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    if shared.isEmpty():
        members = rows.select("id", "digest").join(groups, "digest")
    else:  # different texts under one digest: those rows find their group by the text itself
        mixed = rows.join(shared, "digest", "left_semi")
        by_text = mixed.groupBy("digest", "text").agg(
            F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("n")
        )
        columns = ["digest", "id", "keep_id", "n"]
        members = (
            rows.select("id", "digest")
            .join(groups.join(shared, "digest", "left_anti"), "digest")
            .select(columns)
            .unionByName(mixed.join(by_text, ["digest", "text"]).select(columns))
        )
    return members.select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("n").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest id.

    All columns stay as they are. Rows repeated with the winning id and text count once.
    """
    kept = stage(
        duplicate_groups(docs, id_col, text_col)
        .where("kept")
        .groupBy(F.col(id_col).alias("_kept_id"), F.col("digest").alias("_kept_digest"))
        .agg(F.count(F.lit(1)).alias("_copies")),
        "kept-ids",
    )
    marked = docs.withColumn("_digest", sha256_hex(lower_ascii(text_or_empty(docs[text_col]))))
    same = F.col(id_col).eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_digest"))
    result = marked.join(kept, same, "left_semi")
    if not kept.where("_copies > 1").isEmpty():
        result = result.dropDuplicates([id_col, "_digest"])
    return result.drop("_digest")
