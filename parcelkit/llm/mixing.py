"""Mixing sources to target weights along a low-discrepancy schedule.

The mix is a sequence of equal-token slots. Multiples of the golden ratio, taken
modulo one, spread evenly over the unit interval; mapping them through the
sources' cumulative weights gives every source its share in any stretch of the
sequence. The k-th slot of a source takes the k-th block of its shuffled text,
which starts again when it ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.llm.columns import count_words, text_or_empty
from parcelkit.llm.running_total import running_total
from parcelkit.session import stage

BLOCK_TOKENS = 1024
MAX_EPOCHS = 3  # times a source may be repeated
WEIGHTS = (1, 2, 3)  # of the sources in order, repeating

_TURN = 1 << 32  # the unit interval in whole numbers
_GOLDEN = 1640531527  # _TURN * (2 - golden ratio), rounded to an odd number
_CELLS = 4096  # parts of the unit interval in which a slot looks for its source
_SLOTS_PER_PART = 1 << 18
_ROWS_PER_PART = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Targets of ``source, source_size``: one row per source, plus ``target`` and ``source_no``.

    Sources in code point order, null last, weigh ``weights``, repeating, and share
    the sum of all sizes. A target stops at ``MAX_EPOCHS`` times the source's size;
    what it leaves is shared among the others by weight until no target is above.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    numbered = (
        sizes.withColumn("source_no", F.row_number().over(in_order) - 1)
        .withColumn("w", weight.cast("double"))
        .withColumn("most", (MAX_EPOCHS * F.col("source_size")).cast("double"))
        .withColumn("fills_at", F.col("most") / F.col("w"))
    )
    # Sources fill up in the order of fills_at. Were all before one full, the rest would share
    # what is left at `level` per unit of weight; the first source above that ends the filling.
    earlier = Window.orderBy("fills_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    left = F.sum("source_size").over(total) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weight_left = F.sum("w").over(total) - F.coalesce(F.sum("w").over(earlier), F.lit(0.0))
    levels = numbered.withColumn("level", left / weight_left)
    open_level = F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "source_no", "level")))
    return levels.withColumn("final", open_level.over(total)["level"]).select(
        "source",
        "source_no",
        "source_size",
        F.coalesce(F.least("most", F.col("w") * F.col("final")), "most").alias("target"),
    )


def slot_schedule(targets: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The slots of the mix: ``slot`` (its place), ``source_no`` and ``block`` (rank in the source).

    Every source gets as many slots as its target fills. The few that the schedule
    leaves over at its end follow in the order of their rank.
    """
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0
    n_slots = math.ceil(total / block_tokens)
    by_no = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("target").over(by_no) / F.lit(float(total or 1))
    ends = targets.withColumn("to", F.round(share * _TURN).cast("long")).select(
        "source_no",
        F.coalesce(F.lag("to").over(Window.orderBy("source_no")), F.lit(0)).alias("from"),
        "to",
        F.ceil(F.col("target") / block_tokens).alias("n_blocks"),
    )
    width = _TURN // _CELLS
    cells = ends.where(F.col("to") > F.col("from")).withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("from") / width), F.floor((F.col("to") - 1) / width)))
    )
    slots = (
        spark.range(n_slots)
        .withColumnRenamed("id", "slot")
        .withColumn("point", F.pmod(F.pmod(F.col("slot"), F.lit(_TURN)) * _GOLDEN, F.lit(_TURN)))
        .withColumn("cell", F.floor(F.col("point") / width))
        .join(cells, "cell")
        .where((F.col("point") >= F.col("from")) & (F.col("point") < F.col("to")))
        .select("slot", "source_no", F.floor(F.col("slot") / _SLOTS_PER_PART).alias("part"))
    )
    ranked = running_total(slots, ["source_no"], "part", ["slot"], F.lit(1), "block")
    scheduled = ranked.groupBy("source_no").agg(F.count(F.lit(1)).alias("placed"))
    short = (
        ends.join(scheduled, "source_no", "left")
        .withColumn("placed", F.coalesce("placed", F.lit(0)))
        .where(F.col("n_blocks") > F.col("placed"))
        .withColumn("block", F.explode(F.sequence(F.col("placed"), F.col("n_blocks") - 1)))
        .select((F.lit(n_slots) + F.col("block")).alias("slot"), "source_no", "block")
    )
    return (
        ranked.join(ends.select("source_no", "n_blocks"), "source_no")
        .where(F.col("block") < F.col("n_blocks"))
        .select("slot", "source_no", "block")
        .unionByName(short)
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_tokens: int = BLOCK_TOKENS,
    weights: tuple[int, ...] = WEIGHTS,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """The mix of all ``docs``: ``(documents, pieces)``.

    ``documents`` has ``id_col, size, source_size, target, taken`` per row of
    ``docs``; size is the number of words, null text has none. ``taken`` counts the
    words that the mix takes of the row, repeats included; it never exceeds
    ``MAX_EPOCHS`` times the size, and per source it adds up to the rounded target.
    ``pieces`` lists what each slot holds: ``slot, id_col, start, length`` in words
    of the document. The same rows and seed give the same mix, up to the order of
    rows that are equal in id and size. An empty table gives empty results.
    """
    sized = stage(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            count_words(text_or_empty(F.col(text_col))).alias("size"),
        ),
        "mix-sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    rows = sizes.agg(F.sum("rows")).first()[0] or 0
    targets = stage(source_targets(sizes.drop("rows"), weights), "mix-targets")

    same_source = sized["source"].eqNullSafe(targets["source"])
    shuffled = sized.join(targets, same_source).select(
        "id", "size", "source_no", "source_size", "target", F.xxhash64("id", F.lit(seed)).alias("shuffle")
    )
    n_parts = max(1, rows // _ROWS_PER_PART)
    part = F.floor((F.col("shuffle") / F.lit(2.0**64) + 0.5) * n_parts)
    placed = stage(
        running_total(
            shuffled.withColumn("part", part), ["source_no"], "part", ["shuffle", "id", "size"], F.col("size"), "start"
        ).withColumn("row", F.monotonically_increasing_id()),
        "mix-order",
    )
    # The source's text, repeated as often as the target needs, cut into blocks.
    first = F.col("start") + F.col("epoch") * F.col("source_size")
    end = F.least(first + F.col("size"), F.round("target").cast("long"))
    cut_start = F.greatest("first", F.col("block") * block_tokens)
    cut_end = F.least("end", (F.col("block") + 1) * block_tokens)
    blocks = (
        placed.where("size > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(MAX_EPOCHS - 1))))
        .withColumn("first", first)
        .withColumn("end", end)
        .where("end > first")
        .withColumn(
            "block",
            F.explode(F.sequence(F.floor(F.col("first") / block_tokens), F.floor((F.col("end") - 1) / block_tokens))),
        )
        .select(
            "source_no", "block", "row", "id", (cut_start - F.col("first")).alias("start"), (cut_end - cut_start).alias("length")
        )
    )
    pieces = blocks.join(slot_schedule(targets, block_tokens), ["source_no", "block"])
    taken = pieces.groupBy("row").agg(F.sum("length").alias("taken"))
    documents = placed.join(taken, "row", "left").select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
    )
    return documents, pieces.select("slot", F.col("id").alias(id_col), "start", "length")


def resample(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its words are taken, rounded.

    The columns stay as they are. Documents of sources over their target drop out.
    """
    key = F.struct(F.col(id_col), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))), F.col(source_col))
    keyed = docs.withColumn("_mix_key", F.xxhash64(key))
    taken, _ = mix_sources(keyed, "_mix_key", text_col, source_col)
    repeats = (
        taken.where("taken > 0")
        .groupBy(F.col("_mix_key").alias("_mix_id"))
        .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_times"))
        .where("_times > 0")
    )
    copies = F.explode(F.sequence(F.lit(1), F.col("_times")))
    return keyed.join(repeats, F.col("_mix_key") == F.col("_mix_id")).select(*docs.columns, copies.alias("_copy")).drop("_copy")
