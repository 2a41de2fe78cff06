"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node it can reach.

    Alternates two steps that keep components and shorten paths: each node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows. Both are
    a minimum per node and a join, so a node with very many links needs no task of its own.
    """
    edges = stage(links.where("a != b").select("a", "b").distinct(), "links")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.where("a != b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        smaller = down.join(least, "a")
        edges = stage(
            smaller.select("a", F.col("least").alias("b"))
            .unionByName(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")))
            .where("a != b")
            .distinct(),
            "links",
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node either hangs on one smaller node or has others hanging on it, never both."""
    ends = edges.select(F.col("a").alias("node"), F.when(F.col("a") > F.col("b"), 1).otherwise(2).alias("uses")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("uses"))
    )
    # A node that hangs on one other has one row of 1; a centre has only rows of 0.
    used = ends.groupBy("node").agg(F.sum("uses").alias("up"), F.count_if(F.col("uses") == 0).alias("down"))
    return used.where("up > 1 OR (up = 1 AND down > 0)").isEmpty()
