"""Owners who belong together although their names differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.text import owner_key
from parcelkit.operators.components import connected_components
from parcelkit.operators.joins import join_counted
from parcelkit.session import stage


def owner_groups(records: DataFrame) -> DataFrame:
    """``owner_key, group_owner, n_owners, n_parcels``: owners linked by mailing addresses, directly or through others.

    Names and addresses are compared in upper case with single spaces. Owners of one address are all
    linked to the smallest of them, so an agent's address with very many owners costs
    one link per owner, not one per pair. ``group_owner`` is the smallest name of the group.
    """
    keyed = records.select(owner_key("owner").alias("owner_key"), owner_key("owner_address").alias("address_key"), "parcel_number")
    held = stage(keyed.where("owner_key != ''").distinct(), "owner-addresses")

    at_address = held.where("address_key != ''").select("owner_key", "address_key").distinct()
    first = at_address.groupBy("address_key").agg(F.min("owner_key").alias("first_owner"), F.count(F.lit(1)).alias("n_rows"))
    links = join_counted(at_address, first.where("n_rows > 1"), "address_key")
    grouped = connected_components(links.select(F.col("owner_key").alias("a"), F.col("first_owner").alias("b")))

    parcels = held.select("owner_key", "parcel_number").distinct()
    group = F.coalesce("component", "owner_key").alias("group_owner")
    held_by_group = stage(
        parcels.join(grouped.withColumnRenamed("node", "owner_key"), "owner_key", "left").select("owner_key", group, "parcel_number"),
        "owner-groups",
    )
    owners = held_by_group.select("owner_key", "group_owner").distinct()
    n_owners = owners.groupBy("group_owner").agg(F.count(F.lit(1)).alias("n_owners"))
    n_parcels = held_by_group.groupBy("group_owner").agg(F.count_distinct("parcel_number").alias("n_parcels"))
    sizes = n_owners.join(n_parcels, "group_owner").withColumn("n_rows", F.col("n_owners"))
    return join_counted(owners, sizes, "group_owner").select("owner_key", "group_owner", "n_owners", "n_parcels")
