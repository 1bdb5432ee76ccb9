"""Merchant rows that belong to one business.

Rows are linked through keys they share: a tax id or a normalised email. Every
row is linked to the smallest row of each of its keys, which joins the same rows
as linking all pairs would, with one link per row and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmeter.operators import components


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component label of every node: the smallest node id in its component.

    ``edges`` has columns (node, key); ``nodes`` has column (node). Nodes
    without edges are components of one.
    """
    least = edges.groupBy("key").agg(F.min("node").alias("b"))
    found = components.connected_components(edges.join(least, "key").select(F.col("node").alias("a"), "b"))
    return (nodes.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("label")))


def merchant_identity_groups(merchants: DataFrame) -> DataFrame:
    """Group merchant ids linked through a shared NIT or email, transitively.

    Emails compare after trimming spaces and lower-casing. ``group_id`` is
    the smallest commerce_id of the group; ``group_size`` counts its rows.
    """
    nit_edges = (merchants.where(F.col("commerce_nit").isNotNull())
                 .select(F.col("commerce_id").alias("node"),
                         F.concat(F.lit("nit:"), F.col("commerce_nit").cast("string")).alias("key")))
    email_edges = (merchants.where(F.col("commerce_email").isNotNull())
                   .select(F.col("commerce_id").alias("node"),
                           F.concat(F.lit("email:"), F.lower(F.trim(F.col("commerce_email")))).alias("key")))
    nodes = merchants.select(F.col("commerce_id").alias("node"))
    comp = connected_components(nit_edges.unionByName(email_edges), nodes)
    sizes = (merchants.select(F.col("commerce_id").alias("node")).join(comp, "node")
             .groupBy("label").agg(F.count(F.lit(1)).alias("group_size")))
    return (merchants.select(F.col("commerce_id").alias("node"))
            .join(comp, "node").join(sizes, "label")
            .select(F.col("node").alias("commerce_id"), F.col("label").alias("group_id"), "group_size"))
