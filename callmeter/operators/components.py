"""Connected components of a graph given as a table of edges.

Every node carries a label, at first its own id. In each round a node offers
the smallest label among its neighbours to itself and to the node its present
label names, so that whole trees are joined at once; then each label is
replaced by the label of the node it names. The number of rounds grows with
the logarithm of the longest chain, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmeter.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, a table with columns (a, b).

    ``component`` is the smallest node id that can be reached. Ids may be of
    any type that has an order. Edges with a NULL end are ignored. Each round
    is stored in the checkpoint folder, so a lost executor repeats one round
    at most. Aggregations are partial before they shuffle, and the joins have
    one row per node on one side, so a busy node can be split over tasks.
    """
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = links.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    while True:
        nearest = (links.join(labels.select(F.col("node").alias("b"), "label"), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("offer")))
        current = labels.join(nearest, "node")
        offers = (current.select("node", "offer")
                  .union(current.select(F.col("label"), F.col("offer")))
                  .groupBy("node").agg(F.min("offer").alias("offer")))
        lowered = (labels.join(offers, "node")
                   .select("node", F.col("label").alias("before"), F.least("label", "offer").alias("label")))
        named = lowered.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = cut_lineage(lowered.join(named, "label")
                             .select("node", "before", F.col("next").alias("label")))
        if labels.where(F.col("label") != F.col("before")).isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.select("node", "label")
