"""A Merkle tree over a dataset: one digest for all of it, and a proof for each row.

The digest of a row is a leaf. Rows of a group (such as a language) are ordered,
and runs of ``arity`` neighbours are digested again until one node is left, the
group's subtree root. The subtree roots form a tree of their own, whose root
stands for the dataset. A row's proof holds the digests beside its path, so that
anyone with the row and its proof can recompute the root.

A level is a table of nodes numbered within their group. Each is joined with
its siblings, whose numbers follow from its own; the first node of every run then
emits the parent. The joins are on group and number, so that a group with most of
the rows is spread like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.llm.common import saved

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]

_NODE = ["tree", "number", "size", "digest"]
_EACH_STEP = "array<struct<slot:int,siblings:array<string>>>"


def digest(parts: Column) -> Column:
    """Hexadecimal SHA-256 of an array of texts, one after the other."""
    return F.sha2(F.array_join(parts, ""), 256)


def leaf_digest(values: list[Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(F.array(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                            for t in texts]))


def number_within(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``number``, from 0 in each group by ``order``, and ``size``, the rows of the group.

    Rows are sorted over all tasks; a group that spans several tasks continues
    where the task before it stopped. Nulls come first and form a group.
    """
    parts = saved(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                  .withColumn("_row", F.monotonically_increasing_id()), "manifest-rows")
    task = F.shiftright("_row", 33)  # rows are numbered from 0 in the bits below
    before = Window.partitionBy("_group").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    runs = (parts.groupBy(F.col(group).alias("_group"), task.alias("_task"))
            .agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
            .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
            .withColumn("size", F.sum("_rows").over(Window.partitionBy("_group"))))
    return (parts.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (task == F.col("_task")))
            .withColumn("number", F.col("_before") + F.col("_row") - F.col("_first"))
            .select(*rows.columns, "number", "size"))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``siblings``: the digests of the other nodes of each node's run, in order."""
    found = nodes
    for shift in range(1, arity):
        if arity & (arity - 1) == 0:
            number = F.col("number").bitwiseXOR(F.lit(shift))
        else:
            slot = F.col("number") % arity
            number = F.col("number") - slot + (slot + shift) % arity
        sibling = nodes.select("tree", number.alias("number"), F.struct(
            F.col("number").alias("at"), F.col("digest").alias("of")).alias(f"_sibling_{shift}"))
        found = found.join(sibling, ["tree", "number"], "left")
    siblings = F.array_sort(F.array_compact(F.array(*[f"_sibling_{k}" for k in range(1, arity)])))
    return found.select(*_NODE, siblings["of"].alias("siblings"))


def build_levels(leaves: DataFrame, arity: int = 2) -> list[DataFrame]:
    """All levels over ``leaves`` (tree, number, size, digest), from the leaves up, as stored tables with ``siblings``.

    A tree ends at the level where it has one node. An empty table has no levels.
    """
    levels, nodes = [], leaves
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest:
        levels.append(saved(_with_siblings(nodes, arity), "manifest-level"))
        first = levels[-1].where((F.col("number") % arity == 0) & (F.col("size") > 1))
        nodes = first.select("tree", F.floor(F.col("number") / arity).alias("number"),
                             F.ceil(F.col("size") / arity).alias("size"),
                             digest(F.concat(F.array("digest"), "siblings")).alias("digest"))
        largest = -(-largest // arity) if largest > 1 else 0
    return levels


def prove(levels: list[DataFrame], arity: int = 2, tops: DataFrame | None = None) -> DataFrame:
    """(tree, number, subroot, path) for every leaf, passing paths down from the subtree roots.

    ``tops`` has a row (tree, path) per tree if its root is a leaf of another tree:
    the path from there on. Each step of a path is the node's slot in its run and
    the digests of the others.
    """
    above = None
    for depth, level in reversed(list(enumerate(levels))):
        ends = level.where("size = 1")
        ends = ends.join(tops, "tree") if tops else ends.withColumn("path", F.expr(f"CAST(array() AS {_EACH_STEP})"))
        found = ends.select("tree", "number", F.col("digest").alias("subroot"), "path")
        if above is not None:
            parents = above.withColumnRenamed("number", "_parent")
            step = F.array(F.struct((F.col("number") % arity).cast("int").alias("slot"), "siblings"))
            inner = level.where("size > 1").withColumn("_parent", F.floor(F.col("number") / arity))
            found = found.union(inner.join(parents, ["tree", "_parent"]).select(
                "tree", "number", "subroot", F.concat(step, "path").alias("path")))
        # Storing a small level now and then keeps the plan of the large ones short.
        above = saved(found, "manifest-paths") if depth and depth % 6 == 0 else found
    return above


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    def step(node: Column, at: Column) -> Column:
        return digest(F.concat(F.slice(at["siblings"], 1, at["slot"]), F.array(node),
                               F.slice(at["siblings"], at["slot"] + 1, F.size(at["siblings"]))))
    return F.aggregate(path, leaf, step)


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path."""
    return digest(F.flatten(path["siblings"]))


def dataset_manifest(documents: DataFrame, arity: int = 2) -> DataFrame:
    """The manifest of ``documents``, with a check of received copies.

    Returns a row per document: (doc_id, leaf, subroot, root, path, received_leaf).
    Leaves are made of ``LEAF_COLUMNS`` and grouped by ``lang``, ascending by
    ``doc_id``. ``received_leaf`` is the leaf of the struct column ``received``, which
    holds these columns as they arrived elsewhere; without it, or where it
    is null, that of the row. Nulls come first and are leaves like others;
    rows with equal ids are ordered by their digest. An empty table gives no rows.
    """
    leaf = leaf_digest([F.col(c) for c in LEAF_COLUMNS])
    received = F.when(F.col("received").isNotNull(), leaf_digest([F.col("received")[c] for c in LEAF_COLUMNS])
                      ) if "received" in documents.columns else F.lit(None).cast("string")
    # The tree of a language is named by its bytes, so that null and any text stay apart.
    rows = documents.select("doc_id", F.coalesce(F.concat(F.lit("1"), F.hex(F.col("lang").cast("binary"))), F.lit("0"))
                            .alias("tree"), leaf.alias("digest"), F.coalesce(received, leaf).alias("received_leaf"))
    leaves = saved(number_within(rows, "tree", ["doc_id", "digest"]), "manifest-leaves")
    levels = build_levels(leaves.select(*_NODE), arity)
    subroots = reduce(DataFrame.union, [x.where("size = 1").select("tree", "digest") for x in levels]
                      or [leaves.select("tree", "digest")])
    ordered = saved(number_within(subroots.select(F.lit("").alias("all"), F.col("tree").alias("of"), "digest"), "all", ["of"]),
                    "manifest-subroots")
    top = build_levels(ordered.select(F.col("all").alias("tree"), "number", "size", "digest"), arity)
    if not top:
        return leaves.selectExpr("doc_id", "digest leaf", "digest subroot", "digest root", f"cast(null as {_EACH_STEP}) path",
                                 "received_leaf")
    root = top[-1].first()["digest"]
    tops = saved(prove(top, arity).join(ordered.select("number", "of"), "number")
                 .select(F.col("of").alias("tree"), "path"), "manifest-tops")
    return leaves.join(prove(levels, arity, tops), ["tree", "number"]).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root).alias("root"), "path", "received_leaf")
