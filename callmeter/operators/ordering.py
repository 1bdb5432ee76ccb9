"""Numbering rows in a global order without funnelling them into one task.

``row_number()`` over an unpartitioned window moves every row to a single
task. Here the rows are range-partitioned and sorted by Spark, materialised in
the checkpoint folder, and each partition's starting offset is computed from
the per-partition row counts, a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str = "line_position") -> DataFrame:
    """Add ``name``, numbering rows from 1 in the order given by ``order``."""
    ordered = cut_lineage(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()))
    keyed = (ordered.withColumn("_part", F.shiftright(F.col("_rid"), _ROW_BITS))
             .withColumn("_row", F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    counts = keyed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (keyed.join(F.broadcast(offsets), on="_part", how="inner")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_row") + 1).cast("bigint"))
            .drop("_rid", "_part", "_row", "_offset"))
