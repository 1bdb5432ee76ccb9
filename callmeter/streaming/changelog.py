"""Stream sources and a replay-safe changelog sink for streaming aggregates.

An aggregate in update mode emits, per micro-batch, the rows whose value
changed. The changelog stores each batch's rows in its own ``batch_id``
partition, written with dynamic partition overwrite, so a batch replayed
after a failure replaces its own partition instead of adding rows. The
current table is the latest row per key over all batches; compaction is a
plain rewrite of that view.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callmeter.sinks.tables import read_existing, replace_partitions


def stream_table(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the tables of ``folder`` whose names match ``pattern``.

    A table may be one Parquet file or a folder of part files. Files are taken in arrival order; ``files_per_batch`` bounds a
    micro-batch so a backlog is worked off in steps.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def changelog_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each batch to the changelog at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        replace_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"])

    return write


def latest(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The newest row of each key in the changelog (NULL key parts compare equal).

    A ``max_by`` aggregation keeps one candidate per key and task before the
    shuffle, so a key updated in many batches never gathers its versions in
    one task. Before the first row is written the result is empty, with the
    columns of ``schema``.
    """
    columns = schema.fieldNames()
    values = [c for c in columns if c not in keys]
    log = read_existing(spark, path)
    if log is None:
        return spark.createDataFrame([], schema)
    newest = F.max_by(F.struct(*values), "batch_id").alias("_row")
    merged = log.groupBy(*keys).agg(newest)
    return merged.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*columns)


def run_until_caught_up(query_builder, checkpoint: str) -> None:
    """Start the query with ``availableNow`` and wait until all input is processed."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_continuous(query_builder, checkpoint: str, every: str):
    """Start the query with a processing-time trigger; returns the running query."""
    return query_builder.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
