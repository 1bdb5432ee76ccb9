"""Streaming ingestion of raw call files, exactly once per file line.

Each micro-batch of feed rows is reduced to one row per (feed_file,
line_no) with its earliest arrival, stripped of lines already written by
earlier batches, parsed by the same rules as the batch ingestion, and
written to ``calls`` and ``quarantine`` under the batch's own ``batch_id``
partition. A replayed batch overwrites its partition and ignores its own
earlier attempt, so stops and restarts never lose or repeat a line. The
earlier-lines check reads only the files present in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter import schemas
from callmeter.operators import feed
from callmeter.session import output_location
from callmeter.sinks.tables import read_existing, replace_partitions
from callmeter.streaming.changelog import run_until_caught_up, start_continuous, stream_table

FEED_PATTERN = "call_feed*.parquet"
KEYS = ["feed_file", "line_no"]


def _earlier_keys(spark: SparkSession, path: str, batch_id: int, files: list[str]) -> DataFrame | None:
    table = read_existing(spark, path)
    if table is None:
        return None
    return (table.where((F.col("batch_id") < batch_id) & F.col("feed_file").isin(files))
            .select(*KEYS))


def ingest_writer(output_dir: str):
    calls_path = f"{output_dir}/calls"
    quarantine_path = f"{output_dir}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = feed.first_deliveries(batch)
        files = [r.feed_file for r in lines.select("feed_file").distinct().collect()]
        for path in (calls_path, quarantine_path):
            seen = _earlier_keys(spark, path, batch_id, files)
            if seen is not None:
                lines = lines.join(seen, KEYS, "left_anti")
        parsed = feed.parse_lines(lines).withColumn("batch_id", F.lit(batch_id).cast("long"))
        replace_partitions(parsed.where(F.col("line_kind") == feed.ACCEPTED)
                           .select(*feed.INGESTED, "batch_id"), calls_path, ["batch_id"])
        replace_partitions(parsed.where(F.col("line_kind") == feed.REJECTED)
                           .select(*feed.QUARANTINE, "batch_id"), quarantine_path, ["batch_id"])

    return write


def _ingest_stream(spark: SparkSession, feed_folder: str, output_dir: str, pattern: str,
                   files_per_batch: int | None):
    source = stream_table(spark, feed_folder, pattern, schemas.CALL_FEED, files_per_batch)
    return source.writeStream.foreachBatch(ingest_writer(output_dir))


def run_call_ingest(spark: SparkSession, feed_folder: str, output_dir: str,
                    pattern: str = FEED_PATTERN, files_per_batch: int | None = None) -> DataFrame:
    """Ingest every feed file that has arrived; returns all accepted call rows so far."""
    run_until_caught_up(_ingest_stream(spark, feed_folder, output_dir, pattern, files_per_batch),
                        f"{output_dir}/checkpoint")
    return ingested_calls(spark, output_dir)


def start_call_ingest(spark: SparkSession, feed_folder: str, output_dir: str, every: str = "1 minute",
                      pattern: str = FEED_PATTERN, files_per_batch: int | None = None):
    """Ingest feed files as they arrive; returns the running query."""
    return start_continuous(_ingest_stream(spark, feed_folder, output_dir, pattern, files_per_batch),
                            f"{output_dir}/checkpoint", every)


def ingested_calls(spark: SparkSession, output_dir: str) -> DataFrame:
    """All accepted call rows written so far by a call-ingest stream."""
    calls = read_existing(spark, f"{output_dir}/calls")
    if calls is None:
        return spark.createDataFrame([], schemas.INGESTED_CALLS)
    return calls.select(*feed.INGESTED)


def streaming_call_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed call rows from the arriving feed, each accepted line exactly once."""
    return run_call_ingest(spark, source_dir, output_dir or output_location(spark, "streaming_call_ingest", source_dir))
