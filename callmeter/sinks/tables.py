"""Idempotent table writes on plain Parquet folders.

Billing runs are rerun after failures, so every write here can be repeated
without duplicating rows:

* :func:`replace_partitions` overwrites only the partitions present in the
  new rows (dynamic partition overwrite) and leaves the others untouched.
* :func:`replace_months` and :func:`replace_period` overwrite whole months or a
  whole period, also when there are no new rows for them.
* :func:`append_new_keys` appends only rows whose key the table lacks.
* :func:`upsert` replaces rows by key inside the touched partitions.

Rows read from the target are materialised in the checkpoint folder before
the target is overwritten, so a job never overwrites what it is reading.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter.session import cut_lineage


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only its own partitions."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def replace_months(df: DataFrame, path: str, months: list[dt.date]) -> None:
    """Write the rows of each of ``months`` to its ``billing_month`` folder, replacing what it held.

    A month without rows ends up empty; other months are untouched. ``df`` is
    read once per month and should be a stored table.
    """
    for month in months:
        rows = df.where(F.col("billing_month") == F.lit(month)).drop("billing_month")
        rows.write.mode("overwrite").parquet(f"{path}/billing_month={month.isoformat()}")


def replace_period(df: DataFrame, path: str, label: str) -> DataFrame:
    """Write ``df`` as the ``period`` named ``label``, replacing what it held; returns the stored rows."""
    folder = f"{path}/period={label}"
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _key_match(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def append_new_keys(df: DataFrame, path: str, keys: list[str],
                    partition_by: list[str] | None = None,
                    narrow_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``.

    Rows repeated inside ``df`` are reduced to one per key first. With
    ``narrow_by`` (a prefix of the key, such as the source file) only the
    existing rows sharing those values with the new rows are read.
    """
    spark = df.sparkSession
    new = df.dropDuplicates(keys)
    existing = read_existing(spark, path)
    if existing is not None:
        if narrow_by:
            touched = new.select(*narrow_by).distinct()
            existing = existing.join(touched, narrow_by, "left_semi")
        old_keys = existing.select(*keys)
        new = new.join(old_keys, _key_match(new, old_keys, keys), "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def upsert(df: DataFrame, path: str, keys: list[str], partition_by: list[str]) -> None:
    """Replace rows of the table at ``path`` by key with the rows of ``df``, and add those with new keys.

    Only partitions holding a new row are rewritten: their old rows without
    a new counterpart are kept, the rest are replaced. Rerunning with the
    same rows leaves the same table. The merged partitions are stored under
    ``_merged`` in the table's folder first; if a run stops while it replaces them,
    the next one finishes that before it reads the table.
    """
    spark, columns, pending = df.sparkSession, df.columns, f"{path}/_merged"
    unfinished = read_existing(spark, pending)
    if unfinished is not None and not unfinished.isEmpty():
        replace_partitions(unfinished, path, partition_by)
    existing = read_existing(spark, path)
    if existing is not None:
        touched = df.select(*partition_by).distinct()
        old = existing.join(touched, partition_by, "left_semi").select(*columns)
        new_keys = df.select(*keys)
        kept = old.join(new_keys, _key_match(old, new_keys, keys), "left_anti")
        df = kept.unionByName(df)
    df.write.mode("overwrite").parquet(pending)
    merged = spark.read.schema(df.schema).parquet(pending)
    replace_partitions(merged, path, partition_by)
    spark.createDataFrame([], merged.schema).write.mode("overwrite").parquet(pending)


def write_call_log(calls: DataFrame, path: str, replace_all: bool = False) -> None:
    """Store a call log in ``call_date`` folders, replacing the dates written or, on request, all.

    Period filters then prune whole folders. Calls without a time go to the
    NULL folder. Adaptive execution sizes the writing tasks by their data: a
    date with very many calls is split over several, and small dates share one.
    """
    dated = calls.withColumn("call_date", F.to_date("date_api_call")).hint("rebalance", F.col("call_date"))
    (dated.write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
     .partitionBy("call_date").parquet(path))
