"""Session-level locations: the checkpoint folder and default output folders."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A folder already set on the SparkContext wins. When the session names
    none, ``_checkpoints`` under the session's warehouse folder is used, the
    other location a cluster configures as shared storage.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or warehouse_location(spark, "_checkpoints")
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir() or conf


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Survives the loss of executors, unlike a local checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run's intermediate tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex}"


def warehouse_location(spark: SparkSession, name: str) -> str:
    """A folder named ``name`` under the session's warehouse folder."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/{name}"


def output_location(spark: SparkSession, name: str, source_dir: str) -> str:
    """The default folder for what a job named ``name`` writes from the tables in ``source_dir``.

    It stays the same in every run, and two source folders never share one.
    """
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_location(spark, name)}/source={source}"
