"""Writing one binary file per row, or one Parquet file per group, from the executors.

Each task writes its files straight to the target folder through
pyarrow's filesystem layer (local, HDFS or object stores, by URI). A file is
first written under a temporary name and then moved into place, so readers
never see half a file and a retried task simply replaces it with identical
bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlparse

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def qualified_folder(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme Spark would use for it.

    A path without a scheme belongs to the cluster's default file system, which
    only the session's Hadoop settings name, so it is completed before tasks
    see it.
    """
    filesystem, path = _hadoop(spark, folder)
    return filesystem.makeQualified(path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    filesystem, place = _hadoop(spark, path)
    return filesystem.isDirectory(place)


def _hadoop(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def open_filesystem(folder: str):
    """The filesystem and in-filesystem path of ``folder``, a plain path or a URI.

    Spark's names for S3 (``s3a``, ``s3n``) are understood.
    """
    from pyarrow import fs

    scheme = urlparse(folder).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), urlparse(folder).path
    if scheme in ("s3a", "s3n"):
        folder = "s3" + folder[len(scheme):]
    if len(scheme) > 1:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def write_files(df: DataFrame, folder: str, name_col: str = "file_name",
                content_col: str = "content") -> DataFrame:
    """Write ``content`` of each row to ``folder/<name>``; returns (file_name, bytes).

    The returned DataFrame is lazy: the files are written when it is
    evaluated, for example by ``count()``. File names must be unique.
    """
    folder = qualified_folder(df.sparkSession, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_filesystem(folder)
        filesystem.create_dir(base, recursive=True)
        for pdf in batches:
            sizes = []
            for name, content in zip(pdf[name_col], pdf[content_col]):
                final = f"{base.rstrip('/')}/{name}"
                temp = f"{base.rstrip('/')}/.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(temp) as out:
                    out.write(bytes(content))
                filesystem.move(temp, final)
                sizes.append(len(content))
            yield pd.DataFrame({"file_name": pdf[name_col], "bytes": pd.Series(sizes, dtype="int64")})

    return df.select(F.col(name_col), F.col(content_col)).mapInPandas(
        write, "file_name string, bytes long")


_FILES = 500  # small files read before their rows are handed on


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Consecutive rows with the same ``key``, without it; a run ends with its batch."""
    for batch in batches:
        rows, start = batch.drop_columns([key]), 0
        for value, same in groupby(batch.column(key).to_pylist()):
            size = sum(1 for _ in same)
            yield value, rows.slice(start, size)
            start += size


def write_groups(df: DataFrame, folder: str, key: str) -> DataFrame:
    """Write the rows of each ``key`` to ``folder/<key>=<value>/rows.parquet``; returns each file's ``path``.

    Rows with the same ``key`` must follow each other in one partition of ``df``;
    they keep their order. Values must be fit for folder names. The returned
    DataFrame is lazy, as that of :func:`write_files`.
    """
    folder = qualified_folder(df.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_filesystem(folder)
        paths = []
        for value, runs in groupby(_runs(batches, key), lambda run: run[0]):
            group = f"{base.rstrip('/')}/{key}={value}"
            filesystem.create_dir(group, recursive=True)
            temp = f"{group}/.{uuid.uuid4().hex}.tmp"
            _, rows = next(runs)
            with filesystem.open_output_stream(temp) as out, pq.ParquetWriter(out, rows.schema) as writer:
                writer.write_batch(rows)
                for _, rows in runs:
                    writer.write_batch(rows)
            paths.append(f"{group}/rows.parquet")
            filesystem.move(temp, paths[-1])
        yield pa.RecordBatch.from_arrays([pa.array(paths, type=pa.string())], ["path"])

    return df.mapInArrow(write, "path string")


def read_groups(files: DataFrame, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of the ``files`` that :func:`write_groups` wrote under ``folder``, read by their paths.

    No folder is listed, which takes longer than reading where each holds a few rows.
    """
    folder = qualified_folder(files.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = open_filesystem(folder)
        for batch in batches:
            paths = batch.column(0).to_pylist()
            for start in range(0, len(paths), _FILES):
                tables = []
                for path in paths[start:start + _FILES]:
                    with filesystem.open_input_file(path) as file:
                        tables.append(pq.read_table(file, columns=schema.names))
                yield from pa.concat_tables(tables).combine_chunks().to_batches(max_chunksize=10_000)

    return files.select("path").mapInArrow(read, schema)
