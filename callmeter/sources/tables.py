"""Reading the billing tables with their declared schemas.

A table is read from ``<folder>/<name>.<format>``. Before the read the stored
schema is compared with the declared one, so a missing column or a column of
another type fails at once instead of turning into NULLs later.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from callmeter import schemas
from callmeter.sinks.files import is_folder, open_filesystem


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it as another type."""


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


#: Columns that a stored table may be divided by; filters use them to skip whole folders.
FOLDER_COLUMNS = ["call_date"]


def files_lacking_columns(spark: SparkSession, folder: str, declared: T.StructType) -> DataFrame:
    """(path, missing) for each Parquet file under ``folder`` without all declared columns.

    Tasks read the file footers; files that fit give no row.
    """
    names = declared.names

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column(0).to_pylist():
                filesystem, inside = open_filesystem(path)
                with filesystem.open_input_file(inside) as file:
                    stored = set(pq.read_schema(file).names)
                if missing := [n for n in names if n not in stored]:
                    found.append({"path": path, "missing": ", ".join(missing)})
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([("path", pa.string()), ("missing", pa.string())]))

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path")
    return files.mapInArrow(check, "path string, missing string")


def read_declared(spark: SparkSession, path: str, declared: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read ``path``: the declared columns in order, then the columns that its folders are named by.

    Fails if the table lacks a declared column or stores it as another type. A
    table made of several files fails if any of them lacks a column, which
    would otherwise read as NULL. The returned DataFrame is lazy and prunes the
    scan to the columns a query uses.
    """
    df = spark.read.format(fmt).load(path)
    check_schema(df.schema, declared, path)
    if fmt == "parquet" and is_folder(spark, path):
        lacking = files_lacking_columns(spark, path, declared).first()
        if lacking:
            raise SchemaMismatch(f"{lacking.path}: missing column {lacking.missing}")
    return df.select(*declared.names, *[c for c in FOLDER_COLUMNS if c in df.columns])


def scan_calls(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The call log: date_api_call, commerce_id, ask_status, is_related, as stored."""
    return read_declared(spark, path, schemas.CALLS, fmt).select(*schemas.CALLS.names)


def scan_merchants(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The merchant table: id, tax id (NIT), name, status and billing email, as stored."""
    return read_declared(spark, path, schemas.MERCHANTS, fmt)


class BillingTables:
    """The billing tables of one folder, each read lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def read(self, name: str, declared: T.StructType) -> DataFrame:
        return read_declared(self.spark, self.path(name), declared, self.fmt)

    @cached_property
    def calls(self) -> DataFrame:
        return self.read("api_calls", schemas.CALLS)

    @cached_property
    def merchants(self) -> DataFrame:
        return self.read("merchants", schemas.MERCHANTS)

    @cached_property
    def contracts(self) -> DataFrame:
        return self.read("contracts", schemas.CONTRACTS)

    @cached_property
    def price_tiers(self) -> DataFrame:
        return self.read("price_tiers", schemas.PRICE_TIERS)

    @cached_property
    def discount_bands(self) -> DataFrame:
        return self.read("discount_bands", schemas.DISCOUNT_BANDS)

    @cached_property
    def call_feed(self) -> DataFrame:
        return self.read("call_feed", schemas.CALL_FEED)

    @cached_property
    def proposed_tiers(self) -> DataFrame:
        return self.read("proposed_tiers", schemas.PRICE_TIERS)

    @cached_property
    def merchant_status_history(self) -> DataFrame:
        return self.read("merchant_status_history", schemas.STATUS_HISTORY)

    @cached_property
    def mail_attempts(self) -> DataFrame:
        return self.read("mail_attempts", schemas.MAIL_ATTEMPTS)
