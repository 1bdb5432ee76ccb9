"""Reading the call log from a relational database in parallel slices by call time.

The table is read by ``slices`` tasks, each with its own connection and a
WHERE clause on the slicing column. The first slice also takes rows below
the lower bound and rows with a NULL time, the last one rows at or above the
upper bound, so every row is read exactly once whatever the bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def time_slices(column: str, lower: dt.datetime, upper: dt.datetime, slices: int) -> list[str]:
    """WHERE clauses that split a table into ``slices`` disjoint parts covering every row."""
    if slices < 1:
        raise ValueError("slices must be at least 1")
    if upper <= lower:
        raise ValueError("upper bound must be after the lower bound")
    step = (upper - lower) / slices
    bounds = [lower + step * i for i in range(1, slices)]

    def lit(t: dt.datetime) -> str:
        return f"'{t.isoformat(sep=' ', timespec='microseconds')}'"

    if not bounds:
        return ["1 = 1"]
    clauses = [f"{column} < {lit(bounds[0])} OR {column} IS NULL"]
    for lo, hi in zip(bounds, bounds[1:]):
        clauses.append(f"{column} >= {lit(lo)} AND {column} < {lit(hi)}")
    clauses.append(f"{column} >= {lit(bounds[-1])}")
    return clauses


def scan_database(spark: SparkSession, url: str, table: str, column: str,
                  lower: dt.datetime, upper: dt.datetime, slices: int,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """The database table ``table`` read through JDBC in ``slices`` parallel slices."""
    return spark.read.jdbc(url, table, predicates=time_slices(column, lower, upper, slices),
                           properties=properties or {})
