"""Comparing Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

TABLES = ("api_calls", "merchants", "contracts", "price_tiers", "discount_bands", "call_feed",
          "proposed_tiers", "merchant_status_history", "mail_attempts")


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    got = normalized(spark_df.collect())
    want = normalized(duck_rows(sql, folder))
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n  got  {g}\n  want {w}"
