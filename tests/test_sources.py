"""Declared-schema reads and idempotent feed loading."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from callmeter import schemas
from callmeter.plans.feed import CALL_FEED_INGEST_SQL, load_feed
from callmeter.sinks.tables import write_call_log
from callmeter.sources.tables import SchemaMismatch, read_declared, scan_calls
from tests.oracle import assert_same_rows


def test_missing_column_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "calls.parquet")
    spark.createDataFrame([(dt.datetime(2024, 7, 1), "m1", "Successful")],
                          "date_api_call timestamp_ntz, commerce_id string, ask_status string").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column is_related"):
        read_declared(spark, path, schemas.CALLS)


def test_other_type_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "calls.parquet")
    spark.createDataFrame([(dt.datetime(2024, 7, 1), "m1", "Successful", "1")],
                          "date_api_call timestamp_ntz, commerce_id string, ask_status string, is_related string"
                          ).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="is_related is string"):
        read_declared(spark, path, schemas.CALLS)


def test_declared_columns_in_order(spark, sf01):
    df = read_declared(spark, os.path.join(sf01, "merchants.parquet"), schemas.MERCHANTS)
    assert df.schema.fieldNames() == schemas.MERCHANTS.fieldNames()
    assert [f.dataType for f in df.schema.fields] == [f.dataType for f in schemas.MERCHANTS.fields]


def test_feed_loads_once(spark, sf01, scratch_dir):
    calls = os.path.join(scratch_dir, "calls")
    quarantine = os.path.join(scratch_dir, "quarantine")
    load_feed(spark, sf01, calls, quarantine)
    load_feed(spark, sf01, calls, quarantine)
    loaded = spark.read.parquet(calls).select(
        "feed_file", "line_no", "received_at", "date_api_call", "commerce_id", "ask_status", "is_related")
    assert_same_rows(loaded, CALL_FEED_INGEST_SQL, sf01)
    rejected = spark.read.parquet(quarantine)
    assert rejected.count() == rejected.select("feed_file", "line_no").distinct().count() > 0
    assert rejected.where("reject_reason IS NULL").count() == 0


def test_date_partitioned_call_log_prunes_and_bills_the_same(spark, sf01, scratch_dir):
    from callmeter.plans.invoices import MONTHLY_INVOICES_SQL, monthly_invoices
    from callmeter.sinks.tables import write_call_log
    from callmeter.sources.tables import BillingTables

    folder = os.path.join(scratch_dir, "tables")
    os.makedirs(folder)
    for name in ("merchants", "contracts", "price_tiers", "discount_bands"):
        os.symlink(os.path.join(sf01, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    write_call_log(BillingTables(spark, sf01).calls, os.path.join(folder, "api_calls.parquet"))
    df = monthly_invoices(spark, folder)
    assert_same_rows(df, MONTHLY_INVOICES_SQL, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(call_date" in plan


def test_feed_redelivered_on_a_later_day_loads_once(spark, scratch_dir):
    from callmeter.plans.feed import load_feed_rows

    # Made-up raw call file, delivered again four days later.
    lines = ["date_api_call,commerce_id,ask_status,is_related",
             "2024-07-01 10:00:00,m1,Successful,1", "2024-07-01 11:00:00,m2,Unsuccessful,", "bad line"]
    first = dt.datetime(2024, 7, 2, 1, 0)
    again = dt.datetime(2024, 7, 6, 1, 0)
    def rows(at):
        return spark.createDataFrame([("node-1/day1.csv", i + 1, at, text) for i, text in enumerate(lines)],
                                     schemas.CALL_FEED)
    calls = os.path.join(scratch_dir, "calls")
    quarantine = os.path.join(scratch_dir, "quarantine")
    load_feed_rows(rows(first), calls, quarantine)
    load_feed_rows(rows(again), calls, quarantine)
    loaded = spark.read.parquet(calls).collect()
    assert sorted(r.line_no for r in loaded) == [2, 3]
    assert {r.received_at for r in loaded} == {first}
    assert [r.line_no for r in spark.read.parquet(quarantine).collect()] == [4]


def test_one_file_without_a_column_fails(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/api_calls.parquet"
    calls = spark.read.parquet(f"{sf001}/api_calls.parquet")
    calls.limit(500).write.parquet(path)
    assert scan_calls(spark, path).count() == 500
    calls.limit(10).drop("ask_status").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="ask_status"):
        scan_calls(spark, path)


def test_dated_call_log_has_the_declared_columns(spark, sf001, scratch_dir):
    write_call_log(scan_calls(spark, f"{sf001}/api_calls.parquet"), f"{scratch_dir}/log")
    assert scan_calls(spark, f"{scratch_dir}/log").columns == ["date_api_call", "commerce_id", "ask_status", "is_related"]
