"""Streaming jobs: final state equals the batch answer, across stops and restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from callmeter.config import DEFAULT_PERIOD
from callmeter.plans.feed import CALL_FEED_INGEST_SQL
from callmeter.plans.invoices import MONTHLY_INVOICES_SQL
from callmeter.sources.tables import BillingTables
from callmeter.streaming import ingest, usage
from tests.oracle import assert_same_rows


def test_monthly_usage_stream(spark, sf01):
    assert_same_rows(usage.streaming_monthly_usage(spark, sf01), usage.STREAMING_MONTHLY_USAGE_SQL, sf01)


def test_streams_on_odd_tables(spark, odd_dir):
    assert_same_rows(usage.streaming_monthly_usage(spark, odd_dir), usage.STREAMING_MONTHLY_USAGE_SQL, odd_dir)
    assert_same_rows(usage.streaming_invoice_estimate(spark, odd_dir), MONTHLY_INVOICES_SQL, odd_dir)
    assert_same_rows(usage.streaming_discount_watch(spark, odd_dir), usage.STREAMING_DISCOUNT_WATCH_SQL, odd_dir)
    assert_same_rows(ingest.streaming_call_ingest(spark, odd_dir), CALL_FEED_INGEST_SQL, odd_dir)


def test_invoice_estimate_stream(spark, sf01):
    assert_same_rows(usage.streaming_invoice_estimate(spark, sf01), MONTHLY_INVOICES_SQL, sf01)


def test_discount_watch_stream(spark, sf01):
    assert_same_rows(usage.streaming_discount_watch(spark, sf01), usage.STREAMING_DISCOUNT_WATCH_SQL, sf01)


def test_call_ingest_stream(spark, sf01):
    assert_same_rows(ingest.streaming_call_ingest(spark, sf01), CALL_FEED_INGEST_SQL, sf01)


def _split(src: str, dst: str, prefix: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` files in stored order; returns their paths."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dst, f"{prefix}_{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_ingest_survives_restart_and_redelivery(spark, sf01, scratch_dir):
    staging = os.path.join(scratch_dir, "staging")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    parts = _split(os.path.join(sf01, "call_feed.parquet"), staging, "call_feed", 6)
    out = os.path.join(scratch_dir, "out")
    for p in parts[:3]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    ingest.run_call_ingest(spark, landing, out, files_per_batch=1).count()
    for p in parts[3:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    # The first part lands again under another name: a file delivered twice.
    os.link(parts[0], os.path.join(landing, "call_feed_900.parquet"))
    got = ingest.run_call_ingest(spark, landing, out, files_per_batch=2)
    assert_same_rows(got, CALL_FEED_INGEST_SQL, sf01)


def test_usage_stream_survives_restart(spark, sf01, scratch_dir):
    staging = os.path.join(scratch_dir, "staging")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    parts = _split(os.path.join(sf01, "api_calls.parquet"), staging, "api_calls", 5)
    out = os.path.join(scratch_dir, "out")
    for p in parts[:2]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    usage.run_monthly_usage(spark, landing, out, files_per_batch=1).count()
    for p in parts[2:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    got = usage.run_monthly_usage(spark, landing, out, files_per_batch=1)
    assert_same_rows(got, usage.STREAMING_MONTHLY_USAGE_SQL, sf01)


def test_invoice_estimate_survives_restart(spark, sf01, scratch_dir):
    staging = os.path.join(scratch_dir, "staging")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    parts = _split(os.path.join(sf01, "api_calls.parquet"), staging, "api_calls", 4)
    out = os.path.join(scratch_dir, "out")
    tables = BillingTables(spark, sf01)
    for p in parts[:2]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    usage.run_invoice_estimate(spark, tables, landing, out, files_per_batch=1).count()
    for p in parts[2:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    got = usage.run_invoice_estimate(spark, tables, landing, out, files_per_batch=1)
    assert_same_rows(got, MONTHLY_INVOICES_SQL, sf01)


def test_continuous_streams_converge(spark, sf01, scratch_dir):
    tables = BillingTables(spark, sf01)
    outs = {name: os.path.join(scratch_dir, name) for name in ("usage", "billed", "ingest")}
    queries = [
        usage.start_monthly_usage(spark, sf01, outs["usage"], every="1 second"),
        usage.start_monthly_usage(spark, sf01, outs["billed"], every="1 second", period=DEFAULT_PERIOD),
        ingest.start_call_ingest(spark, sf01, outs["ingest"], every="1 second"),
    ]
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    assert_same_rows(usage.current_monthly_usage(spark, outs["usage"]), usage.STREAMING_MONTHLY_USAGE_SQL, sf01)
    assert_same_rows(usage.current_invoice_estimate(spark, tables, outs["billed"]), MONTHLY_INVOICES_SQL, sf01)
    assert_same_rows(usage.current_discount_watch(spark, tables, outs["billed"]), usage.STREAMING_DISCOUNT_WATCH_SQL, sf01)
    assert_same_rows(ingest.ingested_calls(spark, outs["ingest"]), CALL_FEED_INGEST_SQL, sf01)


def test_streams_before_any_input(spark, sf01, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    tables = BillingTables(spark, sf01)
    counts = usage.run_monthly_usage(spark, landing, os.path.join(scratch_dir, "u"))
    estimate = usage.run_invoice_estimate(spark, tables, landing, os.path.join(scratch_dir, "e"))
    watch = usage.run_discount_watch(spark, tables, landing, os.path.join(scratch_dir, "w"))
    calls = ingest.run_call_ingest(spark, landing, os.path.join(scratch_dir, "i"))
    for df in (counts, estimate, watch, calls):
        assert df.count() == 0
    assert estimate.columns[:4] == ["billing_month", "commerce_name", "commerce_nit", "commerce_email"]
    assert counts.columns == ["commerce_id", "billing_month", "successful_requests", "unsuccessful_requests",
                              "other_requests"]


def test_streams_read_tables_stored_as_folders(spark, sf001, scratch_dir):
    source = os.path.join(scratch_dir, "tables")
    for name in ("api_calls", "merchants", "contracts", "price_tiers", "discount_bands"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        (table.repartition(3) if name == "api_calls" else table).write.parquet(f"{source}/{name}.parquet")
    from_folder = usage.streaming_monthly_usage(spark, source).collect()
    assert from_folder and sorted(from_folder, key=str) == sorted(
        usage.streaming_monthly_usage(spark, sf001).collect(), key=str)


def test_second_call_reads_only_new_files(spark, sf01, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    for name in ("merchants", "contracts", "price_tiers", "discount_bands"):
        shutil.copyfile(os.path.join(sf01, f"{name}.parquet"), os.path.join(source, f"{name}.parquet"))
    staging = os.path.join(scratch_dir, "staging")
    os.makedirs(staging)
    jobs = [usage.streaming_monthly_usage, usage.streaming_invoice_estimate, usage.streaming_discount_watch]
    for part in _split(os.path.join(sf01, "api_calls.parquet"), staging, "api_calls", 2):
        landed = os.path.join(source, os.path.basename(part))
        os.link(part, landed)
        found = [job(spark, source) for job in jobs]
        # Calls that were counted are not read again: an emptied file changes nothing.
        os.unlink(landed)
        pq.write_table(pq.read_table(part).slice(0, 0), landed)
    for df, sql in zip(found, [usage.STREAMING_MONTHLY_USAGE_SQL, MONTHLY_INVOICES_SQL, usage.STREAMING_DISCOUNT_WATCH_SQL]):
        assert_same_rows(df, sql, sf01)
