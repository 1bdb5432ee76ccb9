"""Feed parsing, load audit, late usage and rebilling against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callmeter.functions.time import parse_call_time
from callmeter.plans import feed as feed_jobs
from callmeter.plans.invoices import monthly_invoices
from callmeter.schemas import INVOICE_COLUMNS
from callmeter.sinks import tables
from tests.oracle import assert_same_rows

CASES = [
    ("call_feed_ingest", feed_jobs.call_feed_ingest, feed_jobs.CALL_FEED_INGEST_SQL),
    ("parse_call_time", None, feed_jobs.PARSE_CALL_TIME_SQL),
    ("feed_load_audit", feed_jobs.feed_load_audit, feed_jobs.FEED_LOAD_AUDIT_SQL),
    ("late_usage_adjustments", feed_jobs.late_usage_adjustments, feed_jobs.LATE_USAGE_ADJUSTMENTS_SQL),
    ("invoice_rebill_merge", feed_jobs.invoice_rebill_merge, feed_jobs.INVOICE_REBILL_MERGE_SQL),
]


def _job(name, job):
    if job is None:
        from callmeter.plans import steps
        return steps.parse_call_time
    return job


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_feed_job_matches_reference(spark, sf01, name, job, sql):
    assert_same_rows(_job(name, job)(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_feed_job_on_odd_tables(spark, odd_dir, name, job, sql):
    assert_same_rows(_job(name, job)(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("text,want", [
    ("2024-07-01", dt.datetime(2024, 7, 1)),
    ("2024-07-01 10:11:12", dt.datetime(2024, 7, 1, 10, 11, 12)),
    ("2024-07-01T10:11:12.5", dt.datetime(2024, 7, 1, 10, 11, 12, 500000)),
    ("2024-08-31 23:59:59.999999", dt.datetime(2024, 8, 31, 23, 59, 59, 999999)),
    ("2024-02-30 00:00:00", None),
    ("2024-07-01 24:00:00", None),
    ("2024-07-01 23:59:60", None),
    ("2024-07-01 10:11:12+05:00", None),
    ("2024-07-01 10:11:12.1234567", None),
    ("31/07/2024 10:11", None),
    ("2024-07-01 10:11:12\n", None),
    ("2024-07-01\r", None),
    ("NaT", None),
    ("", None),
])
def test_parse_call_time_cases(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parse_call_time(F.col("t")).alias("v")).first().v
    assert got == want


def test_rebill_merge_is_idempotent(spark, sf01, scratch_dir):
    table = f"{scratch_dir}/invoices"
    monthly_invoices(spark, sf01).write.partitionBy("billing_month").parquet(table)
    changes = feed_jobs.invoice_rebill_merge(spark, sf01).cache()
    feed_jobs.merge_rebill(changes, table)
    first = sorted(spark.read.parquet(table).select(*INVOICE_COLUMNS).collect(), key=repr)
    feed_jobs.merge_rebill(changes, table)
    second = sorted(spark.read.parquet(table).select(*INVOICE_COLUMNS).collect(), key=repr)
    assert first == second
    keys = [(r.billing_month, r.commerce_name, r.commerce_nit, r.commerce_email) for r in second]
    assert len(keys) == len(set(keys))
    final = {(r.billing_month, r.commerce_name, r.commerce_nit, r.commerce_email): r
             for r in changes.collect()}
    table_rows = {(r.billing_month, r.commerce_name, r.commerce_nit, r.commerce_email): r for r in second}
    for k, r in final.items():
        assert table_rows[k].successful_requests == r.successful_requests


def test_jobs_store_what_they_return(spark, sf001, scratch_dir):
    for _ in range(2):  # a second run changes nothing
        calls = feed_jobs.call_feed_ingest(spark, sf001, scratch_dir)
        assert spark.read.parquet(f"{scratch_dir}/calls").count() == calls.count() > 0
        assert spark.read.parquet(f"{scratch_dir}/quarantine").where("reject_reason is null").isEmpty()
        changes = feed_jobs.invoice_rebill_merge(spark, sf001, f"{scratch_dir}/invoices")
        stored = spark.read.parquet(f"{scratch_dir}/invoices").select(*INVOICE_COLUMNS)
        assert changes.select(*INVOICE_COLUMNS).subtract(stored).isEmpty()
        assert stored.count() == stored.distinct().count() >= changes.count() > 0


def test_rebill_keeps_all_other_lines(spark, sf001, scratch_dir, monkeypatch):
    table = f"{scratch_dir}/invoices"
    closed = monthly_invoices(spark, sf001).collect()
    spark.createDataFrame(closed, monthly_invoices(spark, sf001).schema).write.partitionBy("billing_month").parquet(table)

    def stored():
        return {tuple(r[k] for k in feed_jobs.REBILL_KEY): r
                for r in spark.read.parquet(table).select(*INVOICE_COLUMNS).collect()}

    def stop(*args):
        raise InterruptedError

    before = stored()
    # The first run stops after it has stored the merged lines, while it replaces them.
    with monkeypatch.context() as patched:
        patched.setattr(tables, "replace_partitions", stop)
        with pytest.raises(InterruptedError):
            feed_jobs.invoice_rebill_merge(spark, sf001, table)
    changes = {tuple(r[k] for k in feed_jobs.REBILL_KEY): r
               for r in feed_jobs.invoice_rebill_merge(spark, sf001, table).select(*INVOICE_COLUMNS).collect()}
    assert changes and stored() == before | changes
    feed_jobs.invoice_rebill_merge(spark, sf001, table)
    assert stored() == before | changes
