"""Closing a period twice leaves the same outputs as closing it once."""

from __future__ import annotations

import os

from callmeter.plans.invoices import MONTHLY_INVOICES_SQL
from callmeter.plans.period_run import billing_period_run, close_period, output_paths
from callmeter.config import DEFAULT_PERIOD
from callmeter.sources.tables import BillingTables
from tests.oracle import assert_same_rows


def _snapshot(spark, out):
    paths = output_paths(out, DEFAULT_PERIOD)
    inv = sorted(spark.read.parquet(paths["invoices"]).collect(), key=repr)
    box = sorted(spark.read.parquet(paths["outbox"]).collect(), key=repr)
    files = {}
    for name in sorted(os.listdir(paths["workbooks"])):
        with open(os.path.join(paths["workbooks"], name), "rb") as fh:
            files[name] = fh.read()
    return inv, box, files


def test_rerun_leaves_same_outputs(spark, sf01, scratch_dir):
    out = os.path.join(scratch_dir, "close")
    first = billing_period_run(spark, sf01, out)
    assert_same_rows(first, MONTHLY_INVOICES_SQL, sf01)
    snap1 = _snapshot(spark, out)
    second = billing_period_run(spark, sf01, out)
    assert_same_rows(second, MONTHLY_INVOICES_SQL, sf01)
    snap2 = _snapshot(spark, out)
    assert snap1 == snap2
    inv, box, files = snap2
    keys = [(r.billing_month, r.commerce_name, r.commerce_nit, r.commerce_email) for r in inv]
    assert len(keys) == len(set(keys))
    assert len(box) == len({r.commerce_name for r in box})
    assert not any(n.startswith(".") for n in files)


def test_other_months_untouched(spark, sf01, scratch_dir):
    out = os.path.join(scratch_dir, "close")
    from callmeter.config import BillingPeriod
    june = BillingPeriod.of("2024-06-01", "2024-07-01")
    billing_period_run(spark, sf01, out, period=june)
    before = sorted(spark.read.parquet(output_paths(out, june)["invoices"])
                    .where("billing_month = DATE'2024-06-01'").collect(), key=repr)
    billing_period_run(spark, sf01, out)
    after = sorted(spark.read.parquet(output_paths(out, june)["invoices"])
                   .where("billing_month = DATE'2024-06-01'").collect(), key=repr)
    assert before == after and before


def test_months_without_lines_are_emptied(spark, sf001, scratch_dir):
    tables = BillingTables(spark, sf001)
    full = close_period(spark, tables, scratch_dir).count()
    # The log is corrected: all calls of August are withdrawn.
    tables.calls = tables.calls.where("date_api_call < '2024-08-01'")
    july = close_period(spark, tables, scratch_dir)
    assert 0 < july.count() < full
    assert [r.billing_month.month for r in july.select("billing_month").distinct().collect()] == [7]
    tables.calls = tables.calls.where("false")
    assert close_period(spark, tables, scratch_dir).count() == 0
    assert spark.read.parquet(output_paths(scratch_dir, DEFAULT_PERIOD)["outbox"]).count() == 0


def test_every_message_names_an_existing_workbook(spark, odd_dir, scratch_dir):
    close_period(spark, BillingTables(spark, odd_dir), scratch_dir)
    box = spark.read.parquet(output_paths(scratch_dir, DEFAULT_PERIOD)["outbox"]).collect()
    assert box and all(os.path.isfile(r.attachment_path) for r in box)
    assert len({r.attachment_path for r in box}) == len(box)
