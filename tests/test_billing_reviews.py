"""Billing reviews, call log jobs and the delivery log against their reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from callmeter.config import BillingPeriod
from callmeter.operators.validation import BillingInputError, assert_no_overlap
from callmeter.plans import billing_reviews, call_log, delivery
from tests.oracle import assert_same_rows

CASES = [
    ("tariff_what_if", billing_reviews.tariff_what_if, billing_reviews.TARIFF_WHAT_IF_SQL),
    ("repeated_call_overcharge", billing_reviews.repeated_call_overcharge,
     billing_reviews.REPEATED_CALL_OVERCHARGE_SQL),
    ("invoices_by_status_history", billing_reviews.invoices_by_status_history,
     billing_reviews.INVOICES_BY_STATUS_HISTORY_SQL),
    ("idle_contracts", billing_reviews.idle_contracts, billing_reviews.IDLE_CONTRACTS_SQL),
    ("call_log_by_date", call_log.call_log_by_date, call_log.CALL_LOG_BY_DATE_SQL),
    ("peak_call_rate", call_log.peak_call_rate, call_log.PEAK_CALL_RATE_SQL),
    ("statement_delivery_log", delivery.statement_delivery_log, delivery.STATEMENT_DELIVERY_LOG_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference(spark, name, job, sql, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_same_rows(job(spark, folder), sql, folder)


def test_peak_spans_cross_slots(spark, scratch_dir):
    start = dt.datetime(2024, 7, 1)
    # Calls just before and after the bounds of ten-minute slots, and one exactly a span later.
    offsets = [599.0, 599.5, 600.0, 658.999999, 659.0, 1199.0, 1230.0]
    rows = [(start + dt.timedelta(seconds=s), "a", "Successful", None) for s in offsets]
    spark.createDataFrame(rows + rows[:2], "date_api_call timestamp_ntz, commerce_id string, ask_status string, "
                          "is_related int").write.parquet(f"{scratch_dir}/api_calls.parquet")
    (row,) = call_log.peak_call_rate(spark, scratch_dir).collect()
    assert tuple(row) == ("a", 7, 4, start + dt.timedelta(seconds=599))


def test_peak_rate_shuffles_calls_once(spark, sf001):
    plan = call_log.peak_call_rate(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # By slot, and then one row per merchant and task.
    assert plan.count("Exchange hashpartitioning") == 2


def test_call_log_is_replaced_as_a_whole(spark, sf001, odd_dir, scratch_dir):
    call_log.call_log_by_date(spark, odd_dir, scratch_dir)
    assert_same_rows(call_log.call_log_by_date(spark, sf001, scratch_dir), call_log.CALL_LOG_BY_DATE_SQL, sf001)


def test_delivery_log_keeps_other_periods(spark, sf001, scratch_dir):
    spring = BillingPeriod.of("2024-05-01", "2024-07-01")
    before = delivery.statement_delivery_log(spark, sf001, scratch_dir, spring)
    rows = sorted(before.collect())
    for _ in range(2):
        delivery.statement_delivery_log(spark, sf001, scratch_dir)
    assert rows and sorted(before.collect()) == rows


def test_overlapping_proposed_tiers_fail(spark):
    tiers = spark.createDataFrame([("A", 0, 10), ("A", 10, None)], "plan_id string, min_units long, max_units long")
    with pytest.raises(BillingInputError, match="A"):
        assert_no_overlap(tiers)
