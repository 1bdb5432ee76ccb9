"""Invoice reports against their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from callmeter.plans import reports
from tests.oracle import assert_same_rows

CASES = [
    ("report_layout_ledger", reports.report_layout_ledger, reports.REPORT_LAYOUT_LEDGER_SQL),
    ("report_layout_workbook", reports.report_layout_workbook, reports.REPORT_LAYOUT_WORKBOOK_SQL),
    ("report_layout_email", reports.report_layout_email, reports.REPORT_LAYOUT_EMAIL_SQL),
    ("merchant_period_totals", reports.merchant_period_totals, reports.MERCHANT_PERIOD_TOTALS_SQL),
    ("revenue_by_plan_month", reports.revenue_by_plan_month, reports.REVENUE_BY_PLAN_MONTH_SQL),
    ("discount_totals", reports.discount_totals, reports.DISCOUNT_TOTALS_SQL),
    ("tier_mix", reports.tier_mix, reports.TIER_MIX_SQL),
    ("top_merchants_by_revenue", reports.top_merchants_by_revenue, reports.TOP_MERCHANTS_BY_REVENUE_SQL),
    ("month_over_month_change", reports.month_over_month_change, reports.MONTH_OVER_MONTH_CHANGE_SQL),
    ("failure_rate_by_merchant_month", reports.failure_rate_by_merchant_month,
     reports.FAILURE_RATE_BY_MERCHANT_MONTH_SQL),
    ("path_reconciliation", reports.path_reconciliation, reports.PATH_RECONCILIATION_SQL),
    ("billing_control_totals", reports.billing_control_totals, reports.BILLING_CONTROL_TOTALS_SQL),
    ("tier_headroom", reports.tier_headroom, reports.TIER_HEADROOM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference(spark, sf01, name, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_on_odd_tables(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_control_totals_law(spark, sf01):
    for r in reports.billing_control_totals(spark, sf01).collect():
        assert r.successful_requests + r.unsuccessful_requests <= r.calls_of_active <= r.calls_in_period
