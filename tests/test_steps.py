"""Every billing step against its reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from callmeter.plans import invoices, steps
from tests.oracle import assert_same_rows

CASES = [
    ("scan_calls", steps.scan_calls, steps.SCAN_CALLS_SQL),
    ("scan_merchants", steps.scan_merchants, steps.SCAN_MERCHANTS_SQL),
    ("filter_active", steps.filter_active, steps.FILTER_ACTIVE_SQL),
    ("filter_period", steps.filter_period, steps.FILTER_PERIOD_SQL),
    ("monthly_usage", steps.monthly_usage, steps.MONTHLY_USAGE_SQL),
    ("filter_complete_keys", steps.filter_complete_keys, steps.FILTER_COMPLETE_KEYS_SQL),
    ("merchant_call_detail", steps.merchant_call_detail, steps.MERCHANT_CALL_DETAIL_SQL),
    ("enrich_calls", steps.enrich_calls, steps.ENRICH_CALLS_SQL),
    ("billing_month", steps.billing_month, steps.BILLING_MONTH_SQL),
    ("status_counts", steps.status_counts, steps.STATUS_COUNTS_SQL),
    ("monthly_usage_by_name", steps.monthly_usage_by_name, steps.MONTHLY_USAGE_BY_NAME_SQL),
    ("assign_contract", steps.assign_contract, steps.ASSIGN_CONTRACT_SQL),
    ("price_flat", steps.price_flat, steps.PRICE_FLAT_SQL),
    ("price_volume_tiers", steps.price_volume_tiers, steps.PRICE_VOLUME_TIERS_SQL),
    ("discount_on_failures", steps.discount_on_failures, steps.DISCOUNT_ON_FAILURES_SQL),
    ("rebate_per_unit", steps.rebate_per_unit, steps.REBATE_PER_UNIT_SQL),
    ("unpriced_usage", steps.unpriced_usage, steps.UNPRICED_USAGE_SQL),
    ("vat_and_total", steps.vat_and_total, steps.VAT_AND_TOTAL_SQL),
    ("format_money", steps.format_money, steps.FORMAT_MONEY_SQL),
    ("render_template", steps.render_template, steps.RENDER_TEMPLATE_SQL),
    ("sort_invoices", steps.sort_invoices, steps.SORT_INVOICES_SQL),
    ("invoice_ledger", invoices.invoice_ledger, invoices.INVOICE_LEDGER_SQL),
    ("spreadsheet_path_invoices", invoices.spreadsheet_path_invoices, invoices.SPREADSHEET_PATH_INVOICES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_step_matches_reference(spark, sf01, name, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_step_on_odd_tables(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
