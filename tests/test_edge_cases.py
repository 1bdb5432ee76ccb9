"""Row-level edge cases of billing, built in memory."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from callmeter import schemas
from callmeter.operators.validation import BillingInputError
from callmeter.plans.invoices import invoice_lines
from callmeter.plans.statements import outbox

TIERS = [("A", 0, None, D("300"))]
BANDS = [("A", 5, None, D("0.10"))]


def ts(text):
    return dt.datetime.fromisoformat(text)


def bill(spark, calls, merchants, contracts=((100, "A"),), tiers=TIERS, bands=BANDS):
    return invoice_lines(
        spark.createDataFrame(list(calls), schemas.CALLS),
        spark.createDataFrame(list(merchants), schemas.MERCHANTS),
        spark.createDataFrame(list(contracts), schemas.CONTRACTS),
        spark.createDataFrame(list(tiers), schemas.PRICE_TIERS),
        spark.createDataFrame(list(bands), schemas.DISCOUNT_BANDS))


M1 = ("m1", 100, "Uno", "Active", "uno@x.example")


def test_period_bounds(spark):
    calls = [(ts("2024-06-30 23:59:59.999999"), "m1", "Successful", 1),
             (ts("2024-07-01 00:00:00"), "m1", "Successful", 1),
             (ts("2024-08-31 23:59:59.999999"), "m1", "Successful", 1),
             (ts("2024-09-01 00:00:00"), "m1", "Successful", 1),
             (None, "m1", "Successful", 1)]
    rows = {r.billing_month: r.successful_requests for r in bill(spark, calls, [M1]).collect()}
    assert rows == {dt.date(2024, 7, 1): 1, dt.date(2024, 8, 1): 1}


@pytest.mark.parametrize("status", ["Inactive", "active", " Active", "ACTIVE", "Activo", None])
def test_status_other_than_active_is_not_billed(spark, status):
    merchant = ("m1", 100, "Uno", status, "uno@x.example")
    assert bill(spark, [(ts("2024-07-02 10:00:00"), "m1", "Successful", 0)], [merchant]).count() == 0


def test_unknown_and_null_ids_are_not_billed(spark):
    calls = [(ts("2024-07-02 10:00:00"), "M1", "Successful", 0),
             (ts("2024-07-02 10:00:00"), None, "Successful", 0),
             (ts("2024-07-02 10:00:00"), "m1 ", "Successful", 0)]
    assert bill(spark, calls, [M1]).count() == 0


def test_month_with_only_other_statuses_has_zero_line(spark):
    calls = [(ts("2024-07-02 10:00:00"), "m1", s, 0) for s in ("Pending", None, "", "successful", " Successful")]
    [row] = bill(spark, calls, [M1]).collect()
    assert (row.successful_requests, row.unsuccessful_requests) == (0, 0)
    assert row.commission_amount == D("0.00") and row.pricing_status == "priced"


def test_repeats_and_related_flags_all_bill(spark):
    calls = [(ts("2024-07-02 10:00:00"), "m1", "Successful", rel) for rel in (0, 1, None, 0)]
    [row] = bill(spark, calls, [M1]).collect()
    assert row.successful_requests == 4


def test_ids_sharing_identity_pool_before_tiering(spark):
    merchants = [M1, ("m2", 100, "Uno", "Active", "uno@x.example")]
    calls = ([(ts("2024-07-02 10:00:00"), "m1", "Unsuccessful", 0)] * 3
             + [(ts("2024-07-03 10:00:00"), "m2", "Unsuccessful", 0)] * 3
             + [(ts("2024-07-03 10:00:00"), "m2", "Successful", 0)] * 10)
    [row] = bill(spark, calls, merchants).collect()
    assert (row.successful_requests, row.unsuccessful_requests) == (10, 6)
    assert row.discount_rate == D("0.1000") and row.commission_amount == D("2700.00")


def test_namesakes_bill_apart_but_share_a_statement(spark):
    merchants = [M1, ("m2", 200, "Uno", "Active", "dos@x.example")]
    calls = [(ts("2024-07-02 10:00:00"), "m1", "Successful", 0),
             (ts("2024-07-02 10:00:00"), "m2", "Successful", 0)]
    lines = bill(spark, calls, merchants, contracts=((100, "A"), (200, "A")))
    assert lines.count() == 2
    [message] = outbox(lines).collect()
    assert message.recipient == "uno@x.example" and message.html_body.count("<tr>") == 2


def test_null_email_is_invoiced_but_not_deliverable(spark):
    merchant = ("m1", 100, "Uno", "Active", None)
    lines = bill(spark, [(ts("2024-07-02 10:00:00"), "m1", "Successful", 0)], [merchant])
    assert lines.count() == 1
    [message] = outbox(lines).collect()
    assert message.recipient is None and message.deliverable is False


def test_repeated_merchant_id_fails(spark):
    with pytest.raises(BillingInputError, match="repeated_id"):
        bill(spark, [], [M1, ("m1", 101, "Otro", "Active", "o@x.example")])


def test_overlapping_bands_fail(spark):
    with pytest.raises(BillingInputError, match="overlapping_bands"):
        bill(spark, [], [M1], bands=[("A", 5, 10, D("0.1")), ("A", 10, None, D("0.2"))])


def test_overlapping_tiers_fail(spark):
    with pytest.raises(BillingInputError, match="overlapping_tiers"):
        bill(spark, [], [M1], tiers=[("A", 0, None, D("300")), ("A", 100, 200, D("250"))])


def test_two_contracts_for_one_nit_fail(spark):
    with pytest.raises(BillingInputError, match="repeated_contract"):
        bill(spark, [], [M1], contracts=((100, "A"), (100, "B")))


def test_gaps_are_legal(spark):
    tiers = [("A", 0, 10, D("300")), ("A", 12, None, D("200"))]
    calls = [(ts("2024-07-02 10:00:00"), "m1", "Successful", 0)] * 11
    [row] = bill(spark, calls, [M1], tiers=tiers).collect()
    assert row.pricing_status == "tier_gap" and row.commission_amount is None


def test_empty_calls_give_empty_outputs_with_schemas(spark):
    lines = bill(spark, [], [M1])
    assert lines.count() == 0
    assert [f.name for f in lines.schema.fields] == schemas.INVOICE_COLUMNS
    assert outbox(lines).count() == 0


def test_plan_has_no_python_or_nested_loop_work(spark, sf01):
    from callmeter.plans.invoices import monthly_invoices
    plan = monthly_invoices(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
    assert "PushedFilters: [IsNotNull(date_api_call), GreaterThanOrEqual(date_api_call" in plan


def test_policies(spark):
    from callmeter.config import BillingPolicy, LEDGER_POLICY, SPREADSHEET_POLICY
    with pytest.raises(ValueError):
        BillingPolicy(grain="merchant_id")
    merchants = [M1, ("m2", 200, "Uno", "Active", None), ("m3", 300, "Tres", "Active", "t@x.example")]
    calls = [(ts("2024-07-02 10:00:00"), m, "Successful", 0) for m in ("m1", "m2", "m3")]
    args = (spark.createDataFrame(calls, schemas.CALLS), spark.createDataFrame(merchants, schemas.MERCHANTS),
            spark.createDataFrame([(100, "A"), (200, "A")], schemas.CONTRACTS),
            spark.createDataFrame(TIERS, schemas.PRICE_TIERS), spark.createDataFrame(BANDS, schemas.DISCOUNT_BANDS))
    sheet = {r.commerce_name: r for r in invoice_lines(*args, policy=SPREADSHEET_POLICY).collect()}
    assert set(sheet) == {"Uno", "Tres"} and sheet["Uno"].commerce_nit == 100
    assert sheet["Tres"].pricing_status == "no_contract" and sheet["Tres"].total_amount == D("0.00")
    ledger = {r.commerce_name: r for r in invoice_lines(*args, policy=LEDGER_POLICY).collect()}
    assert ledger["Uno"].successful_requests == 2 and ledger["Uno"].commerce_nit == 100
    assert ledger["Uno"].commerce_email == "uno@x.example" and ledger["Tres"].total_amount is None


def test_scale_shapes_of_ranking_and_outbox(spark, sf01):
    from callmeter.plans.reports import top_merchants_by_revenue
    from callmeter.plans.invoices import monthly_invoices
    from callmeter.plans.statements import outbox
    top = top_merchants_by_revenue(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in top
    box = outbox(monthly_invoices(spark, sf01))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in box.split("Aggregate")[0]
