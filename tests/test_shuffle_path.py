"""Key jobs give the same answers when no table is broadcast automatically.

At cluster scale the merchant and contract tables exceed the broadcast
threshold, so joins run as shuffle joins; this runs that plan on test data.
"""

from __future__ import annotations

import pytest

from callmeter.plans import feed, invoices, profiling, reports, statements
from tests.oracle import assert_same_rows

CASES = [
    ("monthly_invoices", invoices.monthly_invoices, invoices.MONTHLY_INVOICES_SQL),
    ("invoice_ledger", invoices.invoice_ledger, invoices.INVOICE_LEDGER_SQL),
    ("statement_outbox", statements.statement_outbox, statements.STATEMENT_OUTBOX_SQL),
    ("billing_control_totals", reports.billing_control_totals, reports.BILLING_CONTROL_TOTALS_SQL),
    ("unbilled_usage", profiling.unbilled_usage, profiling.UNBILLED_USAGE_SQL),
    ("orphan_calls", profiling.orphan_calls, profiling.ORPHAN_CALLS_SQL),
    ("merchant_identity_groups", profiling.merchant_identity_groups, profiling.MERCHANT_IDENTITY_GROUPS_SQL),
    ("invoice_rebill_merge", feed.invoice_rebill_merge, feed.INVOICE_REBILL_MERGE_SQL),
]


@pytest.fixture()
def no_auto_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_shuffle_joins_match_reference(spark, sf01, no_auto_broadcast, name, job, sql):
    df = job(spark, sf01)
    if name == "monthly_invoices":
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert_same_rows(df, sql, sf01)


def test_hot_merchant_counts_exactly(spark, no_auto_broadcast):
    import datetime as dt
    import random
    from decimal import Decimal

    from callmeter import schemas
    from callmeter.plans.invoices import invoice_lines

    # Made-up call log: merchant m0 makes a third of all calls.
    rnd = random.Random(7)
    merchants = [(f"m{i}", 1000 + i % 30, f"Name {i % 40}", "Active", f"m{i % 35}@x.example") for i in range(60)]
    calls = []
    for k in range(6000):
        mid = "m0" if k % 3 == 0 else f"m{rnd.randrange(1, 70)}"
        when = dt.datetime(2024, 6, 25) + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 75))
        calls.append((when, mid, rnd.choice(["Successful", "Unsuccessful", "Pending", None]), rnd.choice([0, 1, None])))
    got = {(r.commerce_name, r.commerce_nit, r.commerce_email, r.billing_month): (r.successful_requests,
                                                                                  r.unsuccessful_requests)
           for r in invoice_lines(
               spark.createDataFrame(calls, schemas.CALLS).repartition(16),
               spark.createDataFrame(merchants, schemas.MERCHANTS),
               spark.createDataFrame([(1000 + i, "A") for i in range(30)], schemas.CONTRACTS),
               spark.createDataFrame([("A", 0, None, Decimal("300"))], schemas.PRICE_TIERS),
               spark.createDataFrame([], schemas.DISCOUNT_BANDS)).collect()}
    by_id = {m[0]: m for m in merchants}
    want = {}
    for when, mid, status, _ in calls:
        if mid not in by_id or not (dt.datetime(2024, 7, 1) <= when < dt.datetime(2024, 9, 1)):
            continue
        m = by_id[mid]
        key = (m[2], m[1], m[4], when.date().replace(day=1))
        s, u = want.get(key, (0, 0))
        want[key] = (s + (status == "Successful"), u + (status == "Unsuccessful"))
    assert got == want
