"""What is behind invoice lines: shares, days and tier crossings, against their reference SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from callmeter.plans import line_breakdowns as jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.invoice_line_split, jobs.INVOICE_LINE_SPLIT_SQL),
    (jobs.daily_revenue_accrual, jobs.DAILY_REVENUE_ACCRUAL_SQL),
    (jobs.tier_crossing_time, jobs.TIER_CROSSING_TIME_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, job, sql, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_same_rows(job(spark, folder), sql, folder)


def test_cents_left_over_go_to_the_largest_fractions(spark):
    month = dt.date(2024, 7, 1)
    lines = {"a": ("100.00", [1, 1, 1]), "b": ("0.05", [3, 3, 1, 0]), "c": ("7.00", [0, 0]), "d": (None, [2, 1]),
             "e": ("99999999999999.99", [10**9, 7, 1])}
    rows = [({"name": n}, month, f"id{k}", w, total and Decimal(total)) for n, (total, ws) in lines.items() for k, w in enumerate(ws)]
    df = spark.createDataFrame(rows, "line struct<name:string>, billing_month date, commerce_id string, weight bigint, "
                                     "total decimal(18,2)")
    shares = defaultdict(list)
    for row in jobs.split_by_share(df, "total", "weight", "commerce_id").orderBy("line", "commerce_id").collect():
        shares[row.line.name].append(row.share_amount)
    assert shares["a"] == [Decimal("33.34"), Decimal("33.33"), Decimal("33.33")]
    assert shares["b"] == [Decimal("0.02"), Decimal("0.02"), Decimal("0.01"), 0]
    assert shares["c"] == [0, 0] and shares["d"] == [None, None]
    assert sum(shares["e"]) == Decimal(lines["e"][0])


def test_nth_call_among_calls_at_one_time(spark):
    start = dt.datetime(2024, 7, 31, 23, 59, 59, 999_998)
    times = [start] * 3 + [start + dt.timedelta(microseconds=1)] * 2 + [start + dt.timedelta(microseconds=2)] * 2
    calls = spark.createDataFrame([("ab"[k % 2], t) for k, t in enumerate(times)], "commerce_id string, date_api_call timestamp_ntz")
    ids = spark.createDataFrame([("a", (None,)), ("b", (None,))], "commerce_id string, line struct<name:string>")
    july, august = dt.date(2024, 7, 1), dt.date(2024, 8, 1)
    wanted = spark.createDataFrame([((None,), m, n) for m, n in ((july, 3), (july, 4), (july, 5), (august, 2))],
                                   "line struct<name:string>, billing_month date, nth bigint")
    found = {(r.billing_month, r.nth): r.crossed_at for r in jobs.find_nth_calls(calls, ids, wanted).collect()}
    assert found == {(july, 3): times[0], (july, 4): times[3], (july, 5): times[3], (august, 2): times[5]}
