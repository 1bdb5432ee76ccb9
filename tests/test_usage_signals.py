"""Active merchants, level shifts and outages against reference SQL and exact counts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from callmeter.config import BillingPeriod
from callmeter.plans import usage_signals as jobs
from tests.oracle import duck_rows, normalized


def rounded(rows):
    return normalized([tuple(round(v, 5) if isinstance(v, float) else v for v in r) for r in rows])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.usage_change_points, jobs.USAGE_CHANGE_POINTS_SQL),
                                     (jobs.merchant_outages, jobs.MERCHANT_OUTAGES_SQL)], ids=["shifts", "outages"])
def test_job_matches_reference(spark, job, sql, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    got, want = rounded(job(spark, folder).collect()), rounded(duck_rows(sql, folder))
    assert got == want and (want or tables == "odd")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_active_merchants_are_close_to_exact_counts(spark, scratch_dir, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    found = jobs.active_merchants_any_period(spark, folder, output_dir=scratch_dir).collect()
    exact = {r[:2]: r[2] for r in duck_rows("""
        WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2024-08-31',
                                                                         INTERVAL 1 DAY) g(d)),
        seen AS (SELECT DISTINCT commerce_id, CAST(date_api_call AS DATE) AS day FROM api_calls WHERE commerce_id IS NOT NULL)
        SELECT a.day, b.day, count(DISTINCT s.commerce_id) FROM days a JOIN days b ON a.day <= b.day
        LEFT JOIN seen s ON s.day BETWEEN a.day AND b.day GROUP BY 1, 2""", folder)}
    assert len(found) == len(exact) == 1953
    for row in found:
        assert abs(row.approx_merchants - exact[row.first_day, row.last_day]) <= 0.05 * exact[row.first_day, row.last_day]


def test_stored_summaries_answer_later_questions(spark, sf001, scratch_dir):
    for month in ("2024-07-01", "2024-08-01"):
        start = dt.date.fromisoformat(month)
        period = BillingPeriod(start, start + dt.timedelta(days=31))
        jobs.active_merchants_any_period(spark, sf001, period=period, output_dir=scratch_dir).count()
    ranges = spark.createDataFrame([(dt.date(2024, 7, 15), dt.date(2024, 8, 15)), (dt.date(1999, 1, 1), dt.date(1999, 1, 2))],
                                   "first_day date, last_day date")
    summaries = spark.read.schema("ids binary, call_date date").parquet(scratch_dir)
    found = {r.first_day.year: r.approx_merchants for r in jobs.active_in_ranges(summaries, ranges).collect()}
    ((exact,),) = duck_rows("""SELECT count(DISTINCT commerce_id) FROM api_calls
                               WHERE CAST(date_api_call AS DATE) BETWEEN '2024-07-15' AND '2024-08-15'""", sf001)
    assert found[1999] == 0 and abs(found[2024] - exact) <= 0.05 * exact
