"""Profiles, validations and usage analytics against reference SQL or brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from callmeter.operators import metering
from callmeter.operators.identity import connected_components
from callmeter.plans import profiling, usage_analytics
from callmeter.schemas import CALLS
from callmeter.sources.tables import BillingTables
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    ("category_counts", profiling.category_counts, profiling.CATEGORY_COUNTS_SQL),
    ("call_quality_profile", profiling.call_quality_profile, profiling.CALL_QUALITY_PROFILE_SQL),
    ("repeated_call_rows", profiling.repeated_call_rows, profiling.REPEATED_CALL_ROWS_SQL),
    ("orphan_calls", profiling.orphan_calls, profiling.ORPHAN_CALLS_SQL),
    ("unbilled_usage", profiling.unbilled_usage, profiling.UNBILLED_USAGE_SQL),
    ("merchant_validation", profiling.merchant_validation, profiling.MERCHANT_VALIDATION_SQL),
    ("tariff_validation", profiling.tariff_validation, profiling.TARIFF_VALIDATION_SQL),
    ("namesake_merchants", profiling.namesake_merchants, profiling.NAMESAKE_MERCHANTS_SQL),
    ("pooled_merchant_ids", profiling.pooled_merchant_ids, profiling.POOLED_MERCHANT_IDS_SQL),
    ("merchant_identity_groups", profiling.merchant_identity_groups, profiling.MERCHANT_IDENTITY_GROUPS_SQL),
    ("daily_usage", usage_analytics.daily_usage, usage_analytics.DAILY_USAGE_SQL),
    ("related_call_summary", usage_analytics.related_call_summary, usage_analytics.RELATED_CALL_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_profile_matches_reference(spark, sf01, name, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_profile_on_odd_tables(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_tasks_that_count_copies_follow_the_log(spark, monkeypatch):
    monkeypatch.setattr(metering, "CALLS_PER_TASK", 100)
    at = dt.datetime(2024, 7, 1)
    rows = [(at + dt.timedelta(seconds=k % 1900), "a", None, None) for k in range(2000)]
    counted = metering.count_copies(spark.createDataFrame(rows, CALLS))
    assert counted.rdd.getNumPartitions() == 20
    assert sorted(r.copies for r in counted.collect()) == [1] * 1800 + [2] * 100


def test_connected_components_brute_force(spark):
    # A chain, a star, a lone node and a cycle, checked against union-find.
    edges = [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("c", "k3"), ("d", "k3"),
             ("e", "k4"), ("f", "k4"), ("g", "k4"), ("h", "k5"), ("i", "k5"), ("i", "k6"), ("h", "k6")]
    nodes = sorted({n for n, _ in edges} | {"z"})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    want = {n: min(ms) for ms in comp.values() for n in ms}
    e = spark.createDataFrame(edges, "node string, key string")
    v = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r.node: r.label for r in connected_components(e, v).collect()}
    assert got == want


def test_long_chain_settles(spark):
    n = 64
    edges = [(f"n{i:03d}", f"k{i}") for i in range(n)] + [(f"n{i + 1:03d}", f"k{i}") for i in range(n)]
    e = spark.createDataFrame(edges, "node string, key string")
    v = spark.createDataFrame([(f"n{i:03d}",) for i in range(n + 1)], "node string")
    labels = {r.label for r in connected_components(e, v).collect()}
    assert labels == {"n000"}


def test_approx_active_merchants_within_five_percent(spark, sf01):
    got = {r.call_date: (r.calls, r.approx_merchants)
           for r in usage_analytics.approx_active_merchants(spark, sf01).collect()}
    exact = duck_rows("""
        SELECT CAST(date_api_call AS DATE), count(*), count(DISTINCT commerce_id) FROM api_calls
        WHERE commerce_id IS NOT NULL AND date_api_call >= TIMESTAMP '2024-07-01'
          AND date_api_call < TIMESTAMP '2024-09-01' GROUP BY 1""", sf01)
    assert len(got) == len(exact)
    for day, calls, distinct in exact:
        assert got[day][0] == calls
        assert abs(got[day][1] - distinct) <= 0.05 * distinct


def test_usage_quantiles_rank_tolerance(spark, sf01):
    usage = duck_rows("""
        SELECT CAST(date_trunc('month', c.date_api_call) AS DATE) AS m,
               count(*) FILTER (WHERE c.ask_status = 'Successful') AS s
        FROM api_calls c JOIN merchants m ON c.commerce_id = m.commerce_id
        WHERE m.commerce_status = 'Active' AND c.date_api_call >= TIMESTAMP '2024-07-01'
          AND c.date_api_call < TIMESTAMP '2024-09-01'
        GROUP BY m.commerce_name, m.commerce_nit, m.commerce_email, 1""", sf01)
    by_month = {}
    for m, s in usage:
        by_month.setdefault(m, []).append(s)
    rows = usage_analytics.usage_distribution_quantiles(spark, sf01).collect()
    assert len(rows) == len(by_month)
    for r in rows:
        values = sorted(by_month[r.billing_month])
        n = len(values)
        assert r.usage_rows == n
        tol = math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_spike_detection_brute_force(spark, sf01):
    out = usage_analytics.failure_spike_detection(spark, sf01).collect()
    calls = BillingTables(spark, sf01).calls.where(
        F.col("commerce_id").isNotNull()
        & (F.col("date_api_call") >= F.lit("2024-05-01 00:00:00").cast("timestamp_ntz"))
        & (F.col("date_api_call") < F.lit("2024-09-01 00:00:00").cast("timestamp_ntz"))).toPandas()
    calls["day"] = calls["date_api_call"].dt.date
    calls["s"] = calls["ask_status"] == "Successful"
    calls["u"] = calls["ask_status"] == "Unsuccessful"
    daily = calls.groupby(["commerce_id", "day"])[["s", "u"]].sum().reset_index()
    daily["n"] = daily["s"] + daily["u"]
    tot = daily.groupby("commerce_id")[["n", "u"]].sum()
    expected = {}
    for r in daily.itertuples():
        if not (dt.date(2024, 7, 1) <= r.day < dt.date(2024, 9, 1)):
            continue
        n_o = tot.loc[r.commerce_id, "n"] - r.n
        u_o = tot.loc[r.commerce_id, "u"] - r.u
        spike = False
        if n_o > 0 and r.n > 0:
            p = min(max(u_o, 0.5), n_o - 0.5) / n_o
            z = (r.u - r.n * p) / math.sqrt(r.n * p * (1 - p))
            spike = bool(r.n >= 20 and z >= 3.0)
        expected[(r.commerce_id, r.day)] = spike
    got = {(r.commerce_id, r.call_date): r.is_spike for r in out}
    assert got == expected


def test_usage_forecast_matches_polyfit(spark, sf01):
    rows = usage_analytics.usage_forecast(spark, sf01).collect()
    daily = duck_rows("""
        SELECT m.commerce_name, m.commerce_nit, m.commerce_email, CAST(c.date_api_call AS DATE),
               count(*) FILTER (WHERE c.ask_status = 'Successful')
        FROM api_calls c JOIN merchants m ON c.commerce_id = m.commerce_id
        WHERE m.commerce_status = 'Active' AND c.date_api_call >= TIMESTAMP '2024-05-01'
          AND c.date_api_call < TIMESTAMP '2024-09-01'
        GROUP BY 1, 2, 3, 4""", sf01)
    days = (dt.date(2024, 9, 1) - dt.date(2024, 5, 1)).days
    series = {}
    for name, nit, email, day, y in daily:
        series.setdefault((name, nit, email), np.zeros(days))[(day - dt.date(2024, 5, 1)).days] += y
    assert len(rows) == len(series)
    for r in rows:
        y = series[(r.commerce_name, r.commerce_nit, r.commerce_email)]
        b, a = np.polyfit(np.arange(days), y, 1)
        want = max(0.0, float(sum(a + b * x for x in range(days, days + 30))))
        assert r.history_successful == int(y.sum())
        assert abs(r.forecast_successful - want) <= 1e-6 * max(1.0, want)
        if r.forecast_unit_price is not None:
            from decimal import ROUND_HALF_UP, Decimal
            units = int(Decimal(repr(r.forecast_successful)).quantize(Decimal(1), ROUND_HALF_UP))
            assert r.forecast_gross_amount == units * r.forecast_unit_price
            assert r.forecast_tier_min <= units


def test_merchant_validation_flags_repeats_and_nulls(spark):
    from callmeter import schemas
    from callmeter.operators.validation import merchant_validation
    # Made-up merchant rows: a repeated id, missing values and status variants.
    rows = [("a", 1, "A", "Active", "a@x.example"), ("a", 2, "A2", "Inactive", "b@x.example"),
            ("b", None, None, " Active", None), ("c", 3, "", "Activo", ""), ("d", 4, "D", None, "d@x.example")]
    got = sorted((r.commerce_id, r.check_name) for r in merchant_validation(
        spark.createDataFrame(rows, schemas.MERCHANTS)).collect())
    assert got == sorted([("a", "repeated_id"), ("a", "repeated_id"), ("b", "null_nit"), ("b", "null_name"),
                          ("b", "null_email"), ("b", "unknown_status"), ("c", "unknown_status"),
                          ("d", "unknown_status")])
