"""Usage analytics: daily usage, related calls, distributions, spikes and forecasts.

All jobs aggregate the call log first (per id and day or month) and work on
those small rows afterwards. Approximate answers (distinct merchants per
day, usage quantiles) use fixed-size sketches merged across tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmeter.config import ACTIVE_STATUS, DEFAULT_PERIOD, BillingPeriod
from callmeter.functions.time import billing_month
from callmeter.operators import metering
from callmeter.operators.filters import filter_active, filter_period
from callmeter.operators.metering import count_where, is_successful, is_unsuccessful
from callmeter import schemas
from callmeter.operators.pricing import assign_contract, attach_tier
from callmeter.schemas import IDENTITY
from callmeter.sources.tables import BillingTables

HISTORY_MONTHS = 2


def months_before(day: dt.date, months: int) -> dt.date:
    """The first day of the month that lies ``months`` before that of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, 1)


def _period_calls(t: BillingTables, period: BillingPeriod) -> DataFrame:
    return filter_period(t.calls, period).where(F.col("commerce_id").isNotNull())


def daily_usage(spark: SparkSession, source_dir: str,
                period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Successful, failed and other calls per merchant id and calendar day."""
    calls = _period_calls(BillingTables(spark, source_dir), period).withColumn(
        "call_date", F.to_date("date_api_call"))
    return metering.status_counts(calls, ["commerce_id", "call_date"], other=True)


def related_call_summary(spark: SparkSession, source_dir: str,
                         period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Calls and outcomes per merchant id, month and related flag (NULL its own group)."""
    calls = _period_calls(BillingTables(spark, source_dir), period).withColumn(
        "billing_month", billing_month(F.col("date_api_call")))
    return (calls.groupBy("commerce_id", "billing_month", "is_related")
            .agg(F.count(F.lit(1)).alias("calls"),
                 count_where(is_successful()).alias("successful_requests"),
                 count_where(is_unsuccessful()).alias("unsuccessful_requests")))


def approx_active_merchants(spark: SparkSession, source_dir: str, rsd: float = 0.01,
                            period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Per day: exact call count and a HyperLogLog++ estimate of distinct merchant ids.

    Each task keeps one fixed-size sketch per day and the sketches merge in
    the final aggregation, so memory does not grow with the number of ids.
    """
    calls = _period_calls(BillingTables(spark, source_dir), period)
    return (calls.groupBy(F.to_date("date_api_call").alias("call_date"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.approx_count_distinct("commerce_id", rsd).cast("double").alias("approx_merchants")))


def usage_distribution_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000,
                                 period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Approximate median, 90th and 99th percentile of monthly successful calls.

    Over monthly usage rows per identity. ``percentile_approx`` returns a
    value of the data whose rank is within ``n / accuracy`` of the exact one.
    """
    t = BillingTables(spark, source_dir)
    usage = metering.monthly_usage(t.calls, t.merchants, period)
    q = F.percentile_approx("successful_requests", [0.5, 0.9, 0.99], accuracy)
    return (usage.groupBy("billing_month")
            .agg(F.count(F.lit(1)).alias("usage_rows"), q.alias("q"))
            .select("billing_month", "usage_rows",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99")))


def failure_spike_detection(spark: SparkSession, source_dir: str,
                            period: BillingPeriod = DEFAULT_PERIOD,
                            history_months: int = HISTORY_MONTHS,
                            z_threshold: float = 3.0, min_calls: int = 20) -> DataFrame:
    """Merchant-days whose failed-call share is far above the merchant's usual share.

    For each merchant id and day in the period, the baseline is the
    merchant's failure share over all other days from ``history_months``
    before the period to its end (leave-one-out). The day's failures are compared
    with the binomial expectation: ``z = (u - n p) / sqrt(n p (1 - p))``
    with n the day's successful plus failed calls. A day is a spike when
    it has at least ``min_calls`` such calls and ``z >= z_threshold``.
    Every merchant-day of the period is returned with its flag.
    """
    t = BillingTables(spark, source_dir)
    window = BillingPeriod(months_before(period.start, history_months), period.end)
    daily = metering.status_counts(
        _period_calls(t, window).withColumn("call_date", F.to_date("date_api_call")),
        ["commerce_id", "call_date"])
    daily = daily.withColumn("n", F.col("successful_requests") + F.col("unsuccessful_requests"))
    merchant = Window.partitionBy("commerce_id")
    daily = daily.withColumns({"n_all": F.sum("n").over(merchant), "u_all": F.sum("unsuccessful_requests").over(merchant)})
    n_other = F.col("n_all") - F.col("n")
    u_other = F.col("u_all") - F.col("unsuccessful_requests")
    # Baseline share of the other days, kept off 0 and 1 by half a call.
    p = F.when(n_other > 0, F.least(F.greatest(u_other, F.lit(0.5)), n_other - 0.5) / n_other)
    z = (F.col("unsuccessful_requests") - F.col("n") * F.col("baseline_share")) / F.sqrt(
        F.col("n") * F.col("baseline_share") * (1 - F.col("baseline_share")))
    in_days = (F.col("call_date") >= F.lit(period.start)) & (F.col("call_date") < F.lit(period.end))
    return (daily.where(in_days)
            .withColumn("baseline_share", p)
            .withColumn("failure_share", F.when(F.col("n") > 0, F.col("unsuccessful_requests") / F.col("n")))
            .withColumn("z_score", F.when(F.col("n") > 0, z))
            .withColumn("is_spike", F.coalesce(
                (F.col("n") >= min_calls) & (F.col("z_score") >= z_threshold), F.lit(False)))
            .select("commerce_id", "call_date", F.col("n").alias("calls"), "unsuccessful_requests",
                    "failure_share", "baseline_share", "z_score", "is_spike"))


def usage_forecast(spark: SparkSession, source_dir: str, status: str = ACTIVE_STATUS,
                   history_months: int = 4,
                   history_end: dt.date = DEFAULT_PERIOD.end) -> DataFrame:
    """Forecast each active identity's successful calls for the month after the history.

    A least-squares line is fitted to daily successful calls over every day
    in the ``history_months`` before ``history_end``, days without calls counting as zero,
    and summed over the days of the next month (never below zero). The sums
    of the fit need only the days with calls: the day-index sums over the
    full grid are closed-form, so no calendar of merchant-days is built.
    """
    t = BillingTables(spark, source_dir)
    history_start = months_before(history_end, history_months)
    window = BillingPeriod(history_start, history_end)
    days = (history_end - history_start).days
    next_end = (history_end.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    horizon = (next_end - history_end).days
    per_id = (filter_period(t.calls, window).where(F.col("commerce_id").isNotNull())
              .groupBy("commerce_id", F.to_date("date_api_call").alias("call_date"))
              .agg(count_where(is_successful()).alias("y")))
    active = filter_active(t.merchants, status).select("commerce_id", *IDENTITY)
    daily = (per_id.join(active, "commerce_id")
             .groupBy(*IDENTITY, "call_date").agg(F.sum("y").alias("y"))
             .withColumn("x", F.datediff("call_date", F.lit(history_start)).cast("double")))
    sx = days * (days - 1) / 2.0
    sxx = (days - 1) * days * (2 * days - 1) / 6.0
    fit = daily.groupBy(*IDENTITY).agg(
        F.sum("y").cast("bigint").alias("history_successful"),
        F.sum(F.col("y") * F.col("x")).alias("sxy"),
        F.sum(F.when(F.col("call_date") >= F.lit(_previous_month_start(history_end)), F.col("y")).otherwise(0))
        .cast("bigint").alias("last_month_successful"))
    slope = (days * F.col("sxy") - sx * F.col("history_successful")) / (days * sxx - sx * sx)
    intercept = (F.col("history_successful") - F.col("trend_per_day") * sx) / days
    future_x = horizon * days + horizon * (horizon - 1) / 2.0
    forecast = (fit.withColumn("trend_per_day", slope)
                .withColumn("intercept", intercept)
                .select(*IDENTITY,
                        F.lit(history_end).alias("forecast_month"),
                        "history_successful", "last_month_successful",
                        (F.col("history_successful") / days).alias("avg_daily"),
                        "trend_per_day",
                        F.greatest(F.lit(0.0), horizon * F.col("intercept") + F.col("trend_per_day") * future_x)
                        .alias("forecast_successful")))
    # The tier the forecast would reach, and the amount before discounts it implies.
    units = forecast.withColumn("forecast_units", F.round("forecast_successful").cast("bigint"))
    priced = attach_tier(assign_contract(units, t.contracts), t.price_tiers, count_col="forecast_units")
    return priced.select(
        *IDENTITY, "forecast_month", "history_successful", "last_month_successful", "avg_daily",
        "trend_per_day", "forecast_successful", "plan_id",
        F.col("tier_min").alias("forecast_tier_min"), F.col("unit_price").alias("forecast_unit_price"),
        (F.col("forecast_units").cast("decimal(20,0)") * F.col("unit_price")).cast(schemas.GROSS)
        .alias("forecast_gross_amount"))


def _previous_month_start(day: dt.date) -> dt.date:
    """First day of the month before ``day`` when ``day`` is a month start."""
    prev = day - dt.timedelta(days=1)
    return prev.replace(day=1)


# Reference SQL for the exact analytics, over the same tables.
DAILY_USAGE_SQL = """
SELECT commerce_id, CAST(date_api_call AS DATE) AS call_date,
       count(*) FILTER (WHERE ask_status = 'Successful') AS successful_requests,
       count(*) FILTER (WHERE ask_status = 'Unsuccessful') AS unsuccessful_requests,
       count(*) FILTER (WHERE ask_status IS NULL OR ask_status NOT IN ('Successful', 'Unsuccessful')) AS other_requests
FROM api_calls
WHERE commerce_id IS NOT NULL
  AND date_api_call >= TIMESTAMP '2024-07-01 00:00:00' AND date_api_call < TIMESTAMP '2024-09-01 00:00:00'
GROUP BY 1, 2"""

RELATED_CALL_SUMMARY_SQL = """
SELECT commerce_id, CAST(date_trunc('month', date_api_call) AS DATE) AS billing_month, is_related,
       count(*) AS calls,
       count(*) FILTER (WHERE ask_status = 'Successful') AS successful_requests,
       count(*) FILTER (WHERE ask_status = 'Unsuccessful') AS unsuccessful_requests
FROM api_calls
WHERE commerce_id IS NOT NULL
  AND date_api_call >= TIMESTAMP '2024-07-01 00:00:00' AND date_api_call < TIMESTAMP '2024-09-01 00:00:00'
GROUP BY 1, 2, 3"""
