"""Signals in merchants' use of the API: who is active, whose level shifted, who fell silent.

Calls are counted per merchant id and day or hour first. What follows works on
those counts, of which an id has no more than the period has days or hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmeter.config import DEFAULT_PERIOD, BillingPeriod
from callmeter.functions.time import ntz, wall_micros
from callmeter.operators.filters import filter_period
from callmeter.operators.metering import is_successful
from callmeter.session import output_location
from callmeter.sources.tables import BillingTables

#: Size of a daily summary: 2^14 registers estimate within about 0.8% (one standard deviation).
SKETCH_BITS = 14


def store_daily_summaries(calls: DataFrame, path: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Write one distinct-count sketch of merchant ids per day of ``period``; returns the table (call_date, ids).

    A sketch has a fixed size, whatever the number of ids. A rerun replaces the days
    of its period that have calls and leaves other days as they are.
    """
    daily = (filter_period(calls, period).where(F.col("commerce_id").isNotNull())
             .groupBy(F.to_date("date_api_call").alias("call_date"))
             .agg(F.hll_sketch_agg("commerce_id", F.lit(SKETCH_BITS)).alias("ids")))
    (daily.coalesce(8).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("call_date").parquet(path))
    return calls.sparkSession.read.schema("ids binary, call_date date").parquet(path)


def ranges_within(spark: SparkSession, period: BillingPeriod) -> DataFrame:
    """Every range of days (first_day, last_day) in ``period``."""
    last = F.lit(period.end - dt.timedelta(days=1))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(period.start), last)).alias("first_day"))
    return days.select("first_day", F.explode(F.sequence("first_day", last)).alias("last_day"))


def active_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated number of distinct merchant ids that called in each of ``ranges``, from daily summaries."""
    days = ranges.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("call_date"))
    return (days.join(summaries, "call_date", "left").groupBy("first_day", "last_day")
            .agg(F.hll_union_agg("ids").alias("ids"), F.count("ids").alias("days"))
            .select("first_day", "last_day", F.when(F.col("days") > 0, F.hll_sketch_estimate("ids")).otherwise(0)
                    .cast("double").alias("approx_merchants")))


def active_merchants_any_period(spark: SparkSession, source_dir: str, ranges: DataFrame | None = None,
                                period: BillingPeriod = DEFAULT_PERIOD, output_dir: str | None = None) -> DataFrame:
    """Estimated number of merchant ids that called in each range of days, by default every range of the period.

    Calls are read once, to store the daily summaries in ``output_dir`` (by default
    ``daily_active_merchants`` under the session's warehouse folder). They answer
    these and any later ranges through :func:`active_in_ranges`.
    """
    target = output_dir or output_location(spark, "daily_active_merchants", source_dir)
    summaries = store_daily_summaries(BillingTables(spark, source_dir).calls, target, period)
    return active_in_ranges(summaries, ranges or ranges_within(spark, period))


def usage_change_points(spark: SparkSession, source_dir: str, period: BillingPeriod = DEFAULT_PERIOD,
                        min_score: float = 1.36) -> DataFrame:
    """The day on which a merchant id's daily successful calls shifted to another level.

    The shift is where the running sum of calls is farthest from a steady rise. Its
    score is that distance over the standard deviation and the root of the number
    of days; 1.36 is exceeded by chance in about one of twenty steady merchants.
    Between days with calls the distance is largest at either end, so only days with
    calls are looked at.
    """
    n = (period.end - period.start).days
    day = F.datediff(F.to_date("date_api_call"), F.lit(period.start)) + 1
    daily = (filter_period(BillingTables(spark, source_dir).calls, period)
             .where(is_successful() & F.col("commerce_id").isNotNull())
             .groupBy("commerce_id", day.alias("day")).agg(F.count("*").alias("x")))
    merchant = Window.partitionBy("commerce_id")
    sums = daily.withColumns({"total": F.sum("x").over(merchant), "until": F.sum("x").over(merchant.orderBy("day")),
                              "squares": F.sum(F.col("x").cast("decimal(18,0)") * F.col("x").cast("decimal(18,0)")).over(merchant)})
    ends = sums.select("commerce_id", "total", "squares", F.explode(F.array(
        F.struct((F.col("day") - 1).alias("k"), (F.col("until") - F.col("x")).alias("before")),
        F.struct(F.col("day").alias("k"), F.col("until").alias("before")))).alias("at")).where(F.col("at.k").between(1, n - 1))
    distance = F.abs(n * F.col("at.before") - F.col("at.k") * F.col("total"))
    best = ends.groupBy("commerce_id", "total", "squares").agg(
        F.max(F.struct(distance.alias("distance"), (-F.col("at.k")).alias("minus_k"), F.col("at.before").alias("before"))).alias("b"))
    spread = F.sqrt((n * F.col("squares") - F.col("total").cast("decimal(19,0)") * F.col("total")).cast("double"))
    k, before = -F.col("b.minus_k"), F.col("b.before")
    return best.where(spread > 0).select(
        "commerce_id", F.date_add(F.lit(period.start), k).alias("change_date"), (before / k).alias("mean_before"),
        ((F.col("total") - before) / (n - k)).alias("mean_after"),
        (F.col("b.distance") / spread / F.sqrt(F.lit(n))).alias("score")).where(F.col("score") >= min_score)


_WEEK = 168  # hours


def _times_in(slot: Column, start: Column, end: Column) -> Column:
    """How often an hour of the week occurs among the hours from ``start`` to before ``end``."""
    return F.floor((end - 1 - slot) / _WEEK) - F.floor((start - 1 - slot) / _WEEK)


def merchant_outages(spark: SparkSession, source_dir: str, period: BillingPeriod = DEFAULT_PERIOD,
                     min_expected: float = 5.0) -> DataFrame:
    """Spans without calls of a merchant id in which its usual rate made ``min_expected`` calls or more likely.

    The usual rate belongs to an hour of the week. A span lasts from the first full
    hour without calls to the hour in which calls resume, NULL if they don't.
    Hours are numbered from the period's start; what a span was expected to hold
    follows from the merchant's 168 rates without listing its hours.
    """
    days = (period.end - period.start).days
    origin = (period.start - dt.date(1970, 1, 1)).days * 24
    hour = (F.floor(wall_micros(F.col("date_api_call")) / 3_600_000_000) - origin).alias("hour")
    hourly = (filter_period(BillingTables(spark, source_dir).calls, period).where(F.col("commerce_id").isNotNull())
              .groupBy("commerce_id", hour).agg(F.count("*").alias("n")))
    slot = F.col("hour") % _WEEK
    rates = (hourly.groupBy("commerce_id", slot.alias("slot")).agg(F.sum("n").alias("n"))
             .withColumn("rate", F.col("n") / F.ceil((days - F.floor(F.col("slot") / 24)) / 7))
             .groupBy("commerce_id").agg(F.sum("rate").alias("weekly"), F.array_sort(F.collect_list(F.struct("slot", "rate"))).alias("rates")))
    following = F.lead("hour").over(Window.partitionBy("commerce_id").orderBy("hour"))
    silences = hourly.select("commerce_id", (F.col("hour") + 1).alias("start"), following.alias("resumed")).withColumn(
        "end", F.coalesce("resumed", F.lit(days * 24))).where(F.col("end") > F.col("start"))
    possible = F.col("weekly") * F.ceil((F.col("end") - F.col("start")) / _WEEK) >= min_expected - 1
    expected = F.aggregate("rates", F.lit(0.0), lambda total, r: total + r["rate"] * _times_in(r["slot"], F.col("start"), F.col("end")))

    def at(hours: str) -> Column:
        return ntz(period.start_text) + F.make_dt_interval(hours=F.col(hours).cast("int"))

    return (silences.join(rates, "commerce_id").where(possible).withColumn("expected_calls", F.round(expected, 6))
            .where(F.col("expected_calls") >= min_expected)
            .select("commerce_id", at("start").alias("outage_start"), at("resumed").alias("outage_end"), "expected_calls"))


# Reference SQL, over the same tables.
_PERIOD_SQL = "date_api_call >= TIMESTAMP '2024-07-01 00:00:00' AND date_api_call < TIMESTAMP '2024-09-01 00:00:00'"

USAGE_CHANGE_POINTS_SQL = f"""
WITH grid AS (
  SELECT commerce_id, CAST(d AS DATE) AS day, row_number() OVER (PARTITION BY commerce_id ORDER BY d) AS k
  FROM (SELECT DISTINCT commerce_id FROM api_calls WHERE commerce_id IS NOT NULL AND {_PERIOD_SQL}),
       generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2024-08-31', INTERVAL 1 DAY) g(d)),
counts AS (
  SELECT commerce_id, CAST(date_api_call AS DATE) AS day, count(*) AS x FROM api_calls
  WHERE ask_status = 'Successful' AND {_PERIOD_SQL} GROUP BY 1, 2),
days AS (SELECT g.*, coalesce(c.x, 0) AS x FROM grid g LEFT JOIN counts c USING (commerce_id, day)),
running AS (
  SELECT *, sum(x) OVER (PARTITION BY commerce_id ORDER BY k) AS s, sum(x) OVER (PARTITION BY commerce_id) AS t,
         stddev_pop(x) OVER (PARTITION BY commerce_id) AS sd FROM days),
best AS (
  SELECT *, row_number() OVER (PARTITION BY commerce_id ORDER BY abs(62 * s - k * t) DESC, k) AS place
  FROM running WHERE k < 62 AND sd > 0)
SELECT commerce_id, CAST(day + INTERVAL 1 DAY AS DATE) AS change_date, s / k AS mean_before, (t - s) / (62 - k) AS mean_after,
       round(abs(62 * s - k * t) / 62 / sd / sqrt(62), 9) AS score
FROM best WHERE place = 1 AND abs(62 * s - k * t) / 62 / sd / sqrt(62) >= 1.36"""

MERCHANT_OUTAGES_SQL = f"""
WITH calls AS (
  SELECT commerce_id, date_trunc('hour', date_api_call) AS h, count(*) AS n FROM api_calls
  WHERE commerce_id IS NOT NULL AND {_PERIOD_SQL} GROUP BY 1, 2),
hours AS (SELECT h, dayofweek(h) AS wd, hour(h) AS hr
          FROM generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2024-08-31 23:00:00', INTERVAL 1 HOUR) g(h)),
often AS (SELECT wd, hr, count(*) AS times FROM hours GROUP BY 1, 2),
rates AS (
  SELECT commerce_id, wd, hr, sum(n) / any_value(times) AS rate
  FROM calls JOIN hours USING (h) JOIN often USING (wd, hr) GROUP BY 1, 2, 3),
silent AS (
  SELECT i.commerce_id, hours.h, coalesce(r.rate, 0) AS rate,
         (SELECT min(c.h) FROM calls c WHERE c.commerce_id = i.commerce_id AND c.h > hours.h) AS resumed
  FROM (SELECT commerce_id, min(h) AS first FROM calls GROUP BY 1) i JOIN hours ON hours.h > i.first
  LEFT JOIN rates r ON r.commerce_id = i.commerce_id AND r.wd = hours.wd AND r.hr = hours.hr
  WHERE NOT EXISTS (SELECT 1 FROM calls c WHERE c.commerce_id = i.commerce_id AND c.h = hours.h))
SELECT commerce_id, min(h) AS outage_start, resumed AS outage_end, round(sum(rate), 6) AS expected_calls
FROM silent GROUP BY commerce_id, resumed HAVING round(sum(rate), 6) >= 5"""
