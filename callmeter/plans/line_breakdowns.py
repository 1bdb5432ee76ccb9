"""What is behind an invoice line: its merchant ids, its days, and the calls that changed its price.

Calls are counted per merchant id and month, day or hour before they meet the
merchant table, so that the busiest merchant sends a few rows through a shuffle.
``line`` is the struct of name, tax id and email that an invoice line stands for;
as one value it joins with its nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmeter import schemas
from callmeter.config import DEFAULT_PERIOD, BillingPeriod
from callmeter.functions.money import zero_of
from callmeter.functions.time import billing_month, wall_micros
from callmeter.operators import metering
from callmeter.operators.filters import filter_active, filter_period
from callmeter.operators.ordering import number_rows
from callmeter.operators.pricing import (assign_contract, attach_tier, discount_on_failures, in_range, price_usage,
                                         price_volume_tiers)
from callmeter.operators.validation import assert_billable
from callmeter.plans.invoices import invoice_ctes
from callmeter.schemas import IDENTITY
from callmeter.session import cut_lineage
from callmeter.sources.tables import BillingTables

LINE = ["line", "billing_month"]
_COUNTS = ["successful_requests", "unsuccessful_requests"]


def _lines_of_ids(merchants: DataFrame) -> DataFrame:
    """(commerce_id, line) of each active merchant id."""
    return filter_active(merchants).select("commerce_id", F.struct(*IDENTITY).alias("line"))


def _totals(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in _COUNTS])


def split_by_share(rows: DataFrame, total: str, weight: str, order: str) -> DataFrame:
    """Add ``share_amount``: each row's part of its line's ``total``, in proportion to ``weight``.

    Exact parts are cut to whole cents. The cents left over go to the rows that
    lost most, one each, ties to the smallest ``order``; so the shares of a line add
    up to its total. Shares are 0 where no row has weight, and NULL without a total.
    Rows are ranked over all tasks, whatever a line's number of rows.
    """
    cents = (F.col(total) * 100).cast("decimal(20,0)")
    weights = rows.groupBy(*LINE).agg(F.sum(weight).cast("decimal(18,0)").alias("_all"))
    exact = F.col("_cents") * F.col(weight).cast("decimal(15,0)")
    parts = (rows.join(weights, LINE).withColumn("_cents", cents)
             .withColumn("_lost", F.when(F.col("_all") > 0, exact % F.col("_all")).otherwise(0))
             .withColumn("_whole", F.when(F.col("_all") > 0, ((exact - F.col("_lost")) / F.col("_all")).cast("bigint")).otherwise(0)))
    ranked = cut_lineage(number_rows(parts, [F.col(c) for c in LINE] + [F.col("_lost").desc(), F.col(order)], "_rank"))
    sums = ranked.groupBy(*LINE).agg(F.min("_rank").alias("_first"), F.sum("_whole").alias("_given"))
    extra = (F.col("_all") > 0) & (F.col("_rank") - F.col("_first") < F.col("_cents") - F.col("_given"))
    return ranked.join(sums, LINE).select(*rows.columns, F.when(F.col(total).isNotNull(), (
        (F.col("_whole") + extra.cast("bigint")) / F.lit(100).cast("decimal(3,0)"))).cast(schemas.MONEY).alias("share_amount"))


def invoice_line_split(spark: SparkSession, source_dir: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Each invoice line's total, shared among its merchant ids by their successful calls."""
    t = BillingTables(spark, source_dir)
    assert_billable(t.merchants, t.contracts, t.price_tiers, t.discount_bands)
    per_id = metering.calls_by_id_month(t.calls, period).join(_lines_of_ids(t.merchants), "commerce_id")
    priced = price_usage(_totals(per_id, *LINE).select("*", "line.commerce_nit"), t.contracts, t.price_tiers, t.discount_bands)
    rows = per_id.select(*LINE, "commerce_id", "successful_requests").join(priced.select(*LINE, "total_amount"), LINE)
    return split_by_share(rows, "total_amount", "successful_requests", "commerce_id").select(
        "billing_month", "line.*", "commerce_id", "successful_requests", "share_amount")


def daily_revenue_accrual(spark: SparkSession, source_dir: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """What each priced invoice line had earned by the end of each of its days, and what the day added.

    Each day is priced with the month's counts so far, so a tier or discount that
    the day reaches reprices the days before it. While no tier holds the count, the
    last amount stays. A line has one row per day with a call.
    """
    t = BillingTables(spark, source_dir)
    assert_billable(t.merchants, t.contracts, t.price_tiers, t.discount_bands)
    per_id = metering.status_counts(
        filter_period(t.calls, period).where(F.col("commerce_id").isNotNull())
        .withColumn("revenue_date", F.to_date("date_api_call")), ["commerce_id", "revenue_date"])
    daily = _totals(per_id.join(_lines_of_ids(t.merchants), "commerce_id"), "line", "revenue_date").withColumn(
        "billing_month", F.trunc("revenue_date", "MM"))
    month = Window.partitionBy(*LINE)
    days = month.orderBy("revenue_date")
    so_far = daily.withColumns({c: F.sum(c).over(days) for c in _COUNTS}).select("*", "line.commerce_nit")
    priced = discount_on_failures(price_volume_tiers(assign_contract(so_far, t.contracts), t.price_tiers), t.discount_bands)
    nothing = zero_of(schemas.MONEY)
    accrued = (priced.withColumn("_at_end", F.last("unit_price").over(
        days.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("accrued_amount", F.coalesce(F.last("commission_amount", ignorenulls=True).over(days), nothing))
        .withColumn("day_amount", (F.col("accrued_amount") - F.coalesce(F.lag("accrued_amount").over(days), nothing))
                    .cast(schemas.MONEY)))
    return accrued.where(F.col("_at_end").isNotNull()).select(
        "billing_month", "line.*", "revenue_date", "plan_id", F.col("successful_requests").alias("successful_to_date"),
        F.col("unsuccessful_requests").alias("unsuccessful_to_date"), "accrued_amount", "day_amount")


# Spans of time, in microseconds, in which a call is looked for: an hour, a second, a single time.
_SPANS = [3_600_000_000, 1_000_000, 1]


def _span_of(at: Column, width: int) -> Column:
    return F.floor(wall_micros(at) / width) if width > 1 else wall_micros(at)


def find_nth_calls(calls: DataFrame, ids: DataFrame, wanted: DataFrame) -> DataFrame:
    """When each line's n-th call of a month was made.

    ``calls`` has (commerce_id, date_api_call), ``ids`` the ``line`` of each id, and
    ``wanted`` rows of ``LINE`` and ``nth``, which the line's calls must reach. Adds
    ``crossed_at``. Calls are counted by hour, then by second within the hours found,
    then by time within those seconds, so no task orders all calls of a line.
    """
    found, around = wanted.withColumn("_left", F.col("nth")), []
    for width in _SPANS:
        if around:
            # Only calls of the spans found so far are counted more finely.
            hits = found.select("line", "_span").distinct().join(ids, "line").select("commerce_id", "_span")
            within = calls.withColumn("_span", _span_of(F.col("date_api_call"), wider)).join(hits, ["commerce_id", "_span"])
            within = within.withColumnRenamed("_span", "_around")
            found = found.withColumnRenamed("_span", "_around")
        else:
            within = calls
        counts = (within.groupBy("commerce_id", *around, billing_month(F.col("date_api_call")).alias("billing_month"),
                                 _span_of(F.col("date_api_call"), width).alias("_span"))
                  .agg(F.count("*").alias("_n"), F.max("date_api_call").alias("crossed_at"))
                  .join(ids, "commerce_id").groupBy(*LINE, *around, "_span")
                  .agg(F.sum("_n").alias("_n"), F.max("crossed_at").alias("crossed_at")))
        running = counts.withColumn("_until", F.sum("_n").over(Window.partitionBy(*LINE, *around).orderBy("_span")))
        reached = (F.col("_until") - F.col("_n") < F.col("_left")) & (F.col("_left") <= F.col("_until"))
        found = cut_lineage(found.join(running, [*LINE, *around]).where(reached)
                            .withColumn("_left", F.col("_left") - F.col("_until") + F.col("_n"))
                            .select(*wanted.columns, "_left", "_span", "crossed_at"))
        if width > 1:
            found = found.drop("crossed_at")
        around, wider = ["_around"], width
    return found.drop("_left", "_span")


def tier_crossing_time(spark: SparkSession, source_dir: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """When the successful calls of each invoice line reached a new price tier.

    One row per line and tier from its first call on, with the price before and from
    then on. Tiers that the count later left again are included.
    """
    t = BillingTables(spark, source_dir)
    assert_billable(t.merchants, t.contracts, t.price_tiers, t.discount_bands)
    calls = (filter_period(t.calls, period).where(metering.is_successful() & F.col("commerce_id").isNotNull())
             .select("commerce_id", "date_api_call"))
    ids = _lines_of_ids(t.merchants)
    reached = _totals(metering.calls_by_id_month(t.calls, period).join(ids, "commerce_id"), *LINE)
    planned = reached.select(*LINE, "successful_requests", "line.commerce_nit").join(t.contracts, "commerce_nit")
    tiers = t.price_tiers.where((F.col("min_units") >= 1) & in_range(F.col("min_units"), F.col("min_units"), F.col("max_units")))
    tiers = attach_tier(tiers.select("plan_id", F.col("min_units").alias("nth"), F.col("unit_price").alias("new_price"),
                                     (F.col("min_units") - 1).alias("before")), t.price_tiers, "before").select(
        "plan_id", "nth", "new_price", F.col("unit_price").alias("previous_unit_price"))
    wanted = planned.join(tiers, "plan_id").where(F.col("nth") <= F.col("successful_requests")).select(
        *LINE, "nth", "plan_id", "previous_unit_price", "new_price")
    return find_nth_calls(calls, ids, cut_lineage(wanted)).select(
        "billing_month", "line.*", F.col("nth").alias("min_units"), "plan_id", "crossed_at", "previous_unit_price",
        F.col("new_price").alias("unit_price"))


# Reference SQL, over the same tables.
_SAME_LINE = """{a}.billing_month = {b}.billing_month AND {a}.commerce_name IS NOT DISTINCT FROM {b}.commerce_name
 AND {a}.commerce_nit IS NOT DISTINCT FROM {b}.commerce_nit AND {a}.commerce_email IS NOT DISTINCT FROM {b}.commerce_email"""
_BILLED_CALLS = """
billed AS (
  SELECT CAST(date_trunc('month', c.date_api_call) AS DATE) AS billing_month, m.commerce_name, m.commerce_nit,
         m.commerce_email, c.*
  FROM api_calls c JOIN merchants m ON c.commerce_id = m.commerce_id
  WHERE m.commerce_status = 'Active' AND c.date_api_call >= TIMESTAMP '2024-07-01 00:00:00'
    AND c.date_api_call < TIMESTAMP '2024-09-01 00:00:00')"""

INVOICE_LINE_SPLIT_SQL = "WITH " + invoice_ctes() + "," + _BILLED_CALLS + f""",
ids AS (
  SELECT billing_month, commerce_name, commerce_nit, commerce_email, commerce_id,
         count(*) FILTER (WHERE ask_status = 'Successful') AS s
  FROM billed GROUP BY ALL),
parts AS (
  SELECT d.*, CAST(i.total_amount * 100 AS HUGEINT) AS cents, i.successful_requests AS line_s,
         CAST(i.total_amount * 100 AS HUGEINT) * d.s AS exact
  FROM ids d JOIN invoice i ON {_SAME_LINE.format(a='d', b='i')}),
ranked AS (
  SELECT *, CASE WHEN line_s > 0 THEN exact // line_s ELSE 0 END AS whole,
         row_number() OVER (PARTITION BY billing_month, commerce_name, commerce_nit, commerce_email
                            ORDER BY CASE WHEN line_s > 0 THEN exact % line_s ELSE 0 END DESC, commerce_id) AS place
  FROM parts)
SELECT billing_month, commerce_name, commerce_nit, commerce_email, commerce_id, s AS successful_requests,
       CASE WHEN cents IS NULL THEN NULL WHEN line_s = 0 THEN 0 ELSE
         CAST((whole + CASE WHEN place <= cents - sum(whole) OVER (
           PARTITION BY billing_month, commerce_name, commerce_nit, commerce_email) THEN 1 ELSE 0 END) AS DECIMAL(18,0)) / 100
       END::DECIMAL(18,2) AS share_amount
FROM ranked"""

DAILY_REVENUE_ACCRUAL_SQL = "WITH " + invoice_ctes() + "," + _BILLED_CALLS + f""",
days AS (
  SELECT billing_month, commerce_name, commerce_nit, commerce_email, CAST(date_api_call AS DATE) AS revenue_date,
         count(*) FILTER (WHERE ask_status = 'Successful') AS s, count(*) FILTER (WHERE ask_status = 'Unsuccessful') AS u
  FROM billed GROUP BY ALL),
so_far AS (
  SELECT d.* EXCLUDE (s, u), i.plan_id, CAST(sum(s) OVER w AS BIGINT) AS s, CAST(sum(u) OVER w AS BIGINT) AS u
  FROM days d JOIN invoice i ON {_SAME_LINE.format(a='d', b='i')} AND i.pricing_status = 'priced'
  WINDOW w AS (PARTITION BY d.billing_month, d.commerce_name, d.commerce_nit, d.commerce_email ORDER BY revenue_date)),
earned AS (
  SELECT *, (SELECT CAST(round(CAST(s AS DECIMAL(20,0)) * t.unit_price * (1 - coalesce((
      SELECT b.rate FROM discount_bands b WHERE b.plan_id = so_far.plan_id AND so_far.u >= b.min_failures
        AND (b.max_failures IS NULL OR so_far.u <= b.max_failures)), 0)), 2) AS DECIMAL(18,2))
    FROM price_tiers t WHERE t.plan_id = so_far.plan_id AND s >= t.min_units
      AND (t.max_units IS NULL OR s <= t.max_units)) AS amount
  FROM so_far),
kept AS (
  SELECT *, coalesce(last_value(amount IGNORE NULLS) OVER w, 0)::DECIMAL(18,2) AS accrued FROM earned
  WINDOW w AS (PARTITION BY billing_month, commerce_name, commerce_nit, commerce_email ORDER BY revenue_date))
SELECT billing_month, commerce_name, commerce_nit, commerce_email, revenue_date, plan_id, s AS successful_to_date,
       u AS unsuccessful_to_date, accrued AS accrued_amount, accrued - coalesce(lag(accrued) OVER (
         PARTITION BY billing_month, commerce_name, commerce_nit, commerce_email ORDER BY revenue_date), 0) AS day_amount
FROM kept"""

TIER_CROSSING_TIME_SQL = "WITH " + _BILLED_CALLS + """,
counted AS (
  SELECT *, row_number() OVER (PARTITION BY billing_month, commerce_name, commerce_nit, commerce_email
                               ORDER BY date_api_call) AS nth
  FROM billed WHERE ask_status = 'Successful')
SELECT c.billing_month, c.commerce_name, c.commerce_nit, c.commerce_email, t.min_units, t.plan_id,
       c.date_api_call AS crossed_at,
       (SELECT p.unit_price FROM price_tiers p WHERE p.plan_id = t.plan_id AND p.min_units <= t.min_units - 1
          AND (p.max_units IS NULL OR p.max_units >= t.min_units - 1)) AS previous_unit_price, t.unit_price
FROM counted c JOIN contracts k ON c.commerce_nit = k.commerce_nit
JOIN price_tiers t ON t.plan_id = k.plan_id AND t.min_units = c.nth AND t.min_units >= 1
  AND (t.max_units IS NULL OR t.max_units >= t.min_units)"""
