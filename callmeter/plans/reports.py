"""Reports over invoice lines: layouts, totals, tier and discount reviews, rankings.

All of them start from the invoice lines of :mod:`callmeter.plans.invoices`
(merchant-month rows, far fewer than calls) and add one aggregation or
window, so their cost is dominated by the shared invoice computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callmeter import schemas
from callmeter.config import DEFAULT_PERIOD, BillingPeriod
from callmeter.functions.money import to_cents
from callmeter.functions.time import billing_month
from callmeter.operators import layouts, metering
from callmeter.operators.filters import filter_active, filter_period
from callmeter.operators.pricing import PRICED, price_usage
from callmeter.operators.validation import assert_billable
from callmeter.plans.invoices import INVOICE_CTES, USAGE_CTES, invoices_of
from callmeter.schemas import IDENTITY
from callmeter.sources.tables import BillingTables


def _invoices(spark: SparkSession, source_dir: str, period: BillingPeriod, **kw) -> DataFrame:
    return invoices_of(BillingTables(spark, source_dir), period, **kw)


def report_layout_ledger(spark: SparkSession, source_dir: str,
                         period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Invoice lines in the ledger layout, money as decimals."""
    return layouts.ledger_layout(_invoices(spark, source_dir, period))


def report_layout_workbook(spark: SparkSession, source_dir: str,
                           period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Invoice lines in the workbook layout, money as display text."""
    return layouts.workbook_layout(_invoices(spark, source_dir, period))


def report_layout_email(spark: SparkSession, source_dir: str,
                        period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Invoice lines in the email layout, money as display text, no counts."""
    return layouts.email_layout(_invoices(spark, source_dir, period))


def merchant_period_totals(spark: SparkSession, source_dir: str,
                           period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Totals over the period per merchant identity; months are priced separately."""
    inv = _invoices(spark, source_dir, period)
    return inv.groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("successful_requests").cast("bigint").alias("successful_requests"),
        F.sum("unsuccessful_requests").cast("bigint").alias("unsuccessful_requests"),
        F.sum("commission_amount").cast(schemas.MONEY_SUM).alias("commission_amount"),
        F.sum("vat_amount").cast(schemas.MONEY_SUM).alias("vat_amount"),
        F.sum("total_amount").cast(schemas.MONEY_SUM).alias("total_amount"))


def revenue_by_plan_month(spark: SparkSession, source_dir: str,
                          period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Invoiced commission, VAT and total per plan and month, priced lines only."""
    inv = _invoices(spark, source_dir, period).where(F.col("pricing_status") == PRICED)
    return inv.groupBy("plan_id", "billing_month").agg(
        F.count(F.lit(1)).alias("invoice_lines"),
        F.sum("successful_requests").cast("bigint").alias("successful_requests"),
        F.sum("unsuccessful_requests").cast("bigint").alias("unsuccessful_requests"),
        F.sum("commission_amount").cast(schemas.MONEY_SUM).alias("commission_amount"),
        F.sum("vat_amount").cast(schemas.MONEY_SUM).alias("vat_amount"),
        F.sum("total_amount").cast(schemas.MONEY_SUM).alias("total_amount"))


def discount_totals(spark: SparkSession, source_dir: str,
                    period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Money given away through failure discounts per plan, month and rate."""
    inv = (_invoices(spark, source_dir, period, keep_tier=True)
           .where((F.col("pricing_status") == PRICED) & (F.col("discount_rate") > 0)))
    gross4 = T.DecimalType(28, 4)
    return inv.groupBy("plan_id", "billing_month", "discount_rate").agg(
        F.count(F.lit(1)).alias("discounted_lines"),
        F.sum("gross_amount").cast(gross4).alias("gross_amount"),
        F.sum(F.col("gross_amount") - F.col("commission_amount")).cast(gross4).alias("discount_amount"))


def tier_mix(spark: SparkSession, source_dir: str,
             period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Invoice lines and successful calls per plan tier and month."""
    inv = (_invoices(spark, source_dir, period, keep_tier=True)
           .where(F.col("pricing_status") == PRICED))
    return (inv.groupBy("plan_id", F.col("tier_min").alias("min_units"), "billing_month")
            .agg(F.max("tier_max").alias("max_units"),
                 F.max("unit_price").alias("unit_price"),
                 F.count(F.lit(1)).alias("invoice_lines"),
                 F.sum("successful_requests").cast("bigint").alias("successful_requests")))


def top_merchants_by_revenue(spark: SparkSession, source_dir: str, k: int = 10,
                             period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The k largest invoice lines by total per month, ties broken by identity.

    The ``row_number() <= k`` filter lets Spark cut each task's rows to k per
    month before the shuffle, so a month's final ranking sees at most k rows
    per task rather than all of the month's lines.
    """
    inv = _invoices(spark, source_dir, period).where(F.col("total_amount").isNotNull())
    w = Window.partitionBy("billing_month").orderBy(
        F.col("total_amount").desc(), *[F.col(c).asc_nulls_first() for c in IDENTITY])
    return (inv.withColumn("rank_in_month", F.row_number().over(w))
            .where(F.col("rank_in_month") <= k)
            .select("billing_month", F.col("rank_in_month").cast("int"), *IDENTITY, "total_amount"))


def month_over_month_change(spark: SparkSession, source_dir: str,
                            period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Change in successful calls and total from the calendar month before."""
    inv = _invoices(spark, source_dir, period)
    w = Window.partitionBy(*IDENTITY).orderBy("billing_month")
    prev_month = F.lag("billing_month").over(w)
    adjacent = prev_month == F.add_months(F.col("billing_month"), -1)
    prev_s = F.when(adjacent, F.lag("successful_requests").over(w))
    prev_t = F.when(adjacent, F.lag("total_amount").over(w))
    return (inv.select(*IDENTITY, "billing_month", "successful_requests", "total_amount",
                       prev_s.alias("prev_successful"), prev_t.alias("prev_total"))
            .select(*IDENTITY, "billing_month", "successful_requests", "prev_successful",
                    (F.col("successful_requests") - F.col("prev_successful")).alias("successful_change"),
                    "total_amount", "prev_total",
                    (F.col("total_amount") - F.col("prev_total")).cast("decimal(19,2)").alias("total_change")))


def failure_rate_by_merchant_month(spark: SparkSession, source_dir: str,
                                   period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Share of failed calls per identity and month; NULL when both counts are 0."""
    t = BillingTables(spark, source_dir)
    usage = metering.monthly_usage(t.calls, t.merchants, period)
    both = F.col("successful_requests") + F.col("unsuccessful_requests")
    return usage.select(*IDENTITY, "billing_month", "successful_requests", "unsuccessful_requests",
                        F.when(both > 0, F.col("unsuccessful_requests").cast("double") / both)
                        .alias("failure_rate"))


def path_reconciliation(spark: SparkSession, source_dir: str,
                        period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Both discount arithmetics side by side for every priced line."""
    inv = _invoices(spark, source_dir, period).where(F.col("pricing_status") == PRICED)
    s = F.col("successful_requests").cast("decimal(20,0)")
    units = to_cents(s * F.col("unit_price") - s * F.col("discount_rate"))
    return inv.select(*IDENTITY, "billing_month", "discount_rate",
                      F.col("commission_amount").alias("amount_basis"),
                      units.alias("units_basis")).withColumn(
        "difference", (F.col("units_basis") - F.col("amount_basis")).cast(schemas.MONEY))


def billing_control_totals(spark: SparkSession, source_dir: str,
                           period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Per billing month: calls read, calls of active merchants, calls and money billed.

    The call log is read once: one aggregation per (commerce_id, month) gives
    all rows and both status counts, and every total derives from it.
    """
    t = BillingTables(spark, source_dir)
    assert_billable(t.merchants, t.contracts, t.price_tiers, t.discount_bands)
    per_id = (filter_period(t.calls, period)
              .groupBy("commerce_id", billing_month(F.col("date_api_call")).alias("billing_month"))
              .agg(F.count(F.lit(1)).alias("n"),
                   metering.count_where(metering.is_successful()).alias("successful_requests"),
                   metering.count_where(metering.is_unsuccessful()).alias("unsuccessful_requests")))
    counts = ["n", "successful_requests", "unsuccessful_requests"]
    active = filter_active(t.merchants).select("commerce_id", *IDENTITY, F.lit(True).alias("billed"))
    # Calls of unknown and inactive merchants pool into one row per month without an identity.
    usage = (per_id.join(active, "commerce_id", "left").groupBy("billing_month", "billed", *IDENTITY)
             .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts]))
    priced = price_usage(usage, t.contracts, t.price_tiers, t.discount_bands)

    def of_billed(column: str) -> Column:
        return F.sum(F.when(F.col("billed"), F.col(column)))

    totals = priced.groupBy("billing_month").agg(
        F.sum("n").alias("calls_in_period"), of_billed("n").alias("calls_of_active"),
        of_billed("successful_requests").alias("successful_requests"),
        of_billed("unsuccessful_requests").alias("unsuccessful_requests"),
        F.count_if("billed").alias("invoice_lines"),
        F.count_if(F.col("billed") & (F.col("pricing_status") == PRICED)).alias("priced_lines"),
        *[of_billed(c).cast(schemas.MONEY_SUM).alias(c) for c in ("commission_amount", "vat_amount", "total_amount")])
    months = spark.createDataFrame([(m,) for m in period.months()], "billing_month date")
    zero = F.lit(0).cast("bigint")
    return (months.join(totals, "billing_month", "left")
            .select("billing_month",
                    F.coalesce("calls_in_period", zero).alias("calls_in_period"),
                    F.coalesce("calls_of_active", zero).alias("calls_of_active"),
                    F.coalesce("successful_requests", zero).alias("successful_requests"),
                    F.coalesce("unsuccessful_requests", zero).alias("unsuccessful_requests"),
                    F.coalesce("invoice_lines", zero).alias("invoice_lines"),
                    F.coalesce("priced_lines", zero).alias("priced_lines"),
                    "commission_amount", "vat_amount", "total_amount"))


def tier_headroom(spark: SparkSession, source_dir: str,
                  period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Calls each priced line lacks to reach its plan's next tier, and the bill there.

    Tiers are all-units, so a merchant just below a tier bound may pay less
    by calling more. For every priced line the next tier of its plan (the
    one with the next higher lower bound) gives ``next_min_units`` and
    ``next_unit_price``; ``commission_at_next_tier`` prices exactly
    ``next_min_units`` successful calls there with the line's discount rate,
    rounded half-up to cents. Lines in a plan's top tier have NULLs.
    """
    t = BillingTables(spark, source_dir)
    inv = (invoices_of(t, period, keep_tier=True).where(F.col("pricing_status") == PRICED))
    w = Window.partitionBy("plan_id").orderBy("min_units")
    ladder = t.price_tiers.select(
        F.col("plan_id").alias("n_plan"), F.col("min_units").alias("n_from"),
        F.lead("min_units").over(w).alias("next_min_units"),
        F.lead("unit_price").over(w).alias("next_unit_price"))
    joined = inv.join(ladder, (F.col("plan_id") == F.col("n_plan")) & (F.col("tier_min") == F.col("n_from")), "left")
    at_next = to_cents(F.col("next_min_units").cast("decimal(20,0)") * F.col("next_unit_price")
                       * (F.lit(1) - F.col("discount_rate")))
    return joined.select(
        *IDENTITY, "billing_month", "plan_id", "successful_requests", "unit_price",
        "next_min_units", "next_unit_price",
        (F.col("next_min_units") - F.col("successful_requests")).alias("calls_to_next_tier"),
        "commission_amount", at_next.alias("commission_at_next_tier"))


# Reference SQL for the reports, over the same tables.
REPORT_LAYOUT_LEDGER_SQL = "WITH " + INVOICE_CTES + """
SELECT strftime(billing_month, '%Y-%m') AS FECHA_MES, commerce_name AS NOMBRE, commerce_nit AS NIT,
       commission_amount AS VALOR_COMISION, vat_amount AS VALOR_IVA, total_amount AS VALOR_TOTAL,
       commerce_email AS CORREO
FROM invoice"""

REPORT_LAYOUT_WORKBOOK_SQL = "WITH " + INVOICE_CTES + """
SELECT strftime(billing_month, '%Y-%m') AS FECHA_MES, commerce_name AS NOMBRE, commerce_nit AS NIT,
       successful_requests, unsuccessful_requests,
       format('{:,.2f}', CAST(commission_amount AS DOUBLE)) AS VALOR_COMISION,
       format('{:,.2f}', CAST(vat_amount AS DOUBLE)) AS VALOR_IVA,
       format('{:,.2f}', CAST(total_amount AS DOUBLE)) AS VALOR_TOTAL
FROM invoice"""

REPORT_LAYOUT_EMAIL_SQL = "WITH " + INVOICE_CTES + """
SELECT strftime(billing_month, '%Y-%m') AS FECHA_MES, commerce_name AS NOMBRE, commerce_nit AS NIT,
       format('{:,.2f}', CAST(commission_amount AS DOUBLE)) AS VALOR_COMISION,
       format('{:,.2f}', CAST(vat_amount AS DOUBLE)) AS VALOR_IVA,
       format('{:,.2f}', CAST(total_amount AS DOUBLE)) AS VALOR_TOTAL
FROM invoice"""

MERCHANT_PERIOD_TOTALS_SQL = "WITH " + INVOICE_CTES + """
SELECT commerce_name, commerce_nit, commerce_email, count(*) AS months,
       CAST(sum(successful_requests) AS BIGINT) AS successful_requests,
       CAST(sum(unsuccessful_requests) AS BIGINT) AS unsuccessful_requests,
       CAST(sum(commission_amount) AS DECIMAL(28,2)) AS commission_amount,
       CAST(sum(vat_amount) AS DECIMAL(28,2)) AS vat_amount,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount
FROM invoice GROUP BY 1, 2, 3"""

REVENUE_BY_PLAN_MONTH_SQL = "WITH " + INVOICE_CTES + """
SELECT plan_id, billing_month, count(*) AS invoice_lines,
       CAST(sum(successful_requests) AS BIGINT) AS successful_requests,
       CAST(sum(unsuccessful_requests) AS BIGINT) AS unsuccessful_requests,
       CAST(sum(commission_amount) AS DECIMAL(28,2)) AS commission_amount,
       CAST(sum(vat_amount) AS DECIMAL(28,2)) AS vat_amount,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount
FROM invoice WHERE pricing_status = 'priced' GROUP BY 1, 2"""

DISCOUNT_TOTALS_SQL = "WITH " + INVOICE_CTES + """
SELECT plan_id, billing_month, discount_rate, count(*) AS discounted_lines,
       CAST(sum(gross) AS DECIMAL(28,4)) AS gross_amount,
       CAST(sum(gross - commission_amount) AS DECIMAL(28,4)) AS discount_amount
FROM invoice WHERE pricing_status = 'priced' AND discount_rate > 0 GROUP BY 1, 2, 3"""

TIER_MIX_SQL = "WITH " + INVOICE_CTES + """
SELECT plan_id, tier_min AS min_units, billing_month, any_value(tier_max) AS max_units,
       any_value(unit_price) AS unit_price, count(*) AS invoice_lines,
       CAST(sum(successful_requests) AS BIGINT) AS successful_requests
FROM invoice WHERE pricing_status = 'priced' GROUP BY 1, 2, 3"""

TOP_MERCHANTS_BY_REVENUE_SQL = "WITH " + INVOICE_CTES + """,
ranked AS (
  SELECT billing_month, CAST(row_number() OVER (PARTITION BY billing_month ORDER BY total_amount DESC,
           commerce_name ASC NULLS FIRST, commerce_nit ASC NULLS FIRST, commerce_email ASC NULLS FIRST)
           AS INTEGER) AS rank_in_month,
         commerce_name, commerce_nit, commerce_email, total_amount
  FROM invoice WHERE total_amount IS NOT NULL
)
SELECT * FROM ranked WHERE rank_in_month <= 10"""

MONTH_OVER_MONTH_CHANGE_SQL = "WITH " + INVOICE_CTES + """
SELECT i.commerce_name, i.commerce_nit, i.commerce_email, i.billing_month, i.successful_requests,
       p.successful_requests AS prev_successful,
       i.successful_requests - p.successful_requests AS successful_change,
       i.total_amount, p.total_amount AS prev_total,
       CAST(i.total_amount - p.total_amount AS DECIMAL(19,2)) AS total_change
FROM invoice i LEFT JOIN invoice p
  ON i.commerce_name IS NOT DISTINCT FROM p.commerce_name
 AND i.commerce_nit IS NOT DISTINCT FROM p.commerce_nit
 AND i.commerce_email IS NOT DISTINCT FROM p.commerce_email
 AND p.billing_month = CAST(i.billing_month - INTERVAL 1 MONTH AS DATE)"""

FAILURE_RATE_BY_MERCHANT_MONTH_SQL = "WITH " + USAGE_CTES + """
SELECT commerce_name, commerce_nit, commerce_email, billing_month,
       s AS successful_requests, u AS unsuccessful_requests,
       CASE WHEN s + u > 0 THEN u / (s + u) END AS failure_rate
FROM usage"""

PATH_RECONCILIATION_SQL = "WITH " + INVOICE_CTES + """
SELECT commerce_name, commerce_nit, commerce_email, billing_month, discount_rate,
       commission_amount AS amount_basis,
       CAST(round(CAST(successful_requests AS DECIMAL(20,0)) * unit_price
                  - CAST(successful_requests AS DECIMAL(20,0)) * discount_rate, 2) AS DECIMAL(18,2)) AS units_basis,
       CAST(round(CAST(successful_requests AS DECIMAL(20,0)) * unit_price
                  - CAST(successful_requests AS DECIMAL(20,0)) * discount_rate, 2) - commission_amount
            AS DECIMAL(18,2)) AS difference
FROM invoice WHERE pricing_status = 'priced'"""

BILLING_CONTROL_TOTALS_SQL = "WITH " + INVOICE_CTES + """,
months AS (SELECT DATE '2024-07-01' AS billing_month UNION ALL SELECT DATE '2024-08-01'),
calls AS (
  SELECT CAST(date_trunc('month', c.date_api_call) AS DATE) AS billing_month,
         count(*) AS calls_in_period,
         count(*) FILTER (WHERE c.commerce_id IN (SELECT commerce_id FROM merchants
                                                  WHERE commerce_status = 'Active')) AS calls_of_active
  FROM api_calls c
  WHERE c.date_api_call >= TIMESTAMP '2024-07-01 00:00:00' AND c.date_api_call < TIMESTAMP '2024-09-01 00:00:00'
  GROUP BY 1
),
billed AS (
  SELECT billing_month, CAST(sum(successful_requests) AS BIGINT) AS successful_requests,
         CAST(sum(unsuccessful_requests) AS BIGINT) AS unsuccessful_requests,
         count(*) AS invoice_lines, count(*) FILTER (WHERE pricing_status = 'priced') AS priced_lines,
         CAST(sum(commission_amount) AS DECIMAL(28,2)) AS commission_amount,
         CAST(sum(vat_amount) AS DECIMAL(28,2)) AS vat_amount,
         CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount
  FROM invoice GROUP BY 1
)
SELECT m.billing_month, coalesce(c.calls_in_period, 0) AS calls_in_period,
       coalesce(c.calls_of_active, 0) AS calls_of_active,
       coalesce(b.successful_requests, 0) AS successful_requests,
       coalesce(b.unsuccessful_requests, 0) AS unsuccessful_requests,
       coalesce(b.invoice_lines, 0) AS invoice_lines, coalesce(b.priced_lines, 0) AS priced_lines,
       b.commission_amount, b.vat_amount, b.total_amount
FROM months m LEFT JOIN calls c USING (billing_month) LEFT JOIN billed b USING (billing_month)"""

TIER_HEADROOM_SQL = "WITH " + INVOICE_CTES + """,
nexts AS (
  SELECT i.*,
         (SELECT min(t.min_units) FROM price_tiers t
           WHERE t.plan_id = i.plan_id AND t.min_units > i.tier_min) AS next_min_units
  FROM invoice i WHERE pricing_status = 'priced'
)
SELECT commerce_name, commerce_nit, commerce_email, billing_month, plan_id, successful_requests, unit_price,
       next_min_units,
       (SELECT t.unit_price FROM price_tiers t WHERE t.plan_id = n.plan_id AND t.min_units = n.next_min_units)
         AS next_unit_price,
       next_min_units - successful_requests AS calls_to_next_tier,
       commission_amount,
       CAST(round(CAST(next_min_units AS DECIMAL(20,0))
                  * (SELECT t.unit_price FROM price_tiers t WHERE t.plan_id = n.plan_id AND t.min_units = n.next_min_units)
                  * (1 - discount_rate), 2) AS DECIMAL(18,2)) AS commission_at_next_tier
FROM nexts n"""
