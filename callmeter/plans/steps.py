"""Each step of the billing job as a job of its own, for inspection and reuse.

Every function takes a Spark session and the folder holding the billing
tables and returns one stage of the invoice computation: scans, filters,
monthly usage, contract assignment, tier pricing, discounts, VAT, display
formatting, templates and ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter.config import ACTIVE_STATUS, DEFAULT_PERIOD, BillingPeriod
from callmeter.functions.money import format_money as money_text
from callmeter.functions.text import statement_file_name
from callmeter.functions.time import billing_month as month_of, month_label
from callmeter.operators import enrich, feed, filters, metering, pricing
from callmeter.operators.ordering import number_rows
from callmeter.plans.invoices import INVOICE_CTES, USAGE_CTES, invoices_of
from callmeter.schemas import CALLS, IDENTITY
from callmeter.sources.tables import BillingTables

USAGE_COLUMNS = [*IDENTITY, "billing_month", "successful_requests", "unsuccessful_requests"]


def scan_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The call log under its declared four-column schema, every row as stored."""
    return BillingTables(spark, source_dir).calls.select(*CALLS.names)


def scan_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merchant table under its declared five-column schema, as stored."""
    return BillingTables(spark, source_dir).merchants


def filter_active(spark: SparkSession, source_dir: str, status: str = ACTIVE_STATUS) -> DataFrame:
    """Merchants whose status is exactly ``status``."""
    return filters.filter_active(BillingTables(spark, source_dir).merchants, status)


def filter_period(spark: SparkSession, source_dir: str,
                  period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Calls made in the billing period, half-open."""
    return filters.filter_period(BillingTables(spark, source_dir).calls, period).select(*CALLS.names)


def monthly_usage(spark: SparkSession, source_dir: str,
                  period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Monthly successful and failed calls per active merchant identity."""
    t = BillingTables(spark, source_dir)
    return metering.monthly_usage(t.calls, t.merchants, period).select(*USAGE_COLUMNS)


def filter_complete_keys(spark: SparkSession, source_dir: str,
                         period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Monthly usage rows whose name, NIT and email are all present."""
    return filters.filter_complete_keys(monthly_usage(spark, source_dir, period))


def merchant_call_detail(spark: SparkSession, source_dir: str, nit: int = 90001117,
                         period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """One tax id's calls in the period with merchant details, active or not."""
    t = BillingTables(spark, source_dir)
    return enrich.merchant_call_detail(t.calls, t.merchants, nit, period)


def enrich_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every call with its merchant's attributes; unknown merchants give NULLs."""
    t = BillingTables(spark, source_dir)
    return enrich.enrich_calls(t.calls, t.merchants)


def billing_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each call's billing month as a date and as 'YYYY-MM' text."""
    calls = BillingTables(spark, source_dir).calls
    return calls.select(
        "date_api_call",
        month_of(F.col("date_api_call")).alias("billing_month"),
    ).withColumn("month_label", month_label(F.col("billing_month")))


def status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful, unsuccessful and other calls per merchant id, over all times."""
    calls = BillingTables(spark, source_dir).calls
    return metering.status_counts(calls, ["commerce_id"], other=True)


def monthly_usage_by_name(spark: SparkSession, source_dir: str,
                          period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Monthly usage per merchant name alone, namesakes merged."""
    t = BillingTables(spark, source_dir)
    return metering.monthly_usage_by_name(metering.monthly_usage(t.calls, t.merchants, period))


def _usage_with_plan(t: BillingTables, period: BillingPeriod) -> DataFrame:
    return pricing.assign_contract(metering.monthly_usage(t.calls, t.merchants, period), t.contracts)


def assign_contract(spark: SparkSession, source_dir: str,
                    period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Monthly usage with the contract plan of its NIT."""
    t = BillingTables(spark, source_dir)
    return _usage_with_plan(t, period).select(*USAGE_COLUMNS, "plan_id")


PRICED_COLUMNS = [*IDENTITY, "billing_month", "plan_id", "successful_requests", "unit_price", "gross_amount"]


def price_flat(spark: SparkSession, source_dir: str,
               period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Usage on flat-rate plans priced at the plan's single unit price."""
    t = BillingTables(spark, source_dir)
    return pricing.price_flat(_usage_with_plan(t, period), t.price_tiers).select(*PRICED_COLUMNS)


def price_volume_tiers(spark: SparkSession, source_dir: str,
                       period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Usage priced by the all-units tier its successful calls reach."""
    t = BillingTables(spark, source_dir)
    return pricing.price_volume_tiers(_usage_with_plan(t, period), t.price_tiers).select(*PRICED_COLUMNS)


def discount_on_failures(spark: SparkSession, source_dir: str,
                         period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Tier-priced usage with the failure discount taken as a share of the amount."""
    t = BillingTables(spark, source_dir)
    priced = pricing.price_volume_tiers(_usage_with_plan(t, period), t.price_tiers)
    return pricing.discount_on_failures(priced, t.discount_bands).select(
        *IDENTITY, "billing_month", "plan_id", "unsuccessful_requests", "gross_amount",
        "discount_rate", "commission_amount")


def rebate_per_unit(spark: SparkSession, source_dir: str,
                    period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Tier-priced usage with the rate times successful calls subtracted as pesos."""
    t = BillingTables(spark, source_dir)
    priced = pricing.price_volume_tiers(_usage_with_plan(t, period), t.price_tiers)
    return pricing.rebate_per_unit(priced, t.discount_bands).select(
        *IDENTITY, "billing_month", "plan_id", "successful_requests", "unsuccessful_requests",
        "gross_amount", "discount_rate", "commission_amount")


def unpriced_usage(spark: SparkSession, source_dir: str,
                   period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Usage the tariff cannot price, with the reason: no contract or tier gap."""
    t = BillingTables(spark, source_dir)
    priced = pricing.price_volume_tiers(_usage_with_plan(t, period), t.price_tiers)
    return (priced.withColumn("pricing_status", pricing.pricing_status())
            .where(F.col("pricing_status") != pricing.PRICED)
            .select(*IDENTITY, "billing_month", "plan_id", "successful_requests",
                    "unsuccessful_requests", "pricing_status"))


def vat_and_total(spark: SparkSession, source_dir: str,
                  period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """19% VAT and total for every priced monthly commission."""
    t = BillingTables(spark, source_dir)
    priced = pricing.price_volume_tiers(_usage_with_plan(t, period), t.price_tiers)
    discounted = pricing.discount_on_failures(priced, t.discount_bands)
    return (pricing.add_vat(discounted.where(F.col("commission_amount").isNotNull()))
            .select(*IDENTITY, "billing_month", "commission_amount", "vat_amount", "total_amount"))


def format_money(spark: SparkSession, source_dir: str,
                 period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Invoice amounts as display text such as '1,234,567.50'."""
    inv = invoices_of(BillingTables(spark, source_dir), period)
    return inv.select(*IDENTITY, "billing_month",
                      money_text(F.col("commission_amount")).alias("commission_text"),
                      money_text(F.col("vat_amount")).alias("vat_text"),
                      money_text(F.col("total_amount")).alias("total_text"))


def render_template(spark: SparkSession, source_dir: str, status: str = ACTIVE_STATUS,
                    period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Attachment file name and message subject per active merchant name."""
    active = filters.filter_active(BillingTables(spark, source_dir).merchants, status)
    return (active.where(F.col("commerce_name").isNotNull())
            .select("commerce_name").distinct()
            .select("commerce_name",
                    statement_file_name(F.col("commerce_name")).alias("file_name"),
                    F.lit(period.subject()).alias("subject")))


def sort_invoices(spark: SparkSession, source_dir: str,
                  period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Invoice lines numbered by name, month, NIT and email, NULL first."""
    inv = invoices_of(BillingTables(spark, source_dir), period).select(
        "commerce_name", "billing_month", "commerce_nit", "commerce_email", "total_amount")
    order = [F.col(c).asc_nulls_first() for c in ("commerce_name", "billing_month", "commerce_nit", "commerce_email")]
    return number_rows(inv, order).select(
        "line_position", "commerce_name", "billing_month", "commerce_nit", "commerce_email", "total_amount")


def parse_call_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Call-time text of raw feed lines parsed strictly, with a validity flag."""
    return feed.call_times(BillingTables(spark, source_dir).call_feed)


# Reference SQL for the steps above, run over the same tables.
SCAN_CALLS_SQL = "SELECT date_api_call, commerce_id, ask_status, is_related FROM api_calls"

SCAN_MERCHANTS_SQL = (
    "SELECT commerce_id, commerce_nit, commerce_name, commerce_status, commerce_email FROM merchants")

FILTER_ACTIVE_SQL = SCAN_MERCHANTS_SQL + " WHERE commerce_status = 'Active'"

FILTER_PERIOD_SQL = SCAN_CALLS_SQL + """
WHERE date_api_call >= TIMESTAMP '2024-07-01 00:00:00' AND date_api_call < TIMESTAMP '2024-09-01 00:00:00'"""

MONTHLY_USAGE_SQL = "WITH " + USAGE_CTES + """
SELECT commerce_name, commerce_nit, commerce_email, billing_month,
       s AS successful_requests, u AS unsuccessful_requests FROM usage"""

FILTER_COMPLETE_KEYS_SQL = MONTHLY_USAGE_SQL + """
WHERE commerce_name IS NOT NULL AND commerce_nit IS NOT NULL AND commerce_email IS NOT NULL"""

MERCHANT_CALL_DETAIL_SQL = """
SELECT c.date_api_call, c.ask_status, c.is_related, m.commerce_nit, m.commerce_name,
       m.commerce_status, m.commerce_email
FROM api_calls c JOIN merchants m ON c.commerce_id = m.commerce_id
WHERE m.commerce_nit = 90001117
  AND c.date_api_call >= TIMESTAMP '2024-07-01 00:00:00' AND c.date_api_call < TIMESTAMP '2024-09-01 00:00:00'"""

ENRICH_CALLS_SQL = """
SELECT c.date_api_call, c.ask_status, c.is_related, m.commerce_nit, m.commerce_name,
       m.commerce_status, m.commerce_email
FROM api_calls c LEFT JOIN merchants m ON c.commerce_id = m.commerce_id"""

BILLING_MONTH_SQL = """
SELECT date_api_call, CAST(date_trunc('month', date_api_call) AS DATE) AS billing_month,
       strftime(date_api_call, '%Y-%m') AS month_label
FROM api_calls"""

STATUS_COUNTS_SQL = """
SELECT commerce_id,
       count(*) FILTER (WHERE ask_status = 'Successful') AS successful_requests,
       count(*) FILTER (WHERE ask_status = 'Unsuccessful') AS unsuccessful_requests,
       count(*) FILTER (WHERE ask_status IS NULL OR ask_status NOT IN ('Successful', 'Unsuccessful')) AS other_requests
FROM api_calls GROUP BY commerce_id"""

MONTHLY_USAGE_BY_NAME_SQL = "WITH " + USAGE_CTES + """,
named AS (
  SELECT commerce_name, billing_month, min(commerce_nit) AS nit, sum(s) AS s, sum(u) AS u
  FROM usage GROUP BY 1, 2
)
SELECT n.commerce_name, n.billing_month, n.nit AS commerce_nit,
       (SELECT min(x.commerce_email) FROM usage x
         WHERE x.commerce_name IS NOT DISTINCT FROM n.commerce_name
           AND x.billing_month = n.billing_month
           AND x.commerce_nit IS NOT DISTINCT FROM n.nit) AS commerce_email,
       CAST(n.s AS BIGINT) AS successful_requests, CAST(n.u AS BIGINT) AS unsuccessful_requests
FROM named n"""

ASSIGN_CONTRACT_SQL = "WITH " + USAGE_CTES + """
SELECT u.commerce_name, u.commerce_nit, u.commerce_email, u.billing_month,
       u.s AS successful_requests, u.u AS unsuccessful_requests, k.plan_id
FROM usage u LEFT JOIN contracts k ON u.commerce_nit = k.commerce_nit"""

PRICE_VOLUME_TIERS_SQL = "WITH " + INVOICE_CTES + """
SELECT commerce_name, commerce_nit, commerce_email, billing_month, plan_id, successful_requests,
       unit_price, CAST(CAST(successful_requests AS DECIMAL(20,0)) * unit_price AS DECIMAL(24,4)) AS gross_amount
FROM invoice"""

PRICE_FLAT_SQL = PRICE_VOLUME_TIERS_SQL + """
WHERE plan_id IN (SELECT plan_id FROM price_tiers GROUP BY plan_id
                  HAVING count(*) = 1 AND min(min_units) = 0 AND count(max_units) = 0)"""

DISCOUNT_ON_FAILURES_SQL = "WITH " + INVOICE_CTES + """
SELECT commerce_name, commerce_nit, commerce_email, billing_month, plan_id, unsuccessful_requests,
       gross AS gross_amount, discount_rate, commission_amount
FROM invoice"""

REBATE_PER_UNIT_SQL = "WITH " + INVOICE_CTES + """
SELECT commerce_name, commerce_nit, commerce_email, billing_month, plan_id, successful_requests,
       unsuccessful_requests, gross AS gross_amount, discount_rate,
       CAST(round(gross - CAST(successful_requests AS DECIMAL(20,0)) * discount_rate, 2) AS DECIMAL(18,2))
         AS commission_amount
FROM invoice"""

UNPRICED_USAGE_SQL = "WITH " + INVOICE_CTES + """
SELECT commerce_name, commerce_nit, commerce_email, billing_month, plan_id, successful_requests,
       unsuccessful_requests, pricing_status
FROM invoice WHERE pricing_status <> 'priced'"""

VAT_AND_TOTAL_SQL = "WITH " + INVOICE_CTES + """
SELECT commerce_name, commerce_nit, commerce_email, billing_month, commission_amount, vat_amount, total_amount
FROM invoice WHERE commission_amount IS NOT NULL"""

FORMAT_MONEY_SQL = "WITH " + INVOICE_CTES + """
SELECT commerce_name, commerce_nit, commerce_email, billing_month,
       format('{:,.2f}', CAST(commission_amount AS DOUBLE)) AS commission_text,
       format('{:,.2f}', CAST(vat_amount AS DOUBLE)) AS vat_text,
       format('{:,.2f}', CAST(total_amount AS DOUBLE)) AS total_text
FROM invoice"""

RENDER_TEMPLATE_SQL = """
SELECT DISTINCT commerce_name,
       regexp_replace(commerce_name, '[/\\\\]', '_', 'g') || '_factura.xlsx' AS file_name,
       'Resumen de Facturación - Julio y Agosto 2024' AS subject
FROM merchants WHERE commerce_status = 'Active' AND commerce_name IS NOT NULL"""

SORT_INVOICES_SQL = "WITH " + INVOICE_CTES + """
SELECT row_number() OVER (ORDER BY commerce_name ASC NULLS FIRST, billing_month ASC NULLS FIRST,
                          commerce_nit ASC NULLS FIRST, commerce_email ASC NULLS FIRST) AS line_position,
       commerce_name, billing_month, commerce_nit, commerce_email, total_amount
FROM invoice"""
