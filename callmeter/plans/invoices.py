"""Monthly invoice lines: the billing job itself.

Plan shape: scan calls (period filter and column pruning reach Parquet) ->
partial and final count per (commerce_id, month) -> join active merchants ->
sum per identity and month -> contract join -> broadcast tier and band range
joins -> decimal commission, VAT and total. The only wide shuffle carries
per-task partial counts; everything after it runs on merchant-month rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter import schemas
from callmeter.config import (ACTIVE_STATUS, DEFAULT_PERIOD, DEFAULT_POLICY, LEDGER_POLICY,
                              SPREADSHEET_POLICY, VAT_RATE, BillingPeriod, BillingPolicy)
from callmeter.functions.money import zero_of
from callmeter.functions.time import month_label
from callmeter.operators.filters import filter_complete_keys
from callmeter.operators.metering import monthly_usage, monthly_usage_by_name
from callmeter.operators.ordering import number_rows
from callmeter.operators.pricing import price_usage
from callmeter.operators.validation import assert_billable
from callmeter.schemas import INVOICE_COLUMNS
from callmeter.sources.tables import BillingTables


def invoice_lines(calls: DataFrame, merchants: DataFrame, contracts: DataFrame,
                  price_tiers: DataFrame, discount_bands: DataFrame,
                  period: BillingPeriod = DEFAULT_PERIOD, status: str = ACTIVE_STATUS,
                  policy: BillingPolicy = DEFAULT_POLICY, vat_rate: Decimal = VAT_RATE,
                  validate: bool = True, keep_tier: bool = False) -> DataFrame:
    """Invoice lines per (name, NIT, email, billing month) of active merchants.

    Validates first (unique merchant ids, one contract per NIT, no
    overlapping tiers or bands) and raises on a violation. ``policy`` picks
    the grouping, the discount arithmetic and the handling of NULL keys and
    unpriced usage. With ``keep_tier`` the matched tier bounds ``tier_min``
    and ``tier_max`` and the exact ``gross_amount`` are kept for reports.
    """
    if validate:
        assert_billable(merchants, contracts, price_tiers, discount_bands)
    usage = monthly_usage(calls, merchants, period, status)
    if policy.grain == "name":
        usage = monthly_usage_by_name(usage)
    if policy.null_keys == "drop":
        usage = filter_complete_keys(usage)
    priced = price_usage(usage, contracts, price_tiers, discount_bands, policy.discount_basis, vat_rate)
    if policy.unpriced == "zero":
        zero = zero_of(schemas.MONEY)
        priced = priced.select(
            *[F.coalesce(c, zero).alias(c) if c in ("commission_amount", "vat_amount", "total_amount")
              else F.col(c) for c in priced.columns])
    extra = ["tier_min", "tier_max", "gross_amount"] if keep_tier else []
    return priced.select(*INVOICE_COLUMNS, *extra)


def price_lines(usage: DataFrame, contracts: DataFrame, price_tiers: DataFrame,
                discount_bands: DataFrame, discount_basis: str = "amount",
                vat_rate: Decimal = VAT_RATE) -> DataFrame:
    """Invoice lines from identity-month usage rows."""
    return price_usage(usage, contracts, price_tiers, discount_bands, discount_basis,
                       vat_rate).select(*INVOICE_COLUMNS)


def invoices_of(tables: BillingTables, period: BillingPeriod = DEFAULT_PERIOD, **kw) -> DataFrame:
    return invoice_lines(tables.calls, tables.merchants, tables.contracts,
                         tables.price_tiers, tables.discount_bands, period, **kw)


def monthly_invoices(spark: SparkSession, source_dir: str,
                     period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Invoice lines for the period (July-August 2024 by default)."""
    return invoices_of(BillingTables(spark, source_dir), period)


def invoice_ledger(spark: SparkSession, source_dir: str,
                   period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The ledger view of billing: lines per merchant name and month.

    Namesakes with different NITs merge into one line; the line takes the
    smallest NIT and that NIT's smallest email. The failure discount is the
    band rate times the successful calls, subtracted as pesos, and unpriced
    lines keep NULL amounts. ``line_position`` numbers lines by name (NULL
    first) and month.
    """
    priced = invoices_of(BillingTables(spark, source_dir), period, policy=LEDGER_POLICY)
    ledger = priced.select(
        month_label(F.col("billing_month")).alias("FECHA_MES"),
        F.col("commerce_name").alias("NOMBRE"),
        F.col("commerce_nit").alias("NIT"),
        F.col("commission_amount").alias("VALOR_COMISION"),
        F.col("vat_amount").alias("VALOR_IVA"),
        F.col("total_amount").alias("VALOR_TOTAL"),
        F.col("commerce_email").alias("CORREO"))
    numbered = number_rows(ledger, [F.col("NOMBRE").asc_nulls_first(), F.col("FECHA_MES").asc_nulls_first()])
    return numbered.select("line_position", "FECHA_MES", "NOMBRE", "NIT", "VALOR_COMISION",
                           "VALOR_IVA", "VALOR_TOTAL", "CORREO")


def spreadsheet_path_invoices(spark: SparkSession, source_dir: str,
                              period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Invoice lines as the spreadsheet-and-email path bills them.

    Lines whose name, NIT or email is NULL are dropped before pricing, and
    usage the tariff cannot price is billed at 0.00 instead of NULL.
    """
    priced = invoices_of(BillingTables(spark, source_dir), period, policy=SPREADSHEET_POLICY)
    return priced.select(
        month_label(F.col("billing_month")).alias("FECHA_MES"),
        F.col("commerce_name").alias("NOMBRE"),
        F.col("commerce_nit").alias("NIT"),
        F.col("commerce_email").alias("CORREO"),
        "successful_requests", "unsuccessful_requests",
        F.col("commission_amount").alias("VALOR_COMISION"),
        F.col("vat_amount").alias("VALOR_IVA"),
        F.col("total_amount").alias("VALOR_TOTAL"))


# Reference SQL, written with correlated lookups instead of joins so that it
# checks the join-based plan independently. USAGE_CTES defines ``usage``
# (monthly counts per active identity, ``s`` and ``u``); INVOICE_CTES adds
# ``invoice`` with the invoice columns plus ``tier_min``, ``tier_max`` and
# ``gross``.
def usage_ctes(calls: str = "api_calls", suffix: str = "", merchants: str = "merchants") -> str:
    """CTE ``usage<suffix>``: monthly counts per active identity from ``calls``."""
    return f"""
usage{suffix} AS (
  SELECT m.commerce_name, m.commerce_nit, m.commerce_email,
         CAST(date_trunc('month', c.date_api_call) AS DATE) AS billing_month,
         count(*) FILTER (WHERE c.ask_status = 'Successful') AS s,
         count(*) FILTER (WHERE c.ask_status = 'Unsuccessful') AS u
  FROM {calls} c JOIN {merchants} m ON c.commerce_id = m.commerce_id
  WHERE m.commerce_status = 'Active'
    AND c.date_api_call >= TIMESTAMP '2024-07-01 00:00:00'
    AND c.date_api_call < TIMESTAMP '2024-09-01 00:00:00'
  GROUP BY 1, 2, 3, 4
)"""


def invoice_ctes(calls: str = "api_calls", suffix: str = "", merchants: str = "merchants",
                 tiers: str = "price_tiers") -> str:
    """CTEs ending in ``invoice<suffix>``: invoice lines priced from ``calls``."""
    return usage_ctes(calls, suffix, merchants) + f""",
planned{suffix} AS (
  SELECT u.*, k.plan_id,
    (SELECT t.unit_price FROM {tiers} t WHERE t.plan_id = k.plan_id
       AND u.s >= t.min_units AND (t.max_units IS NULL OR u.s <= t.max_units)) AS unit_price,
    (SELECT t.min_units FROM {tiers} t WHERE t.plan_id = k.plan_id
       AND u.s >= t.min_units AND (t.max_units IS NULL OR u.s <= t.max_units)) AS tier_min,
    (SELECT t.max_units FROM {tiers} t WHERE t.plan_id = k.plan_id
       AND u.s >= t.min_units AND (t.max_units IS NULL OR u.s <= t.max_units)) AS tier_max,
    CASE WHEN k.plan_id IS NOT NULL THEN coalesce(
      (SELECT b.rate FROM discount_bands b WHERE b.plan_id = k.plan_id
         AND u.u >= b.min_failures AND (b.max_failures IS NULL OR u.u <= b.max_failures)),
      CAST(0 AS DECIMAL(5,4))) END AS discount_rate
  FROM usage{suffix} u LEFT JOIN contracts k ON u.commerce_nit = k.commerce_nit
),
amounts{suffix} AS (
  SELECT *, CAST(CAST(s AS DECIMAL(20,0)) * unit_price AS DECIMAL(24,4)) AS gross,
         CAST(round(CAST(s AS DECIMAL(20,0)) * unit_price * (1 - discount_rate), 2) AS DECIMAL(18,2)) AS commission
  FROM planned{suffix}
),
invoice{suffix} AS (
  SELECT billing_month, commerce_name, commerce_nit, commerce_email,
         s AS successful_requests, u AS unsuccessful_requests, plan_id, unit_price, discount_rate,
         commission AS commission_amount,
         CAST(round(commission * 0.19, 2) AS DECIMAL(18,2)) AS vat_amount,
         CAST(commission + CAST(round(commission * 0.19, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS total_amount,
         CASE WHEN plan_id IS NULL THEN 'no_contract' WHEN unit_price IS NULL THEN 'tier_gap'
              ELSE 'priced' END AS pricing_status,
         tier_min, tier_max, gross
  FROM amounts{suffix}
)"""


USAGE_CTES = usage_ctes()
INVOICE_CTES = invoice_ctes()

MONTHLY_INVOICES_SQL = "WITH " + INVOICE_CTES + """
SELECT billing_month, commerce_name, commerce_nit, commerce_email, successful_requests,
       unsuccessful_requests, plan_id, unit_price, discount_rate, commission_amount,
       vat_amount, total_amount, pricing_status
FROM invoice
"""

INVOICE_LEDGER_SQL = "WITH " + USAGE_CTES + """,
named AS (
  SELECT commerce_name, billing_month,
         min(commerce_nit) AS nit, sum(s) AS s, sum(u) AS u
  FROM usage GROUP BY 1, 2
),
picked AS (
  SELECT n.*, (SELECT min(x.commerce_email) FROM usage x
               WHERE x.commerce_name IS NOT DISTINCT FROM n.commerce_name
                 AND x.billing_month = n.billing_month
                 AND x.commerce_nit IS NOT DISTINCT FROM n.nit) AS email
  FROM named n
),
planned AS (
  SELECT p.*, k.plan_id,
    (SELECT t.unit_price FROM price_tiers t WHERE t.plan_id = k.plan_id
       AND p.s >= t.min_units AND (t.max_units IS NULL OR p.s <= t.max_units)) AS unit_price,
    coalesce((SELECT b.rate FROM discount_bands b WHERE b.plan_id = k.plan_id
       AND p.u >= b.min_failures AND (b.max_failures IS NULL OR p.u <= b.max_failures)), 0) AS rate
  FROM picked p LEFT JOIN contracts k ON p.nit = k.commerce_nit
),
amounts AS (
  SELECT *, CAST(round(CAST(s AS DECIMAL(20,0)) * unit_price - CAST(s AS DECIMAL(20,0)) * rate, 2)
                 AS DECIMAL(18,2)) AS commission
  FROM planned
)
SELECT row_number() OVER (ORDER BY commerce_name ASC NULLS FIRST, billing_month) AS line_position,
       strftime(billing_month, '%Y-%m') AS FECHA_MES, commerce_name AS NOMBRE, nit AS NIT,
       commission AS VALOR_COMISION,
       CAST(round(commission * 0.19, 2) AS DECIMAL(18,2)) AS VALOR_IVA,
       CAST(commission + CAST(round(commission * 0.19, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS VALOR_TOTAL,
       email AS CORREO
FROM amounts
"""

SPREADSHEET_PATH_INVOICES_SQL = "WITH " + INVOICE_CTES + """
SELECT strftime(billing_month, '%Y-%m') AS FECHA_MES, commerce_name AS NOMBRE, commerce_nit AS NIT,
       commerce_email AS CORREO, successful_requests, unsuccessful_requests,
       coalesce(commission_amount, 0) AS VALOR_COMISION, coalesce(vat_amount, 0) AS VALOR_IVA,
       coalesce(total_amount, 0) AS VALOR_TOTAL
FROM invoice
WHERE commerce_name IS NOT NULL AND commerce_nit IS NOT NULL AND commerce_email IS NOT NULL
"""
