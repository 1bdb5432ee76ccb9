"""Reviews of what was billed: other tariffs, corrected calls, past statuses, idle contracts.

Each job counts calls per merchant id and month first and prices the small
result, a second time where two bills are compared. Both bills are columns of the
same row, so no job joins one set of invoice lines to another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter import schemas
from callmeter.config import ACTIVE_STATUS, DEFAULT_PERIOD, BillingPeriod
from callmeter.functions.time import billing_month, ntz
from callmeter.operators import metering
from callmeter.operators.filters import filter_active, filter_period
from callmeter.operators.pricing import add_vat, assign_contract, discount_on_failures, price_volume_tiers
from callmeter.operators.validation import assert_billable, assert_no_overlap
from callmeter.plans.invoices import invoice_ctes, invoices_of, price_lines
from callmeter.schemas import IDENTITY
from callmeter.sources.tables import BillingTables

LINE_KEY = ["billing_month", *IDENTITY]


def _repriced(lines: DataFrame, price_tiers: DataFrame, discount_bands: DataFrame, prefix: str) -> DataFrame:
    """Price ``lines``, which have a ``plan_id`` and both counts; adds the price and total under ``prefix``."""
    priced = add_vat(discount_on_failures(price_volume_tiers(lines, price_tiers), discount_bands))
    return priced.select(*lines.columns, F.col("unit_price").alias(f"{prefix}_unit_price"),
                         F.col("total_amount").alias(f"{prefix}_total_amount"))


def _difference(a: str, b: str) -> Column:
    return (F.col(a) - F.col(b)).cast(schemas.MONEY)


def tariff_what_if(spark: SparkSession, source_dir: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Invoice lines priced by the tariff in force and by the proposed one.

    ``proposed_tiers`` replaces ``price_tiers`` as a whole: a plan it doesn't
    name has no price. Plans, discounts and tax stay as they are. Fails when
    tiers of a proposed plan overlap.
    """
    t = BillingTables(spark, source_dir)
    assert_no_overlap(t.proposed_tiers)
    billed = invoices_of(t, period).select(
        *LINE_KEY, "successful_requests", "unsuccessful_requests", "plan_id",
        F.col("unit_price").alias("billed_unit_price"), F.col("total_amount").alias("billed_total_amount"))
    return _repriced(billed, t.proposed_tiers, t.discount_bands, "proposed").select(
        *LINE_KEY, "successful_requests", "unsuccessful_requests", "plan_id", "billed_unit_price",
        "proposed_unit_price", "billed_total_amount", "proposed_total_amount",
        _difference("proposed_total_amount", "billed_total_amount").alias("total_change"))


def repeated_call_overcharge(spark: SparkSession, source_dir: str,
                             period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Invoice lines that count a call more than once, with what they would cost without repeats.

    Call rows equal in every column are one call logged repeatedly. The
    overcharge is negative where fewer calls fall in a dearer tier or lose a
    discount.
    """
    t = BillingTables(spark, source_dir)
    assert_billable(t.merchants, t.contracts, t.price_tiers, t.discount_bands)
    once = metering.count_copies(filter_period(t.calls, period).where(F.col("commerce_id").isNotNull()))
    statuses = {"successful": metering.is_successful(), "unsuccessful": metering.is_unsuccessful()}
    per_id = once.groupBy("commerce_id", billing_month(F.col("date_api_call")).alias("billing_month")).agg(
        *[F.sum(F.when(is_status, F.col("copies")).otherwise(0)).alias(f"{name}_requests")
          for name, is_status in statuses.items()],
        *[F.sum(F.when(is_status, F.col("copies") - 1).otherwise(0)).alias(f"repeated_{name}")
          for name, is_status in statuses.items()])
    counts = [c for c in per_id.columns if c not in ("commerce_id", "billing_month")]
    active = filter_active(t.merchants).select("commerce_id", *IDENTITY)
    lines = (per_id.join(active, "commerce_id").groupBy(*LINE_KEY)
             .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
             .where((F.col("repeated_successful") > 0) | (F.col("repeated_unsuccessful") > 0)))
    billed = _repriced(assign_contract(lines, t.contracts), t.price_tiers, t.discount_bands, "billed")
    without_repeats = billed.withColumns({
        f"{name}_requests": F.col(f"{name}_requests") - F.col(f"repeated_{name}") for name in statuses})
    return _repriced(without_repeats, t.price_tiers, t.discount_bands, "corrected").select(
        *LINE_KEY, "plan_id", "repeated_successful", "repeated_unsuccessful", "billed_total_amount",
        "corrected_total_amount", _difference("billed_total_amount", "corrected_total_amount").alias("overcharge_amount"))


def invoices_by_status_history(spark: SparkSession, source_dir: str, period: BillingPeriod = DEFAULT_PERIOD,
                               status: str = ACTIVE_STATUS) -> DataFrame:
    """Invoice lines over the calls made while their merchant was active.

    A call counts when a row of ``merchant_status_history`` gives its merchant
    the ``status`` at the time of the call. The merchant's present status plays no
    part, and merchants without history aren't billed. The semi join keeps a
    call once and lets adaptive execution split the busiest merchants.
    """
    t = BillingTables(spark, source_dir)
    assert_billable(t.merchants, t.contracts, t.price_tiers, t.discount_bands)
    calls = filter_period(t.calls, period)
    spans = t.merchant_status_history.where(F.col("commerce_status") == status)
    at = calls["date_api_call"]
    counted = calls.join(spans, (calls["commerce_id"] == spans["commerce_id"]) & (spans["valid_from"] <= at)
                         & (spans["valid_to"].isNull() | (at < spans["valid_to"])), "left_semi")
    usage = metering.pool_identities(metering.calls_by_id_month(counted, period), t.merchants)
    return price_lines(usage, t.contracts, t.price_tiers, t.discount_bands)


def idle_contracts(spark: SparkSession, source_dir: str, period: BillingPeriod = DEFAULT_PERIOD,
                   status: str = ACTIVE_STATUS) -> DataFrame:
    """Contracts without an invoice line in the period, and the reason.

    The reason is ``no_merchant`` when no merchant has the tax id, ``not_active``
    when none of them is active, else ``no_calls``. ``last_call_at`` is the
    last call of any of them before the period's end.
    """
    t = BillingTables(spark, source_dir)
    last_calls = (t.calls.where(F.col("date_api_call") < ntz(period.end_text))
                  .groupBy("commerce_id").agg(F.max("date_api_call").alias("last_call")))
    is_active = F.coalesce(F.col("commerce_status") == status, F.lit(False))
    per_nit = (t.merchants.where(F.col("commerce_nit").isNotNull()).join(last_calls, "commerce_id", "left")
               .groupBy("commerce_nit").agg(
                   F.count("*").alias("merchant_ids"), F.count_if(is_active).alias("active_ids"),
                   F.max("last_call").alias("last_call_at"),
                   F.max(F.when(is_active, F.col("last_call"))).alias("last_active_call")))
    billed = F.coalesce(F.col("last_active_call") >= ntz(period.start_text), F.lit(False))
    return t.contracts.join(per_nit, "commerce_nit", "left").where(~billed).select(
        "commerce_nit", "plan_id", F.coalesce("merchant_ids", F.lit(0).cast("bigint")).alias("merchant_ids"),
        F.when(F.col("merchant_ids").isNull(), "no_merchant").when(F.col("active_ids") == 0, "not_active")
        .otherwise("no_calls").alias("reason"), "last_call_at")


# Reference SQL for the reviews, over the same tables.
_SAME_LINE = """a.billing_month = b.billing_month AND a.commerce_name IS NOT DISTINCT FROM b.commerce_name
 AND a.commerce_nit IS NOT DISTINCT FROM b.commerce_nit AND a.commerce_email IS NOT DISTINCT FROM b.commerce_email"""

TARIFF_WHAT_IF_SQL = ("WITH " + invoice_ctes() + ", " + invoice_ctes(suffix="_proposed", tiers="proposed_tiers") + f"""
SELECT a.billing_month, a.commerce_name, a.commerce_nit, a.commerce_email, a.successful_requests,
       a.unsuccessful_requests, a.plan_id, a.unit_price AS billed_unit_price, b.unit_price AS proposed_unit_price,
       a.total_amount AS billed_total_amount, b.total_amount AS proposed_total_amount,
       CAST(b.total_amount - a.total_amount AS DECIMAL(18,2)) AS total_change
FROM invoice a JOIN invoice_proposed b ON {_SAME_LINE}""")

REPEATED_CALL_OVERCHARGE_SQL = ("WITH once AS (SELECT DISTINCT * FROM api_calls), "
                                + invoice_ctes() + ", " + invoice_ctes("once", "_once") + f"""
SELECT a.billing_month, a.commerce_name, a.commerce_nit, a.commerce_email, a.plan_id,
       a.successful_requests - b.successful_requests AS repeated_successful,
       a.unsuccessful_requests - b.unsuccessful_requests AS repeated_unsuccessful,
       a.total_amount AS billed_total_amount, b.total_amount AS corrected_total_amount,
       CAST(a.total_amount - b.total_amount AS DECIMAL(18,2)) AS overcharge_amount
FROM invoice a JOIN invoice_once b ON {_SAME_LINE}
WHERE a.successful_requests <> b.successful_requests OR a.unsuccessful_requests <> b.unsuccessful_requests""")

INVOICES_BY_STATUS_HISTORY_SQL = """
WITH counted AS (
  SELECT * FROM api_calls c WHERE EXISTS (
    SELECT 1 FROM merchant_status_history h
    WHERE h.commerce_id = c.commerce_id AND h.commerce_status = 'Active' AND h.valid_from <= c.date_api_call
      AND (h.valid_to IS NULL OR c.date_api_call < h.valid_to))),
every_merchant AS (SELECT * REPLACE ('Active' AS commerce_status) FROM merchants), """ + invoice_ctes(
    "counted", merchants="every_merchant") + """
SELECT billing_month, commerce_name, commerce_nit, commerce_email, successful_requests,
       unsuccessful_requests, plan_id, unit_price, discount_rate, commission_amount,
       vat_amount, total_amount, pricing_status
FROM invoice"""

IDLE_CONTRACTS_SQL = """
SELECT k.commerce_nit, k.plan_id,
       (SELECT count(*) FROM merchants m WHERE m.commerce_nit = k.commerce_nit) AS merchant_ids,
       CASE WHEN k.commerce_nit NOT IN (SELECT commerce_nit FROM merchants WHERE commerce_nit IS NOT NULL)
            THEN 'no_merchant'
            WHEN k.commerce_nit NOT IN (SELECT commerce_nit FROM merchants
                                        WHERE commerce_nit IS NOT NULL AND commerce_status = 'Active')
            THEN 'not_active' ELSE 'no_calls' END AS reason,
       (SELECT max(c.date_api_call) FROM api_calls c JOIN merchants m ON c.commerce_id = m.commerce_id
        WHERE m.commerce_nit = k.commerce_nit AND c.date_api_call < TIMESTAMP '2024-09-01 00:00:00') AS last_call_at
FROM contracts k
WHERE k.commerce_nit NOT IN (
  SELECT m.commerce_nit FROM api_calls c JOIN merchants m ON c.commerce_id = m.commerce_id
  WHERE m.commerce_nit IS NOT NULL AND m.commerce_status = 'Active'
    AND c.date_api_call >= TIMESTAMP '2024-07-01 00:00:00' AND c.date_api_call < TIMESTAMP '2024-09-01 00:00:00')"""
