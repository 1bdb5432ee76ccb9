"""Data-quality and inspection jobs over the call log, merchants and tariff.

Profiles of the call log aggregate first (per id, or per distinct row) and
only then meet the merchant table, so the large table is scanned once per
job and never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter.config import ACTIVE_STATUS, DEFAULT_PERIOD, BillingPeriod
from callmeter.functions.time import billing_month
from callmeter.operators import identity, validation
from callmeter.operators.filters import filter_period
from callmeter.operators.metering import count_copies, count_where, is_successful, is_unsuccessful
from callmeter.sources.tables import BillingTables


def _value_counts(df: DataFrame, fields: list[str]) -> DataFrame:
    texts = df.select(*[F.col(c).cast("string").alias(c) for c in fields])
    return (texts.unpivot([], fields, "field", "field_value")
            .groupBy("field", "field_value").agg(F.count(F.lit(1)).alias("n")))


def category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts per value of call status, related flag, merchant name and status."""
    t = BillingTables(spark, source_dir)
    return (_value_counts(t.calls, ["ask_status", "is_related"])
            .unionByName(_value_counts(t.merchants, ["commerce_name", "commerce_status"])))


def _as_check_rows(row: DataFrame, names: list[str]) -> DataFrame:
    return row.unpivot([], names, "check_name", "n").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))


def call_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of missing, unknown, unrecognised and repeated call rows."""
    t = BillingTables(spark, source_dir)
    copies = F.col("copies")

    def rows_where(condition) -> Column:
        return F.sum(F.when(condition, copies).otherwise(0))

    per_id = count_copies(t.calls).groupBy("commerce_id").agg(
        F.sum(copies).alias("rows"),
        rows_where(F.col("date_api_call").isNull()).alias("null_time"),
        rows_where(~F.coalesce(is_successful() | is_unsuccessful(), F.lit(False))).alias("other_status"),
        rows_where(F.col("is_related").isNull()).alias("null_is_related"),
        F.sum(copies - 1).alias("repeated_rows"))
    known = t.merchants.select("commerce_id").distinct().withColumn("known", F.lit(True))
    missing = F.col("commerce_id").isNull()
    totals = per_id.join(known, "commerce_id", "left").agg(
        *[F.sum(c).alias(c) for c in ("rows", "null_time", "other_status", "null_is_related", "repeated_rows")],
        F.sum(F.when(missing, F.col("rows"))).alias("null_commerce_id"),
        F.sum(F.when(~missing & F.col("known").isNull(), F.col("rows"))).alias("unknown_commerce_id"))
    return _as_check_rows(totals, totals.columns)


def repeated_call_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Call rows occurring more than once, NULLs equal, with their number of copies."""
    return count_copies(BillingTables(spark, source_dir).calls).where(F.col("copies") > 1)


def orphan_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls whose id matches no merchant exactly, per id, over all times."""
    t = BillingTables(spark, source_dir)
    per_id = (t.calls.where(F.col("commerce_id").isNotNull())
              .groupBy("commerce_id")
              .agg(F.count(F.lit(1)).alias("calls"),
                   count_where(is_successful()).alias("successful_requests"),
                   F.min("date_api_call").alias("first_call"),
                   F.max("date_api_call").alias("last_call")))
    return per_id.join(t.merchants.select("commerce_id"), "commerce_id", "left_anti")


def unbilled_usage(spark: SparkSession, source_dir: str, status: str = ACTIVE_STATUS,
                   period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Calls in the period that no invoice counts, per month and first reason.

    Reasons in order: no_merchant, not_active, other_status.
    """
    t = BillingTables(spark, source_dir)
    per_id = (filter_period(t.calls, period)
              .groupBy("commerce_id",
                       billing_month(F.col("date_api_call")).alias("billing_month"),
                       (is_successful() | is_unsuccessful()).alias("recognised"))
              .agg(F.count(F.lit(1)).alias("n")))
    m = t.merchants.select("commerce_id", F.lit(True).alias("known"), "commerce_status")
    reason = (F.when(F.col("known").isNull(), F.lit("no_merchant"))
              .when(~F.coalesce(F.col("commerce_status") == F.lit(status), F.lit(False)), F.lit("not_active"))
              .when(~F.col("recognised"), F.lit("other_status")))
    return (per_id.join(m, "commerce_id", "left")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("billing_month", "reason").agg(F.sum("n").cast("bigint").alias("calls")))


def merchant_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchant rows that would bill wrongly or not at all, one row per failed check."""
    return validation.merchant_validation(BillingTables(spark, source_dir).merchants)


def tariff_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed checks of contracts, tiers and bands; no rows means a valid tariff."""
    t = BillingTables(spark, source_dir)
    return validation.tariff_validation(t.contracts, t.price_tiers, t.discount_bands)


def namesake_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names carried by two or more distinct tax ids."""
    m = BillingTables(spark, source_dir).merchants.where(F.col("commerce_name").isNotNull())
    return (m.groupBy("commerce_name")
            .agg(F.count_distinct("commerce_nit").alias("nit_count"),
                 F.count(F.lit(1)).alias("id_count"))
            .where(F.col("nit_count") >= 2))


def pooled_merchant_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identities (name, NIT, email) shared by several merchant ids, with the ids."""
    m = BillingTables(spark, source_dir).merchants.dropna(
        subset=["commerce_name", "commerce_nit", "commerce_email"])
    return (m.groupBy("commerce_name", "commerce_nit", "commerce_email")
            .agg(F.count(F.lit(1)).alias("id_count"),
                 F.array_sort(F.collect_list("commerce_id")).alias("commerce_ids"))
            .where(F.col("id_count") >= 2))


def merchant_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchant ids grouped by shared NIT or email, transitively."""
    return identity.merchant_identity_groups(BillingTables(spark, source_dir).merchants)


# Reference SQL for the profiles, over the same tables.
CATEGORY_COUNTS_SQL = """
SELECT 'ask_status' AS field, ask_status AS field_value, count(*) AS n FROM api_calls GROUP BY 2
UNION ALL SELECT 'is_related', CAST(is_related AS VARCHAR), count(*) FROM api_calls GROUP BY 2
UNION ALL SELECT 'commerce_name', commerce_name, count(*) FROM merchants GROUP BY 2
UNION ALL SELECT 'commerce_status', commerce_status, count(*) FROM merchants GROUP BY 2"""

CALL_QUALITY_PROFILE_SQL = """
SELECT 'rows' AS check_name, count(*) AS n FROM api_calls
UNION ALL SELECT 'null_time', count(*) FILTER (WHERE date_api_call IS NULL) FROM api_calls
UNION ALL SELECT 'null_commerce_id', count(*) FILTER (WHERE commerce_id IS NULL) FROM api_calls
UNION ALL SELECT 'unknown_commerce_id', count(*) FILTER (WHERE commerce_id IS NOT NULL
    AND commerce_id NOT IN (SELECT commerce_id FROM merchants)) FROM api_calls
UNION ALL SELECT 'other_status', count(*) FILTER (WHERE ask_status IS NULL
    OR ask_status NOT IN ('Successful', 'Unsuccessful')) FROM api_calls
UNION ALL SELECT 'null_is_related', count(*) FILTER (WHERE is_related IS NULL) FROM api_calls
UNION ALL SELECT 'repeated_rows', coalesce(CAST(sum(c - 1) AS BIGINT), 0) FROM (
    SELECT count(*) AS c FROM api_calls GROUP BY date_api_call, commerce_id, ask_status, is_related)"""

REPEATED_CALL_ROWS_SQL = """
SELECT date_api_call, commerce_id, ask_status, is_related, count(*) AS copies
FROM api_calls GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""

ORPHAN_CALLS_SQL = """
SELECT commerce_id, count(*) AS calls, count(*) FILTER (WHERE ask_status = 'Successful') AS successful_requests,
       min(date_api_call) AS first_call, max(date_api_call) AS last_call
FROM api_calls
WHERE commerce_id IS NOT NULL AND commerce_id NOT IN (SELECT commerce_id FROM merchants)
GROUP BY 1"""

UNBILLED_USAGE_SQL = """
SELECT billing_month, reason, count(*) AS calls FROM (
  SELECT CAST(date_trunc('month', c.date_api_call) AS DATE) AS billing_month,
         CASE WHEN m.commerce_id IS NULL THEN 'no_merchant'
              WHEN m.commerce_status IS DISTINCT FROM 'Active' THEN 'not_active'
              WHEN c.ask_status IS NULL OR c.ask_status NOT IN ('Successful', 'Unsuccessful') THEN 'other_status'
         END AS reason
  FROM api_calls c LEFT JOIN merchants m ON c.commerce_id = m.commerce_id
  WHERE c.date_api_call >= TIMESTAMP '2024-07-01 00:00:00' AND c.date_api_call < TIMESTAMP '2024-09-01 00:00:00'
) WHERE reason IS NOT NULL GROUP BY 1, 2"""

MERCHANT_VALIDATION_SQL = """
SELECT commerce_id, 'repeated_id' AS check_name FROM merchants
  WHERE commerce_id IN (SELECT commerce_id FROM merchants GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT commerce_id, 'null_nit' FROM merchants WHERE commerce_nit IS NULL
UNION ALL SELECT commerce_id, 'null_name' FROM merchants WHERE commerce_name IS NULL
UNION ALL SELECT commerce_id, 'null_email' FROM merchants WHERE commerce_email IS NULL
UNION ALL SELECT commerce_id, 'unknown_status' FROM merchants
  WHERE commerce_status IS NULL OR commerce_status NOT IN ('Active', 'Inactive')"""

TARIFF_VALIDATION_SQL = """
SELECT 'overlapping_tiers' AS check_name, a.plan_id AS subject, count(*) AS n
FROM price_tiers a JOIN price_tiers b ON a.plan_id = b.plan_id AND a.min_units < b.min_units
WHERE (a.max_units IS NULL OR a.max_units >= a.min_units) AND (b.max_units IS NULL OR b.max_units >= b.min_units)
  AND (a.max_units IS NULL OR a.max_units >= b.min_units)
GROUP BY 2
UNION ALL
SELECT 'overlapping_bands', a.plan_id, count(*)
FROM discount_bands a JOIN discount_bands b ON a.plan_id = b.plan_id AND a.min_failures < b.min_failures
WHERE (a.max_failures IS NULL OR a.max_failures >= a.min_failures)
  AND (b.max_failures IS NULL OR b.max_failures >= b.min_failures)
  AND (a.max_failures IS NULL OR a.max_failures >= b.min_failures)
GROUP BY 2
UNION ALL
SELECT 'inverted_bounds', plan_id, count(*) FROM (
  SELECT plan_id FROM price_tiers WHERE max_units < min_units
  UNION ALL SELECT plan_id FROM discount_bands WHERE max_failures < min_failures) GROUP BY 2
UNION ALL
SELECT 'repeated_contract', CAST(commerce_nit AS VARCHAR), count(*) FROM contracts GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'unknown_plan', plan_id, count(*) FROM contracts
WHERE plan_id NOT IN (SELECT plan_id FROM price_tiers) GROUP BY 2"""

NAMESAKE_MERCHANTS_SQL = """
SELECT commerce_name, count(DISTINCT commerce_nit) AS nit_count, count(*) AS id_count
FROM merchants WHERE commerce_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT commerce_nit) >= 2"""

POOLED_MERCHANT_IDS_SQL = """
SELECT commerce_name, commerce_nit, commerce_email, count(*) AS id_count,
       list_sort(list(commerce_id)) AS commerce_ids
FROM merchants
WHERE commerce_name IS NOT NULL AND commerce_nit IS NOT NULL AND commerce_email IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

MERCHANT_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT a.commerce_id AS x, b.commerce_id AS y FROM merchants a JOIN merchants b
    ON a.commerce_nit = b.commerce_nit
  UNION SELECT a.commerce_id, b.commerce_id FROM merchants a JOIN merchants b
    ON lower(trim(a.commerce_email)) = lower(trim(b.commerce_email))
  UNION SELECT commerce_id, commerce_id FROM merchants
),
reach(x, y) AS (
  SELECT x, y FROM links
  UNION SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x
),
groups AS (SELECT x AS commerce_id, min(y) AS group_id FROM reach GROUP BY 1)
SELECT commerce_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""
