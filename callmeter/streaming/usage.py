"""Streaming usage: monthly counts, invoice estimates and discount watch.

Calls stream in and are counted per merchant id and month in Spark's state
store, so state grows with the number of keys, not with calls, and the busiest
merchant sends a few partial counts per batch. There is no watermark: a call
arriving weeks late still counts in its own month. Each micro-batch appends its
changed counts to a changelog, whose latest row per key is the current answer;
progress and state live in the checkpoint, so a restart resumes without counting
twice. Merchants and the tariff are joined when an answer is read: it follows
them as they are then, and no raw call is ever joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter import schemas
from callmeter.config import ACTIVE_STATUS, DEFAULT_PERIOD, BillingPeriod
from callmeter.functions.time import billing_month
from callmeter.operators.filters import filter_active, filter_period
from callmeter.operators.metering import count_where, identity_usage, is_successful, is_unsuccessful
from callmeter.operators.pricing import attach_discount
from callmeter.operators.validation import assert_billable
from callmeter.plans.invoices import price_lines
from callmeter.session import output_location
from callmeter.sources.tables import BillingTables
from callmeter.streaming.changelog import (changelog_writer, latest, run_until_caught_up, start_continuous,
                                          stream_table)

CALLS_PATTERN = "api_calls*.parquet"


def monthly_counts_stream(calls: DataFrame) -> DataFrame:
    """Running counts per (commerce_id, billing_month) of calls with an id and a time."""
    return (calls.where(F.col("commerce_id").isNotNull() & F.col("date_api_call").isNotNull())
            .groupBy("commerce_id", billing_month(F.col("date_api_call")).alias("billing_month"))
            .agg(count_where(is_successful()).alias("successful_requests"),
                 count_where(is_unsuccessful()).alias("unsuccessful_requests"),
                 count_where(~(is_successful() | is_unsuccessful())).alias("other_requests")))


def _counts_writer(spark: SparkSession, calls_folder: str, output_dir: str, pattern: str,
                   files_per_batch: int | None, period: BillingPeriod | None):
    calls = stream_table(spark, calls_folder, pattern, schemas.CALLS, files_per_batch)
    counts = monthly_counts_stream(filter_period(calls, period) if period else calls)
    return counts.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{output_dir}/changelog"))


def current_monthly_usage(spark: SparkSession, output_dir: str) -> DataFrame:
    """The monthly counts written so far by a monthly-usage stream."""
    return latest(spark, f"{output_dir}/changelog", ["commerce_id", "billing_month"], schemas.MONTHLY_COUNTS)


def run_monthly_usage(spark: SparkSession, calls_folder: str, output_dir: str, pattern: str = CALLS_PATTERN,
                      files_per_batch: int | None = None, period: BillingPeriod | None = None) -> DataFrame:
    """Process all calls that have arrived and return the current monthly counts, of ``period`` if given."""
    run_until_caught_up(_counts_writer(spark, calls_folder, output_dir, pattern, files_per_batch, period),
                        f"{output_dir}/checkpoint")
    return current_monthly_usage(spark, output_dir)


def start_monthly_usage(spark: SparkSession, calls_folder: str, output_dir: str, every: str = "1 minute",
                        pattern: str = CALLS_PATTERN, files_per_batch: int | None = None,
                        period: BillingPeriod | None = None):
    """Keep monthly counts current as call files arrive; returns the running query.

    With a ``period``, invoice estimates and the discount watch can be read from the
    same ``output_dir``.
    """
    return start_continuous(_counts_writer(spark, calls_folder, output_dir, pattern, files_per_batch, period),
                            f"{output_dir}/checkpoint", every)


def streaming_monthly_usage(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Monthly counts per merchant id, maintained as the call log streams in."""
    return run_monthly_usage(spark, source_dir, output_dir or output_location(spark, "streaming_monthly_usage", source_dir))


def current_invoice_estimate(spark: SparkSession, tables: BillingTables, output_dir: str) -> DataFrame:
    """Invoice lines of the calls counted so far by a monthly-usage stream over a billing period."""
    usage = identity_usage(current_monthly_usage(spark, output_dir), tables.merchants)
    return price_lines(usage, tables.contracts, tables.price_tiers, tables.discount_bands)


def run_invoice_estimate(spark: SparkSession, tables: BillingTables, calls_folder: str, output_dir: str,
                         period: BillingPeriod = DEFAULT_PERIOD, pattern: str = CALLS_PATTERN,
                         files_per_batch: int | None = None) -> DataFrame:
    """Process all arrived calls and return the running invoice estimate."""
    assert_billable(tables.merchants, tables.contracts, tables.price_tiers, tables.discount_bands)
    run_monthly_usage(spark, calls_folder, output_dir, pattern, files_per_batch, period)
    return current_invoice_estimate(spark, tables, output_dir)


def streaming_invoice_estimate(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                               period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Invoice lines kept current while calls stream in; they converge on the month's invoice."""
    out = output_dir or f"{output_location(spark, 'streaming_invoice_estimate', source_dir)}/{period.label()}"
    return run_invoice_estimate(spark, BillingTables(spark, source_dir), source_dir, out, period)


def watched_merchants(tables: BillingTables, status: str = ACTIVE_STATUS) -> DataFrame:
    """Active merchant ids with a NIT whose contract plan has at least one discount band."""
    banded = tables.discount_bands.select("plan_id").distinct()
    plans = tables.contracts.join(banded, "plan_id", "left_semi")
    return (filter_active(tables.merchants, status).where(F.col("commerce_nit").isNotNull())
            .join(plans, "commerce_nit").select("commerce_id", "commerce_nit", "plan_id"))


def current_discount_watch(spark: SparkSession, tables: BillingTables, output_dir: str) -> DataFrame:
    """Failed calls and the discount reached, per NIT and month, by the calls counted so far."""
    failed = (current_monthly_usage(spark, output_dir).join(watched_merchants(tables), "commerce_id")
              .groupBy("commerce_nit", "plan_id", "billing_month")
              .agg(F.sum("unsuccessful_requests").cast("bigint").alias("unsuccessful_requests")))
    return attach_discount(failed, tables.discount_bands).select(*schemas.DISCOUNT_WATCH.fieldNames())


def run_discount_watch(spark: SparkSession, tables: BillingTables, calls_folder: str, output_dir: str,
                       period: BillingPeriod = DEFAULT_PERIOD, pattern: str = CALLS_PATTERN,
                       files_per_batch: int | None = None) -> DataFrame:
    """Process all arrived calls and return failed calls and reached discount per NIT and month."""
    run_monthly_usage(spark, calls_folder, output_dir, pattern, files_per_batch, period)
    return current_discount_watch(spark, tables, output_dir)


def streaming_discount_watch(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                             period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Failed calls this month per contracted NIT and the failure discount reached so far."""
    out = output_dir or f"{output_location(spark, 'streaming_discount_watch', source_dir)}/{period.label()}"
    return run_discount_watch(spark, BillingTables(spark, source_dir), source_dir, out, period)


# Reference SQL for the final state of the streams, over the same tables.
STREAMING_MONTHLY_USAGE_SQL = """
SELECT commerce_id, CAST(date_trunc('month', date_api_call) AS DATE) AS billing_month,
       count(*) FILTER (WHERE ask_status = 'Successful') AS successful_requests,
       count(*) FILTER (WHERE ask_status = 'Unsuccessful') AS unsuccessful_requests,
       count(*) FILTER (WHERE ask_status IS NULL OR ask_status NOT IN ('Successful', 'Unsuccessful')) AS other_requests
FROM api_calls WHERE commerce_id IS NOT NULL AND date_api_call IS NOT NULL GROUP BY 1, 2"""

STREAMING_DISCOUNT_WATCH_SQL = """
WITH watched AS (
  SELECT m.commerce_id, m.commerce_nit, k.plan_id
  FROM merchants m JOIN contracts k ON m.commerce_nit = k.commerce_nit
  WHERE m.commerce_status = 'Active' AND k.plan_id IN (SELECT plan_id FROM discount_bands)
),
counts AS (
  SELECT w.commerce_nit, w.plan_id, CAST(date_trunc('month', c.date_api_call) AS DATE) AS billing_month,
         count(*) FILTER (WHERE c.ask_status = 'Unsuccessful') AS u
  FROM api_calls c JOIN watched w ON c.commerce_id = w.commerce_id
  WHERE c.date_api_call >= TIMESTAMP '2024-07-01 00:00:00' AND c.date_api_call < TIMESTAMP '2024-09-01 00:00:00'
  GROUP BY 1, 2, 3
)
SELECT commerce_nit, billing_month, plan_id, u AS unsuccessful_requests,
       coalesce((SELECT b.rate FROM discount_bands b WHERE b.plan_id = counts.plan_id
                 AND u >= b.min_failures AND (b.max_failures IS NULL OR u <= b.max_failures)),
                CAST(0 AS DECIMAL(5,4))) AS discount_rate
FROM counts"""
