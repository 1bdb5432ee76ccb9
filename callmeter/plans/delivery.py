"""What became of the billing messages: attempts to deliver them, by statement and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter.config import DEFAULT_PERIOD, BillingPeriod
from callmeter.operators.metering import count_where
from callmeter.plans.invoices import INVOICE_CTES, invoices_of
from callmeter.plans.statements import recipients, statement_lines
from callmeter.session import output_location
from callmeter.sinks.tables import replace_period
from callmeter.sources.tables import BillingTables

DELIVERED = "delivered"


def delivery_log(messages: DataFrame, attempts: DataFrame, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """One row per message (commerce_name, recipient) with its delivery attempts in ``period``.

    Repeated reports of an attempt count once. A message delivered at least once
    stays delivered; otherwise its outcome is that of the latest attempt.
    """
    own = attempts.where(F.col("period_start") == F.lit(period.start)).dropDuplicates(["attempt_id"])
    reported = own.groupBy("commerce_name").agg(
        F.count("*").alias("attempts"), count_where(F.col("outcome") == DELIVERED).alias("deliveries"),
        F.min("attempted_at").alias("first_attempt_at"), F.max("attempted_at").alias("last_attempt_at"),
        F.max_by("outcome", F.struct("attempted_at", "attempt_id")).alias("latest"))
    none = F.lit(0).cast("bigint")
    return messages.join(reported, "commerce_name", "left").select(
        "commerce_name", F.lit(period.start).alias("period_start"), "recipient",
        F.coalesce("attempts", none).alias("attempts"), F.coalesce("deliveries", none).alias("deliveries"),
        "first_attempt_at", "last_attempt_at",
        F.when(F.col("deliveries") > 0, DELIVERED).otherwise(F.col("latest")).alias("outcome"))


def statement_delivery_log(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Store how often each message of the period was sent and with what outcome; returns the stored rows.

    A rerun replaces the period's rows and no others. The table is
    ``output_dir``, by default ``statement_delivery_log`` under the session's
    warehouse folder. Nothing is sent.
    """
    t = BillingTables(spark, source_dir)
    messages = recipients(statement_lines(invoices_of(t, period)))
    target = output_dir or output_location(spark, "statement_delivery_log", source_dir)
    return replace_period(delivery_log(messages, t.mail_attempts, period), target, period.label())


# Reference SQL, over the same tables.
STATEMENT_DELIVERY_LOG_SQL = "WITH " + INVOICE_CTES + f""",
messages AS (
  SELECT commerce_name, first(commerce_email ORDER BY billing_month, commerce_nit NULLS FIRST, commerce_email)
           FILTER (WHERE commerce_email IS NOT NULL) AS recipient
  FROM invoice WHERE commerce_name IS NOT NULL GROUP BY 1),
own AS (SELECT DISTINCT * FROM mail_attempts WHERE period_start = DATE '2024-07-01')
SELECT m.commerce_name, DATE '2024-07-01' AS period_start, any_value(m.recipient) AS recipient,
       count(a.attempt_id) AS attempts, count(*) FILTER (WHERE a.outcome = '{DELIVERED}') AS deliveries,
       min(a.attempted_at) AS first_attempt_at, max(a.attempted_at) AS last_attempt_at,
       CASE WHEN count(*) FILTER (WHERE a.outcome = '{DELIVERED}') > 0 THEN '{DELIVERED}'
            ELSE (SELECT x.outcome FROM own x WHERE x.commerce_name = m.commerce_name
                  ORDER BY x.attempted_at DESC, x.attempt_id DESC LIMIT 1) END AS outcome
FROM messages m LEFT JOIN own a ON a.commerce_name = m.commerce_name
GROUP BY 1"""
