"""Counting calls: status counts and monthly usage per merchant identity.

The call log is the only large table. It is aggregated to one row per
(commerce_id, billing_month) before it meets the merchant table, so the join
and everything after it run on merchant-month rows. Map-side partial
aggregation absorbs very busy merchants: a merchant with a third of all calls
still sends only one partial row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.config import ACTIVE_STATUS, DEFAULT_PERIOD, SUCCESSFUL, UNSUCCESSFUL, BillingPeriod
from callmeter.functions.time import billing_month
from callmeter.operators.filters import filter_active, filter_period
from callmeter.schemas import CALLS, IDENTITY

CALLS_PER_TASK = 500_000


def is_successful(status: Column | None = None) -> Column:
    s = F.col("ask_status") if status is None else status
    return F.coalesce(s == F.lit(SUCCESSFUL), F.lit(False))


def is_unsuccessful(status: Column | None = None) -> Column:
    s = F.col("ask_status") if status is None else status
    return F.coalesce(s == F.lit(UNSUCCESSFUL), F.lit(False))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true, as BIGINT (0 for no rows)."""
    return F.count_if(cond).cast("bigint")


def status_counts(df: DataFrame, keys: list[str], other: bool = False) -> DataFrame:
    """Successful and unsuccessful calls per group; other statuses count in neither.

    With ``other=True`` an ``other_requests`` column counts the rest, NULL
    status included, so the three counts sum to the group's rows.
    """
    aggs = [count_where(is_successful()).alias("successful_requests"),
            count_where(is_unsuccessful()).alias("unsuccessful_requests")]
    if other:
        aggs.append(count_where(~(is_successful() | is_unsuccessful())).alias("other_requests"))
    return df.groupBy(*keys).agg(*aggs)


def tasks_for(calls: DataFrame) -> int:
    """How many tasks ``calls`` need where each call is a group of its own.

    The number follows the log, so that one task holds about ``CALLS_PER_TASK``
    groups at any size of it.
    """
    return max(calls.sparkSession.sparkContext.defaultParallelism, -(-calls.count() // CALLS_PER_TASK))


def count_copies(calls: DataFrame) -> DataFrame:
    """Distinct call rows, NULLs equal, with their number of ``copies``.

    Nearly all rows differ, so counting before the shuffle would hold a whole
    file split in memory and save nothing: rows are dealt to tasks first.
    """
    return (calls.repartition(tasks_for(calls), *CALLS.names)
            .groupBy(*CALLS.names).agg(F.count("*").alias("copies")))


def calls_by_id_month(calls: DataFrame, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Pre-aggregated call counts per (commerce_id, billing_month) in the period.

    Rows with a NULL id are dropped here: they can never match a merchant.
    """
    return status_counts(
        filter_period(calls, period)
        .where(F.col("commerce_id").isNotNull())
        .withColumn("billing_month", billing_month(F.col("date_api_call"))),
        ["commerce_id", "billing_month"],
    )


def monthly_usage(calls: DataFrame, merchants: DataFrame,
                  period: BillingPeriod = DEFAULT_PERIOD,
                  status: str = ACTIVE_STATUS) -> DataFrame:
    """Monthly call counts per active merchant identity (name, NIT, email).

    Merchant ids sharing name, NIT and email pool into one row; NULLs group
    as values. A month whose calls all have other statuses gives a row of
    zeros; a month without calls gives no row.
    """
    return identity_usage(calls_by_id_month(calls, period), merchants, status)


def identity_usage(per_id: DataFrame, merchants: DataFrame, status: str = ACTIVE_STATUS) -> DataFrame:
    """Pool per-id monthly counts into active identities.

    ``per_id`` has one row per (commerce_id, billing_month) with
    ``successful_requests`` and ``unsuccessful_requests``.
    """
    return pool_identities(per_id, filter_active(merchants, status))


def pool_identities(per_id: DataFrame, merchants: DataFrame) -> DataFrame:
    """Pool per-id monthly counts into the identities of ``merchants``, whatever their status."""
    return (per_id.join(merchants.select("commerce_id", *IDENTITY), on="commerce_id", how="inner")
            .groupBy(*IDENTITY, "billing_month")
            .agg(F.sum("successful_requests").cast("bigint").alias("successful_requests"),
                 F.sum("unsuccessful_requests").cast("bigint").alias("unsuccessful_requests")))


def monthly_usage_by_name(usage: DataFrame) -> DataFrame:
    """Usage per (commerce_name, billing_month), merging namesakes.

    The NIT is the smallest non-NULL NIT among the group's rows and the email
    the smallest non-NULL email among rows with that NIT. Both come from one
    ``min`` over a sort key in which non-NULL values come first.
    """
    pick = F.min(F.struct(
        F.col("commerce_nit").isNull().alias("nit_missing"),
        F.col("commerce_nit").alias("nit"),
        F.col("commerce_email").isNull().alias("email_missing"),
        F.col("commerce_email").alias("email"),
    ))
    return (usage.groupBy("commerce_name", "billing_month")
            .agg(pick.alias("pick"),
                 F.sum("successful_requests").cast("bigint").alias("successful_requests"),
                 F.sum("unsuccessful_requests").cast("bigint").alias("unsuccessful_requests"))
            .select("commerce_name", "billing_month",
                    F.col("pick.nit").alias("commerce_nit"),
                    F.col("pick.email").alias("commerce_email"),
                    "successful_requests", "unsuccessful_requests"))
