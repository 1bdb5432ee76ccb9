"""Checks on merchants and the tariff before billing.

A join bills every match, so a repeated merchant id, a NIT with two
contracts, or two overlapping tiers would bill a call twice. These checks
find such rows as DataFrames; :func:`assert_billable` runs them and fails the
billing run when any is found.

Overlaps are found by a sweep over each plan's ranges sorted by lower bound,
never by pairing rows, so the work stays linear in the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmeter.config import ACTIVE_STATUS


class BillingInputError(ValueError):
    """Inputs that would bill wrongly: repeated ids or contracts, overlapping ranges."""


def overlapping_pairs(ranges: DataFrame, group: str, lo: str, hi: str) -> DataFrame:
    """Per group, the number of unordered row pairs whose inclusive ranges share a value.

    A NULL upper bound is open; a range with ``hi < lo`` is empty and overlaps
    nothing. The count is ``sum_j (#ranges starting before j) - (#ranges
    ending before j starts)``, read off one ordered pass of start and end
    events per group.
    """
    valid = ranges.where(F.col(hi).isNull() | (F.col(hi) >= F.col(lo)))
    starts = valid.select(F.col(group).alias("grp"), F.col(lo).alias("at"), F.lit(0).alias("kind"))
    ends = (valid.where(F.col(hi).isNotNull())
            .select(F.col(group).alias("grp"), F.col(hi).alias("at"), F.lit(1).alias("kind")))
    w = (Window.partitionBy("grp").orderBy("at", "kind")
         .rowsBetween(Window.unboundedPreceding, -1))
    events = starts.unionByName(ends).select(
        "grp", "kind",
        F.coalesce(F.sum(1 - F.col("kind")).over(w), F.lit(0)).alias("starts_before"),
        F.coalesce(F.sum("kind").over(w), F.lit(0)).alias("ends_before"))
    return (events.where(F.col("kind") == 0)
            .groupBy("grp")
            .agg(F.sum(F.col("starts_before") - F.col("ends_before")).cast("bigint").alias("n"))
            .where(F.col("n") > 0)
            .withColumnRenamed("grp", group))


def tariff_validation(contracts: DataFrame, price_tiers: DataFrame,
                      discount_bands: DataFrame) -> DataFrame:
    """Failed tariff checks as (check_name, subject, n); no rows means valid.

    overlapping_tiers / overlapping_bands: pairs of a plan's overlapping ranges.
    inverted_bounds: a plan's tier and band rows with max below min.
    repeated_contract: contracts rows of a NIT that has more than one.
    unknown_plan: contracts rows naming a plan with no tier (exact text).
    """
    tiers = overlapping_pairs(price_tiers, "plan_id", "min_units", "max_units").select(
        F.lit("overlapping_tiers").alias("check_name"), F.col("plan_id").alias("subject"), "n")
    bands = overlapping_pairs(discount_bands, "plan_id", "min_failures", "max_failures").select(
        F.lit("overlapping_bands").alias("check_name"), F.col("plan_id").alias("subject"), "n")
    inverted_rows = (
        price_tiers.where(F.col("max_units") < F.col("min_units")).select("plan_id")
        .unionByName(discount_bands.where(F.col("max_failures") < F.col("min_failures")).select("plan_id")))
    inverted = inverted_rows.groupBy("plan_id").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("inverted_bounds").alias("check_name"), F.col("plan_id").alias("subject"), "n")
    repeated = (contracts.groupBy("commerce_nit").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1)
                .select(F.lit("repeated_contract").alias("check_name"),
                        F.col("commerce_nit").cast("string").alias("subject"), "n"))
    known = price_tiers.select("plan_id").distinct()
    unknown = (contracts.join(known, on="plan_id", how="left_anti")
               .groupBy("plan_id").agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit("unknown_plan").alias("check_name"), F.col("plan_id").alias("subject"), "n"))
    return (tiers.unionByName(bands).unionByName(inverted).unionByName(repeated).unionByName(unknown)
            .withColumn("n", F.col("n").cast("bigint")))


def merchant_validation(merchants: DataFrame, known_statuses=(ACTIVE_STATUS, "Inactive")) -> DataFrame:
    """One row per merchants row and failed check (commerce_id, check_name).

    repeated_id, null_nit, null_name, null_email, and unknown_status for a
    status other than exactly 'Active' or 'Inactive' (NULL included).
    Repeated ids are counted by a partial aggregation and joined back, so
    an id repeated on many rows is never buffered in one task.
    """
    repeated = (merchants.groupBy("commerce_id").agg(F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > 1).select("commerce_id", F.lit(True).alias("_repeated")))
    flagged = merchants.join(repeated, "commerce_id", "left").select(
        "commerce_id",
        F.array_compact(F.array(
            F.when(F.col("_repeated"), F.lit("repeated_id")),
            F.when(F.col("commerce_nit").isNull(), F.lit("null_nit")),
            F.when(F.col("commerce_name").isNull(), F.lit("null_name")),
            F.when(F.col("commerce_email").isNull(), F.lit("null_email")),
            F.when(~F.coalesce(F.col("commerce_status").isin(*known_statuses), F.lit(False)),
                   F.lit("unknown_status")),
        )).alias("checks"))
    return flagged.select("commerce_id", F.explode("checks").alias("check_name"))


def first_overlaps(ranges: DataFrame, group: str, lo: str, hi: str) -> DataFrame:
    """Groups with at least one overlap: a range starting at or before the end of an earlier one.

    Ranges are ordered by lower bound within the group; the running maximum
    of earlier upper bounds (NULL meaning open) is compared with each lower
    bound. Empty ranges (``hi < lo``) are ignored. One window, no pairs.
    """
    valid = ranges.where(F.col(hi).isNull() | (F.col(hi) >= F.col(lo)))
    w = Window.partitionBy(group).orderBy(lo).rowsBetween(Window.unboundedPreceding, -1)
    marked = (valid.withColumn("_open_before", F.max(F.col(hi).isNull().cast("int")).over(w))
              .withColumn("_reach", F.max(F.col(hi)).over(w)))
    return (marked.where((F.col("_open_before") == 1) | (F.col(lo) <= F.col("_reach")))
            .groupBy(group).agg(F.count(F.lit(1)).alias("n")))


def billing_violations(merchants: DataFrame, contracts: DataFrame, price_tiers: DataFrame,
                       discount_bands: DataFrame) -> DataFrame:
    """Violations that make billing wrong: (check_name, subject, n)."""
    repeated_ids = (merchants.groupBy("commerce_id").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > 1)
                    .select(F.lit("repeated_id").alias("check_name"),
                            F.col("commerce_id").alias("subject"), F.col("n").cast("bigint")))
    repeated_contracts = (contracts.groupBy("commerce_nit").agg(F.count(F.lit(1)).alias("n"))
                          .where(F.col("n") > 1)
                          .select(F.lit("repeated_contract").alias("check_name"),
                                  F.col("commerce_nit").cast("string").alias("subject"),
                                  F.col("n").cast("bigint")))
    tiers = first_overlaps(price_tiers, "plan_id", "min_units", "max_units").select(
        F.lit("overlapping_tiers").alias("check_name"), F.col("plan_id").alias("subject"),
        F.col("n").cast("bigint"))
    bands = first_overlaps(discount_bands, "plan_id", "min_failures", "max_failures").select(
        F.lit("overlapping_bands").alias("check_name"), F.col("plan_id").alias("subject"),
        F.col("n").cast("bigint"))
    return repeated_ids.unionByName(repeated_contracts).unionByName(tiers).unionByName(bands)


def assert_no_overlap(price_tiers: DataFrame) -> None:
    """Raise :class:`BillingInputError` when two tiers of a plan hold the same count."""
    plans = [r.plan_id for r in first_overlaps(price_tiers, "plan_id", "min_units", "max_units").limit(10).collect()]
    if plans:
        raise BillingInputError(f"tiers overlap in plans {', '.join(map(str, plans))}")


def assert_billable(merchants: DataFrame, contracts: DataFrame, price_tiers: DataFrame,
                    discount_bands: DataFrame, show: int = 10) -> None:
    """Raise :class:`BillingInputError` when merchants or tariff would bill wrongly.

    The tables are checked anew on every call, in one job that ends with the first
    few violations; they are counted only when there are any. The message lists the
    first ``show`` and says how many there are.
    """
    violations = billing_violations(merchants, contracts, price_tiers, discount_bands)
    found = violations.limit(show).collect()
    if found:
        listed = ", ".join(f"{r.check_name}({r.subject}: {r.n})" for r in found)
        raise BillingInputError(f"billing inputs are invalid ({violations.count()} violations): {listed}")
