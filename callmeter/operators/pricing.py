"""Pricing monthly usage from tariff tables.

The tariff is data: ``contracts`` (NIT -> plan), ``price_tiers`` (unit price
by monthly successful calls) and ``discount_bands`` (discount rate by monthly
failed calls). Bounds are inclusive and a NULL upper bound is open; gaps are
ordinary data. Tiers are all-units: the tier reached by the month's
successful calls prices every call of that month.

Each step takes and returns one row per merchant-month. The tier and band
lookups are range joins with an equality on ``plan_id``; the tariff tables are
broadcast behind a size check, so they run as broadcast hash joins with no
shuffle of the usage rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmeter import schemas
from callmeter.config import VAT_RATE
from callmeter.functions.money import dec, to_cents, vat_of, zero_of

PRICED = "priced"
NO_CONTRACT = "no_contract"
TIER_GAP = "tier_gap"


def assign_contract(usage: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add ``plan_id`` from the contract of the row's exact NIT; NULL when none."""
    c = contracts.select("commerce_nit", "plan_id")
    return usage.join(c, on="commerce_nit", how="left")


def in_range(value, lo, hi):
    """Inclusive range test where a NULL upper bound is open."""
    return (value >= lo) & (hi.isNull() | (value <= hi))


def attach_tier(df: DataFrame, price_tiers: DataFrame,
                count_col: str = "successful_requests") -> DataFrame:
    """Add the tier holding ``count_col`` in the row's plan.

    Adds ``tier_min``, ``tier_max`` and ``unit_price``, all NULL when the
    plan is NULL, unknown, or the count falls in a gap.
    """
    t = price_tiers.select(
        F.col("plan_id").alias("t_plan"), F.col("min_units").alias("tier_min"),
        F.col("max_units").alias("tier_max"), "unit_price")
    cond = (F.col("plan_id") == F.col("t_plan")) & in_range(
        F.col(count_col), F.col("tier_min"), F.col("tier_max"))
    return df.join(t, on=cond, how="left").drop("t_plan")


def price_volume_tiers(usage_with_plan: DataFrame, price_tiers: DataFrame) -> DataFrame:
    """All-units tier price and ``gross_amount = successful x unit_price``, exact."""
    return attach_tier(usage_with_plan, price_tiers).withColumn(
        "gross_amount",
        (F.col("successful_requests").cast("decimal(20,0)") * F.col("unit_price")).cast(schemas.GROSS))


def flat_plans(price_tiers: DataFrame) -> DataFrame:
    """Plans with exactly one tier, starting at 0 with no upper bound."""
    return (price_tiers.groupBy("plan_id")
            .agg(F.count(F.lit(1)).alias("tiers"),
                 F.min("min_units").alias("lo"),
                 F.count_if(F.col("max_units").isNotNull()).alias("bounded"))
            .where((F.col("tiers") == 1) & (F.col("lo") == 0) & (F.col("bounded") == 0))
            .select("plan_id"))


def price_flat(usage_with_plan: DataFrame, price_tiers: DataFrame) -> DataFrame:
    """Rows on flat-rate plans only, priced at the plan's single unit price."""
    flat = flat_plans(price_tiers)
    return price_volume_tiers(usage_with_plan.join(flat, on="plan_id", how="left_semi"), price_tiers)


def attach_discount(df: DataFrame, discount_bands: DataFrame,
                    count_col: str = "unsuccessful_requests") -> DataFrame:
    """Add ``discount_rate``: the rate of the band holding ``count_col``.

    0 when no band of the plan holds the count, NULL when the row has no plan.
    """
    b = discount_bands.select(
        F.col("plan_id").alias("b_plan"), F.col("min_failures").alias("band_min"),
        F.col("max_failures").alias("band_max"), F.col("rate").alias("band_rate"))
    cond = (F.col("plan_id") == F.col("b_plan")) & in_range(
        F.col(count_col), F.col("band_min"), F.col("band_max"))
    return (df.join(b, on=cond, how="left")
            .withColumn("discount_rate",
                        F.when(F.col("plan_id").isNotNull(),
                               F.coalesce(F.col("band_rate"), zero_of(schemas.RATE))))
            .drop("b_plan", "band_min", "band_max", "band_rate"))


def discount_on_failures(priced: DataFrame, discount_bands: DataFrame) -> DataFrame:
    """Commission as a share of the amount: ``round(gross x (1 - rate), 2)``."""
    return attach_discount(priced, discount_bands).withColumn(
        "commission_amount", to_cents(F.col("gross_amount") * (dec(1) - F.col("discount_rate"))))


def rebate_per_unit(priced: DataFrame, discount_bands: DataFrame) -> DataFrame:
    """Commission with the rate applied to the call count, subtracted as pesos.

    ``round(gross - successful x rate, 2)``: for 1,000 calls at 300 with rate
    0.05 this is 299,950.00 rather than 285,000.00.
    """
    return attach_discount(priced, discount_bands).withColumn(
        "commission_amount",
        to_cents(F.col("gross_amount")
                 - F.col("successful_requests").cast("decimal(20,0)") * F.col("discount_rate")))


def pricing_status():
    """'no_contract' without a plan, 'tier_gap' without a tier, else 'priced'."""
    return (F.when(F.col("plan_id").isNull(), F.lit(NO_CONTRACT))
            .when(F.col("unit_price").isNull(), F.lit(TIER_GAP))
            .otherwise(F.lit(PRICED)))


def add_vat(df: DataFrame, rate: Decimal = VAT_RATE) -> DataFrame:
    """``vat_amount`` = commission x rate, half-up to cents; ``total_amount`` their sum."""
    return (df.withColumn("vat_amount", vat_of(F.col("commission_amount"), rate))
            .withColumn("total_amount", (F.col("commission_amount") + F.col("vat_amount")).cast(schemas.MONEY)))


def price_usage(usage: DataFrame, contracts: DataFrame, price_tiers: DataFrame,
                discount_bands: DataFrame, discount_basis: str = "amount",
                vat_rate: Decimal = VAT_RATE) -> DataFrame:
    """Contract, tier, discount, commission, VAT, total and pricing status.

    ``discount_basis='amount'`` takes the rate as a share of the amount;
    ``'units'`` subtracts rate x successful calls. Unpriced rows keep NULL
    amounts and say why in ``pricing_status``. Internal tier bounds
    ``tier_min`` and ``tier_max`` stay on the rows for tier reports.
    """
    if discount_basis not in ("amount", "units"):
        raise ValueError(f"unknown discount basis {discount_basis!r}")
    priced = price_volume_tiers(assign_contract(usage, contracts), price_tiers)
    discounted = (discount_on_failures if discount_basis == "amount" else rebate_per_unit)(
        priced, discount_bands)
    return add_vat(discounted, vat_rate).withColumn("pricing_status", pricing_status())
