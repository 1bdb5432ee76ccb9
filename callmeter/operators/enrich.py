"""Attaching merchant attributes to calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmeter.config import DEFAULT_PERIOD, BillingPeriod
from callmeter.operators.filters import filter_period

ENRICHED_COLUMNS = [
    "date_api_call", "ask_status", "is_related",
    "commerce_nit", "commerce_name", "commerce_status", "commerce_email",
]


def enrich_calls(calls: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every call with its merchant's NIT, name, status and email.

    A left join on the exact ``commerce_id``: unknown or NULL ids keep their
    call with NULL merchant columns. The id itself is not returned. Merchants
    are unique by id, so the row count equals the call log's. The planner
    broadcasts the merchant side when its statistics are small and shuffles
    otherwise; adaptive execution splits the partition of a very busy id.
    """
    m = merchants.select("commerce_id", "commerce_nit", "commerce_name",
                         "commerce_status", "commerce_email")
    return calls.join(m, on="commerce_id", how="left").select(*ENRICHED_COLUMNS)


def merchant_call_detail(calls: DataFrame, merchants: DataFrame, nit: int,
                         period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """One tax id's calls in the period with merchant details, whatever its status.

    The merchants of the NIT are few, so they are selected first and the call
    log is joined to them; the period filter reaches the scan.
    """
    m = merchants.where(F.col("commerce_nit") == F.lit(nit)).select(
        "commerce_id", "commerce_nit", "commerce_name", "commerce_status", "commerce_email")
    return (filter_period(calls, period)
            .join(m, on="commerce_id", how="inner")
            .select(*ENRICHED_COLUMNS))
