"""Row filters of the billing job: active merchants, billing period, complete keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmeter.config import ACTIVE_STATUS, DEFAULT_PERIOD, BillingPeriod
from callmeter.functions.time import in_period
from callmeter.schemas import IDENTITY


def filter_active(merchants: DataFrame, status: str = ACTIVE_STATUS) -> DataFrame:
    """Merchants whose status equals ``status`` exactly (case and spaces matter)."""
    return merchants.where(F.col("commerce_status") == F.lit(status))


CALL_DATE = "call_date"


def filter_period(calls: DataFrame, period: BillingPeriod = DEFAULT_PERIOD,
                  time_col: str = "date_api_call") -> DataFrame:
    """Calls with ``start <= time < end``; the filter reaches the Parquet scan.

    A call log laid out by ``call_date`` folders (see
    :func:`callmeter.sinks.tables.write_call_log`) is also filtered on that
    column, so only the period's folders are listed and read: range filters
    on a TIMESTAMP_NTZ column alone do not skip Parquet row groups.
    """
    cond = in_period(F.col(time_col), period)
    if CALL_DATE in calls.columns:
        cond = cond & (F.col(CALL_DATE) >= F.lit(period.start)) & (F.col(CALL_DATE) < F.lit(period.end))
    return calls.where(cond)


def filter_complete_keys(df: DataFrame, keys: list[str] = IDENTITY) -> DataFrame:
    """Drop rows where any of ``keys`` is NULL; empty text is kept."""
    return df.dropna(how="any", subset=keys)
