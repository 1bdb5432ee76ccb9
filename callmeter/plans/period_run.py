"""Closing a billing period: validate, bill, and write every output once.

The invoice lines are computed once and materialised in the checkpoint
folder, then feed three writes: the invoice table (partitioned by billing
month, replacing only the period's months), one workbook file per statement,
and the outbox table (partitioned by period), which says where each message's
workbook is. Both tables replace all that an earlier attempt of the same period
wrote, so a run stopped half-way and started again, or run twice, leaves the
same rows as one clean run. Workbooks of statements that no longer exist stay in
their folder, but no message refers to them. No mail is sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter.config import DEFAULT_PERIOD, BillingPeriod
from callmeter.operators.validation import assert_billable
from callmeter.plans.invoices import invoices_of
from callmeter.plans.statements import (outbox, with_attachment_path, workbooks, write_outbox,
                                        write_workbooks)
from callmeter.schemas import INVOICE_COLUMNS, INVOICES
from callmeter.session import cut_lineage, output_location
from callmeter.sinks.tables import replace_months
from callmeter.sources.tables import BillingTables


def output_paths(output_dir: str, period: BillingPeriod) -> dict[str, str]:
    base = output_dir.rstrip("/")
    return {
        "invoices": f"{base}/invoices",
        "workbooks": f"{base}/workbooks/period={period.label()}",
        "outbox": f"{base}/outbox",
    }


def close_period(spark: SparkSession, tables: BillingTables, output_dir: str,
                 period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Validate, bill and write the period's outputs; returns the written invoice lines."""
    assert_billable(tables.merchants, tables.contracts, tables.price_tiers, tables.discount_bands)
    paths = output_paths(output_dir, period)
    invoices = cut_lineage(invoices_of(tables, period, validate=False))
    months = list(period.months())
    replace_months(invoices, paths["invoices"], months)
    write_workbooks(workbooks(invoices), paths["workbooks"])
    write_outbox(with_attachment_path(outbox(invoices, period), paths["workbooks"]), paths["outbox"], period)
    return (spark.read.schema(INVOICES).parquet(paths["invoices"])
            .where(F.col("billing_month").isin(months))
            .select(*INVOICE_COLUMNS))


def billing_period_run(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                       period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Close the period for the tables in ``source_dir``.

    Without ``output_dir`` the outputs go to ``billing_period`` under the
    session's warehouse folder.
    """
    out = output_dir or output_location(spark, "billing_period", source_dir)
    return close_period(spark, BillingTables(spark, source_dir), out, period)
