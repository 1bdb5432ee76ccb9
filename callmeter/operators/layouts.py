"""Presentation layouts of invoice lines: ledger, workbook and email.

Labels follow the statements merchants receive: FECHA_MES (billing month as
'YYYY-MM'), NOMBRE (name), NIT (tax id), CORREO (email), VALOR_COMISION
(commission), VALOR_IVA (VAT) and VALOR_TOTAL (total).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmeter.functions.money import format_money
from callmeter.functions.time import month_label

LEDGER = ["FECHA_MES", "NOMBRE", "NIT", "VALOR_COMISION", "VALOR_IVA", "VALOR_TOTAL", "CORREO"]
WORKBOOK = ["FECHA_MES", "NOMBRE", "NIT", "successful_requests", "unsuccessful_requests",
            "VALOR_COMISION", "VALOR_IVA", "VALOR_TOTAL"]
EMAIL = ["FECHA_MES", "NOMBRE", "NIT", "VALOR_COMISION", "VALOR_IVA", "VALOR_TOTAL"]


def _labelled(invoices: DataFrame, money_as_text: bool) -> DataFrame:
    def money(c: str):
        return format_money(F.col(c)) if money_as_text else F.col(c)

    return invoices.select(
        "*",
        month_label(F.col("billing_month")).alias("FECHA_MES"),
        F.col("commerce_name").alias("NOMBRE"),
        F.col("commerce_nit").alias("NIT"),
        F.col("commerce_email").alias("CORREO"),
        money("commission_amount").alias("VALOR_COMISION"),
        money("vat_amount").alias("VALOR_IVA"),
        money("total_amount").alias("VALOR_TOTAL"),
    )


def ledger_layout(invoices: DataFrame) -> DataFrame:
    """Month, name, NIT, numeric commission, VAT and total, and email."""
    return _labelled(invoices, money_as_text=False).select(*LEDGER)


def workbook_layout(invoices: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Month, name, NIT, both call counts and money as display text."""
    return _labelled(invoices, money_as_text=True).select(*(keep or []), *WORKBOOK)


def email_layout(invoices: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Month, name, NIT and money as display text, without counts."""
    return _labelled(invoices, money_as_text=True).select(*(keep or []), *EMAIL)
