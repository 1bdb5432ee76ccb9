"""Billing periods and the statement texts built from them."""

from __future__ import annotations

import datetime as dt

import pytest

from callmeter.config import DEFAULT_PERIOD, BillingPeriod


def test_default_period_texts():
    assert DEFAULT_PERIOD.subject() == "Resumen de Facturación - Julio y Agosto 2024"
    assert DEFAULT_PERIOD.month_phrase() == "julio y agosto de 2024"
    assert DEFAULT_PERIOD.months() == [dt.date(2024, 7, 1), dt.date(2024, 8, 1)]
    assert DEFAULT_PERIOD.label() == "2024-07-01_2024-09-01"


def test_single_month_and_year_end():
    assert BillingPeriod.of("2024-03-01", "2024-04-01").subject() == "Resumen de Facturación - Marzo 2024"
    across = BillingPeriod.of("2024-11-01", "2025-02-01")
    assert across.month_words() == "Noviembre y Diciembre 2024 y Enero 2025"
    assert across.month_phrase() == "noviembre y diciembre de 2024 y enero de 2025"
    assert BillingPeriod.of("2024-01-01", "2024-04-01").month_words() == "Enero, Febrero y Marzo 2024"


def test_empty_period_rejected():
    with pytest.raises(ValueError):
        BillingPeriod.of("2024-09-01", "2024-09-01")
