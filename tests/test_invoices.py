"""Invoice lines against their reference SQL on the test tables."""

from __future__ import annotations

import os

import pytest

from callmeter.plans.invoices import MONTHLY_INVOICES_SQL, monthly_invoices
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_monthly_invoices_match_reference(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = monthly_invoices(spark, folder)
    assert [f.name for f in df.schema.fields][:4] == ["billing_month", "commerce_name", "commerce_nit", "commerce_email"]
    assert_same_rows(df, MONTHLY_INVOICES_SQL, folder)


def test_monthly_invoices_on_odd_tables(spark, odd_dir):
    assert_same_rows(monthly_invoices(spark, odd_dir), MONTHLY_INVOICES_SQL, odd_dir)
