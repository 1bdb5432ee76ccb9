"""Time slices of a sliced database read cover every row exactly once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callmeter.sources.database import time_slices
from callmeter.sources.tables import BillingTables


@pytest.mark.parametrize("lower,upper,slices", [
    (dt.datetime(2024, 7, 1), dt.datetime(2024, 9, 1), 7),
    (dt.datetime(2024, 5, 1), dt.datetime(2024, 10, 1), 1),
    (dt.datetime(2030, 1, 1), dt.datetime(2031, 1, 1), 3),
    (dt.datetime(2024, 6, 15, 12, 30), dt.datetime(2024, 6, 15, 12, 31), 16),
])
def test_slices_partition_the_call_log(spark, sf01, lower, upper, slices):
    calls = BillingTables(spark, sf01).calls.withColumn("rid", F.monotonically_increasing_id()).cache()
    clauses = time_slices("date_api_call", lower, upper, slices)
    assert len(clauses) == slices
    parts = [calls.where(F.expr(c)).select("rid") for c in clauses]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    total = calls.count()
    assert union.count() == total
    assert union.distinct().count() == total
