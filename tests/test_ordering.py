"""Global row numbering without an unpartitioned window."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from callmeter.operators.ordering import number_rows


def test_numbering_matches_sorted_order(spark):
    rnd = random.Random(3)
    # Made-up rows with repeated and NULL keys, spread over many partitions.
    rows = [(rnd.choice([None, "a", "B", "b", "ñ", "z"]), rnd.randrange(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(13)
    order = [F.col("k").asc_nulls_first(), F.col("v").asc(), F.col("id").asc()]
    got = sorted((r.line_position, r.id) for r in number_rows(df, order).collect())
    want = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode("utf-8"), r[1], r[2]))
    assert [p for p, _ in got] == list(range(1, len(rows) + 1))
    assert [i for _, i in got] == [r[2] for r in want]


def test_numbering_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert number_rows(df, [F.col("k")]).count() == 0
