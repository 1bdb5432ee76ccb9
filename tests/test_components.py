"""Connected components of chains, stars and cycles."""

import random

from callmeter.operators.components import connected_components


def test_badly_ordered_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(3).shuffle(order)
    edges = spark.createDataFrame([(a, b) for a, b in zip(order, order[1:])] + [(1000, 1001), (1001, 1000), (2000, None)],
                                  "a int, b int")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {n: 0 for n in order} | {1000: 1000, 1001: 1000}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0
