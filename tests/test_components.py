"""Connected components: chains, hubs, self edges and string nodes."""

import random

from tillstar.operators.components import connected_components


def _labels(spark, edges, kind="long"):
    frame = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    return {r.node: r.label for r in connected_components(frame).collect()}


def test_long_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(7).shuffle(order)
    assert set(_labels(spark, list(zip(order, order[1:]))).values()) == {0}


def test_separate_groups_hub_and_self_edges(spark):
    edges = [(5, n) for n in range(6, 60)] + [(1, 2), (2, 3), (4, 4), (2, 1), (None, 3)]
    got = _labels(spark, edges)
    assert {n for n, label in got.items() if label == 5} == set(range(5, 60))
    assert (got[1], got[2], got[3], got[4]) == (1, 1, 1, 4)


def test_string_nodes_and_no_edges(spark):
    assert _labels(spark, [("b", "a"), ("c", "b")], "string") == {"a": "a", "b": "a", "c": "a"}
    assert _labels(spark, []) == {}
