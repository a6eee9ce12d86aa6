"""Tests for connected components against a set-merging reference implementation."""

import random

import pytest

from tests.support import assert_rows_equal
from wattledger.operators.components import connected_components

RNG = random.Random(3)
CHAIN = RNG.sample(range(300), 300)
GRAPHS = {
    "long chain": list(zip(CHAIN, CHAIN[1:])),
    "hub with a great name": [(999, leaf) for leaf in range(200)],
    "sparse with loops": [(RNG.randrange(150), RNG.randrange(150)) for _ in range(110)]
    + [(7, 7)],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_maps_nodes_to_minimum_id_in_component(spark, edges):
    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if nodes & set(edge)]
        components = [nodes for nodes in components if nodes not in overlapping]
        components.append(set(edge).union(*overlapping))
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b"),
        [
            (node, min(nodes))
            for nodes in components
            for node in nodes
            if node != min(nodes)
        ],
    )
