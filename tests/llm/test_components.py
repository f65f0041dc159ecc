"""Tests for connected components."""

import random

from holdfast.llm.components import connected_components
from tests.llm.support import find_component_roots
from tests.support import assert_rows_equal


def test_finds_components_of_chains_stars_and_self_loops(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 600)],
        (700, 700),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    result = connected_components(
        spark.createDataFrame([*edges, (1, None)], "a long, b long")
    )
    assert_rows_equal(result, [pair for pair in roots.items() if pair[0] != pair[1]])
