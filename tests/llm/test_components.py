"""Tests for connected components against a reference that merges sets edge by edge."""

import random

import pytest

from tests.llm.samples import reference_components
from timepoint.llm.components import connected_components
from timepoint.workspace import create_small_df

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(1).sample(range(-20, 40), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, leaf) for leaf in range(100, 700)),
        (70, 70),
        (81, 80),
        (80, 81),
    ]
    result_df = connected_components(
        create_small_df(spark, [*edges, (None, 3)], "left bigint, right bigint")
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(result_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
