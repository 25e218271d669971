"""Tests for connected components of the rating graph."""

import numpy as np

from tastemill.operators.components import rating_components
from tastemill.plans.profiling import rating_graph_components
from tests import brute_force
from tests.support import make_df, collect_sorted_tuples


def test_components_match_brute_force(spark, world, strategy):
    expected = brute_force.find_connected_components(world.ratings)
    assert len(expected) == 3
    assert (
        collect_sorted_tuples(rating_graph_components(spark, world.folder)) == expected
    )


def test_components_converge_on_long_chains(spark):
    items = np.random.default_rng(0).permutation(400).tolist()
    edges = [
        (user, items[user + offset])
        for user in range(399)
        if user != 150
        for offset in (0, 1)
    ]
    components_df = rating_components(
        make_df(spark, "user_id LONG, item_id LONG", edges)
    )
    assert collect_sorted_tuples(
        components_df
    ) == brute_force.find_connected_components(edges)
