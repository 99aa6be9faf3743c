from __future__ import annotations

from collections import defaultdict
from unittest.mock import Mock

import pytest

from starkeep.operators import components
from starkeep.operators.components import connected_components
from starkeep.sources.literal import create_literal_df


def collect_components(spark, edges, ordered_steps=0):
    nodes_by_component = defaultdict(set)
    edges_df = create_literal_df(spark, edges, "a long, b long")
    for node, component_id in connected_components(edges_df, ordered_steps).collect():
        nodes_by_component[component_id].add(node)
    return sorted(nodes_by_component.values(), key=min)


@pytest.mark.parametrize("ordered_steps", [0, 2])
def test_chains_stars_and_cycles_are_each_one_component(spark, ordered_steps):
    chain = [(n, n + 1) for n in range(60)]
    star = [(100, n) for n in range(101, 130)]
    cycle = [(200, 201), (201, 202), (202, 200), (201, 200)]
    expected = [set(range(61)), set(range(100, 130)), {200, 201, 202}]
    assert collect_components(spark, chain + star + cycle, ordered_steps) == expected


def test_star_centred_on_min_node_converges_in_one_ordered_step(spark, monkeypatch):
    moves_spy = Mock(wraps=components._moves)
    monkeypatch.setattr(components, "_moves", moves_spy)
    assert collect_components(
        spark, [(0, n) for n in range(1000)], ordered_steps=1
    ) == [set(range(1000))]
    assert moves_spy.call_count == 1


def test_ignores_self_loops(spark):
    assert collect_components(spark, [(1, 1)]) == []
