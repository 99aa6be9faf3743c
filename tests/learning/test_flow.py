from __future__ import annotations

import numpy as np
import pytest

from starkeep.learning.flow import compute_zone_pagerank
from starkeep.queries.models import zone_flow_rank
from tests.building import make_trip, make_trips_df
from tests.comparing import read_rows


def reference_ranks(rows):
    routes = [(row["pickup_location_id"], row["dropoff_location_id"]) for row in rows]
    zones, zone_indices = np.unique(
        [route for route in routes if None not in route], return_inverse=True
    )
    counts = np.zeros((len(zones), len(zones)))
    np.add.at(counts, tuple(zone_indices.reshape(-1, 2).T), 1)
    departures = counts.sum(axis=1)
    arrivals = counts.sum(axis=0)
    damped_transitions = 0.85 * counts / np.maximum(departures, 1)[:, None]
    scores = np.linalg.solve(
        np.eye(len(zones)) - damped_transitions.T, np.ones(len(zones))
    )
    return np.column_stack([zones, scores / scores.sum(), departures, arrivals])


def assert_ranks(ranks_df, rows):
    assert np.array(sorted(ranks_df.collect())) == pytest.approx(
        reference_ranks(rows), abs=1e-9
    )


@pytest.mark.parametrize("extract", ["larger_extract", "odd_extract"])
def test_scores_match_stationary_distribution(spark, request, extract):
    extract_dir = request.getfixturevalue(extract)
    assert_ranks(
        zone_flow_rank(spark, extract_dir), read_rows(extract_dir, "fact_trips")
    )


def test_handles_dangling_nodes_self_loops_and_zones_without_arrivals(spark, any_size):
    routes = [(1, 2), (1, 2), (1, 3), (2, 2), (2, 3), (4, 1), (5, None), (None, 6)]
    rows = [
        make_trip(pickup_location_id=src, dropoff_location_id=dst)
        for src, dst in routes
    ]
    assert_ranks(compute_zone_pagerank(make_trips_df(spark, rows)), rows)


def test_empty_input_returns_no_zones(spark):
    assert compute_zone_pagerank(make_trips_df(spark, [])).isEmpty()
