from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from starkeep.learning.demand import cluster_zones
from starkeep.queries.models import cluster_zone_demand
from tests.building import make_trip, make_trips_df
from tests.comparing import assert_rows, read_rows


@pytest.mark.parametrize(
    "extract, max_spread", [("larger_extract", 0.75), ("odd_extract", 1)]
)
def test_assigns_each_zone_to_nearest_of_four_centroids(
    spark, request, extract, max_spread
):
    extract_dir = request.getfixturevalue(extract)
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for row in read_rows(extract_dir, "fact_trips"):
        if row["pickup_date"] and row["pickup_location_id"] is not None:
            hourly_counts[row["pickup_location_id"]][row["pickup_date"].hour] += 1
    eligible_zones = {
        zone: counts
        for zone, counts in sorted(hourly_counts.items())
        if counts.sum() >= 10
    }
    profiles = np.array([counts / counts.sum() for counts in eligible_zones.values()])

    zones, trip_counts, cluster_ids, distances = zip(
        *sorted(cluster_zone_demand(spark, extract_dir).collect())
    )
    assert dict(zip(zones, trip_counts)) == {
        zone: counts.sum() for zone, counts in eligible_zones.items()
    }
    assert list(dict.fromkeys(cluster_ids)) == [1, 2, 3, 4]
    labels = np.array(cluster_ids) - 1
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids[labels], axis=1)
    )
    distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(distance_matrix.min(axis=1))
    total_sum_of_squares = np.square(profiles - profiles.mean(axis=0)).sum()
    assert np.square(distances).sum() <= max_spread * total_sum_of_squares


@pytest.mark.parametrize(
    "hours, numbers", [([], []), ([0, 0], [1, 1]), ([5, 0, 5], [1, 2, 1])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, numbers):
    rows = [
        make_trip(60 * hour, pickup_location_id=zone) for zone, hour in enumerate(hours)
    ] * 10
    low_volume_rows = [make_trip(pickup_location_id=99)] * 9
    expected = [(zone, 10, cluster_id, 0) for zone, cluster_id in enumerate(numbers)]
    assert_rows(cluster_zones(make_trips_df(spark, rows + low_volume_rows)), expected)
