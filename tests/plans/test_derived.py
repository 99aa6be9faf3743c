from __future__ import annotations

from datetime import datetime

import pytest

from starkeep.learning.anomalies import score_trips
from starkeep.learning.ranges import check_ranges
from starkeep.plans import derived
from tests.building import seed_trips, make_trip
from tests.comparing import assert_rows


def test_history_supports_point_in_time_queries(warehouse):
    loads = {
        None: 1,
        datetime(2024, 4, 1): 2,
        datetime(2024, 5, 1): 2,
        datetime(2024, 6, 1): 1,
    }
    seed_trips(
        warehouse,
        [],
        [
            make_trip(loaded_at=load_time, passenger_count=n)
            for load_time, n in loads.items()
        ],
    )
    history = derived.build_history(warehouse)
    for month, expected in {1: (1, 1), 4: (2, 2), 5: (2, 2), 6: (3, 1)}.items():
        snapshot_df = derived.trips_as_of(history, datetime(2024, month, 1))
        assert_rows(snapshot_df.select("version_no", "passenger_count"), [expected])
