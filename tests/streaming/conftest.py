from __future__ import annotations

import pytest

from starkeep.model import FACT_TRIPS, GREEN, YELLOW
from tests.building import make_trips_df


@pytest.fixture
def deliver(spark, warehouse):
    """Return a function that appends one Parquet file to each trip feed's folder."""

    def append_feed_files(yellow=(), green=()):
        for feed, rows in ((YELLOW, yellow), (GREEN, green)):
            folder = warehouse.standardized.path(feed, FACT_TRIPS.kind)
            make_trips_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)

    return append_feed_files
