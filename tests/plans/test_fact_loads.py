from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from starkeep.errors import RunInProgress
from starkeep.model import DIM_ZONE, FACT_TRIPS
from starkeep.plans import fact_loads
from starkeep.plans.maintenance import partition_fact
from starkeep.plans.refresh import refresh_table
from tests.building import seed_dimension, seed_trips, write_trip_feeds, make_trip
from tests.comparing import assert_rows


@pytest.fixture(params=["unpartitioned", "monthly"])
def put(request, warehouse):
    """Return a `seed_trips` wrapper, parametrized over the fact table's partition layouts."""

    def seed_with_layout(*row_lists):
        seed_trips(warehouse, *row_lists)
        if request.param == "monthly":
            partition_fact(warehouse)

    return seed_with_layout


def test_watermark_advances_even_for_no_op_loads(warehouse, put):
    stored = make_trip(month=2)
    at_watermark = make_trip(1, month=2)
    new_trip = make_trip(month=3)
    redelivered = {**stored, "loaded_at": datetime(2024, 5, 1)}
    put([stored], [at_watermark, new_trip, redelivered])
    assert_rows(fact_loads.refresh_incrementally(warehouse).read(), [stored, new_trip])

    before_watermark = make_trip(month=4)
    after_watermark = make_trip(month=6)
    null_load_time = make_trip(2, loaded_at=None)
    write_trip_feeds(warehouse, [before_watermark, after_watermark, null_load_time])
    assert_rows(
        fact_loads.refresh_incrementally(warehouse).read(),
        [stored, new_trip, after_watermark, null_load_time],
    )


def test_watermark_does_not_advance_without_commit(warehouse):
    seed_trips(warehouse, [], [make_trip()])
    with warehouse.curated.locked(), pytest.raises(RunInProgress):
        fact_loads.refresh_incrementally(warehouse)
    assert_rows(fact_loads.refresh_incrementally(warehouse).read(), [make_trip()])


def test_quarantine_records_first_rejection_reason_and_is_idempotent(warehouse, put):
    invalid_dropoff = {"dropoff_date": datetime(2024, 1, 1)}
    rejected = [
        make_trip(1, **invalid_dropoff, vendor_id=None, reason="incomplete_key"),
        make_trip(
            2, **invalid_dropoff, pickup_location_id=99, reason="ends_before_start"
        ),
        *[make_trip(3, dropoff_location_id=99, reason="unknown_zone")] * 2,
    ]
    unvalidated_trip = make_trip(4, vendor_id=None)
    put([unvalidated_trip], [make_trip(), *rejected])
    seed_dimension(
        warehouse, DIM_ZONE, stored=[(1, "a"), (1, "b"), (None, "c")], feed=[(2, "d")]
    )
    for _ in range(2):
        fact, quarantine = fact_loads.refresh_with_quarantine(warehouse)
        assert_rows(fact.read(), [unvalidated_trip, make_trip()])
        assert_rows(quarantine.read(), rejected)


def test_change_feed_appends_changes_with_sequential_refresh_numbers(warehouse, put):
    corrected = make_trip(passenger_count=2)
    put([make_trip(1)], [make_trip(), make_trip(1)])
    fact_loads.refresh_with_change_feed(warehouse)
    write_trip_feeds(warehouse, [corrected])
    fact, change_feed = fact_loads.refresh_with_change_feed(warehouse)
    assert_rows(fact.read(), [corrected, make_trip(1)])
    expected = [
        make_trip(change_type="insert", refresh_no=1),
        make_trip(change_type="update_before", refresh_no=2),
        {**corrected, "change_type": "update_after", "refresh_no": 2},
    ]
    assert_rows(change_feed.read(), expected)


def test_stale_summary_is_rebuilt(warehouse, put):
    put([make_trip(month=1)], [make_trip(month=2)])
    fact_loads.build_summary(warehouse)
    refresh_table(warehouse, FACT_TRIPS)
    write_trip_feeds(warehouse, [make_trip(month=1, total_amount=Decimal(7))])
    _, summary = fact_loads.refresh_with_summary(warehouse)
    expected = [(date(2024, 1, 5), 1, 1, 7, True), (date(2024, 2, 5), 1, 1, 10, False)]
    assert_rows(summary.read(), expected)
