from __future__ import annotations

from datetime import date, datetime

import pytest

from starkeep.model import DIM_ZONE, FACT_TRIPS
from starkeep.plans import maintenance
from starkeep.plans.branches import create_branch
from starkeep.plans.fact_loads import refresh_incrementally
from starkeep.plans.refresh import refresh_table
from tests.building import seed_dimension, seed_trips, make_trip
from tests.comparing import assert_rows


@pytest.mark.parametrize("unit", [None, "month", "day"])
def test_backfill_replaces_exactly_one_month_and_is_idempotent(warehouse, unit):
    unaffected_trips = [
        *[make_trip(pickup_date=datetime(2024, 3, 1))] * 2,
        make_trip(pickup_date=None),
    ]
    backfilled_trips = [
        make_trip(pickup_date=datetime(2024, 2, 1)),
        make_trip(month=2, vendor_id=None),
    ]
    deleted_trip = make_trip(pickup_date=datetime(2024, 2, 29, 23, 59, 59))
    seed_trips(
        warehouse,
        [*unaffected_trips, deleted_trip],
        backfilled_trips,
        [*backfilled_trips, make_trip(month=1)],
    )
    if unit:
        maintenance.partition_fact(warehouse, unit=unit)
    for _ in range(2):
        table = maintenance.backfill_month(warehouse, date(2024, 2, 9))
        assert_rows(table.read(), unaffected_trips + backfilled_trips)


def test_inferred_zones_are_inserted_once_and_overwritten_by_feed(warehouse):
    seed_trips(
        warehouse,
        [make_trip()],
        [make_trip(pickup_location_id=None, dropoff_location_id=3)],
    )
    seed_dimension(
        warehouse, DIM_ZONE, [(1, "known"), (None, "no id")], feed=[(3, "late")]
    )
    for expected_ids in ([(2,), (3,)], []):
        zones_df = maintenance.infer_zones(warehouse).annotated
        assert_rows(zones_df.filter("inferred").select("location_id"), expected_ids)
    refreshed_df = refresh_table(warehouse, DIM_ZONE).table.read(
        ["location_id", "borough"]
    )
    assert_rows(
        refreshed_df, [(None, "no id"), (1, "known"), (2, "Unknown"), (3, "late")]
    )


def test_refresh_can_be_rolled_back(warehouse):
    seed_trips(warehouse, [make_trip()], [make_trip(1)])
    commit_number = warehouse.curated.state().number
    refresh_table(warehouse, FACT_TRIPS)
    maintenance.roll_back(warehouse, commit_number, table_names=[FACT_TRIPS.name])
    assert_rows(warehouse.curated.table(FACT_TRIPS.name).read(), [make_trip()])


@pytest.mark.parametrize(
    "job",
    [
        refresh_incrementally,
        maintenance.repair_duplicates,
        lambda warehouse: maintenance.backfill_month(warehouse, date(2024, 3, 1)),
    ],
)
def test_job_rewrites_only_changed_partition(warehouse, job):
    correction = make_trip(passenger_count=2, loaded_at=datetime(2024, 6, 1))
    seed_trips(
        warehouse,
        [make_trip(month=1), make_trip(), make_trip(), make_trip(pickup_date=None)],
        [correction],
    )
    before = maintenance.partition_fact(warehouse).version
    job(warehouse)
    after = warehouse.curated.table(FACT_TRIPS.name).version
    assert set(map(after.partition_of, set(before.folders) ^ set(after.folders))) == {
        "2024-03-01"
    }
