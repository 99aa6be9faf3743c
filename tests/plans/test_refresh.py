from __future__ import annotations

from pathlib import Path

import pytest

from starkeep.errors import AmbiguousMerge, SchemaMismatch, TableNotFound
from starkeep.model import DIM_ZONE, FACT_TRIPS, GREEN
from starkeep.plans.branches import create_branch
from starkeep.plans.maintenance import partition_fact
from starkeep.plans.refresh import refresh_table
from starkeep.sources.tables import NULL_PARTITION
from tests.building import (
    seed_dimension,
    seed_trips,
    write_trip_feeds,
    make_trip,
    make_trips_df,
)
from tests.comparing import assert_rows


def test_branch_refresh_does_not_modify_curated_zone(warehouse):
    seed_trips(
        warehouse,
        [make_trip(1), make_trip(2)],
        [make_trip(1, passenger_count=2)],
        [make_trip(3), make_trip(3)],
    )
    branch = create_branch(warehouse, "rides", "main", [FACT_TRIPS.name])
    result = refresh_table(warehouse, FACT_TRIPS, "rides", "main")
    assert (result.inserted, result.updated) == (1, 1)
    expected = [make_trip(1, passenger_count=2), make_trip(2), make_trip(3)]
    assert_rows(branch.table(FACT_TRIPS.name).read(), expected)
    assert_rows(
        warehouse.curated.table(FACT_TRIPS.name).read(), [make_trip(1), make_trip(2)]
    )


def test_missing_target_raises_table_not_found(warehouse):
    write_trip_feeds(warehouse, [make_trip()])
    with pytest.raises(TableNotFound):
        refresh_table(warehouse, FACT_TRIPS)


def test_feed_type_mismatch_leaves_table_unchanged(spark, warehouse):
    seed_trips(warehouse, [make_trip()], [make_trip(1)])
    green_df = make_trips_df(spark, [make_trip(2)])
    widened_df = green_df.withColumn(
        "passenger_count", green_df.passenger_count.cast("bigint")
    )
    warehouse.standardized.save(GREEN, widened_df, FACT_TRIPS.kind)
    with pytest.raises(SchemaMismatch, match="passenger_count"):
        refresh_table(warehouse, FACT_TRIPS)
    assert_rows(warehouse.curated.table(FACT_TRIPS.name).read(), [make_trip()])


def test_ambiguous_merge_commits_nothing(warehouse):
    seed_dimension(
        warehouse, DIM_ZONE, [(1, "old")], [(1, "new"), (1, "new"), (2, "new")]
    )
    before = warehouse.curated.state()
    with pytest.raises(AmbiguousMerge):
        refresh_table(warehouse, DIM_ZONE)
    assert warehouse.curated.state() == before


@pytest.mark.parametrize(
    "null_safe, first, second", [(False, (1, 0), (1, 0)), (True, (1, 1), (0, 0))]
)
def test_refresh_is_idempotent_only_when_null_safe(warehouse, null_safe, first, second):
    seed_trips(
        warehouse,
        [make_trip(1, total_amount=None)],
        [make_trip(1), make_trip(2, vendor_id=None)],
    )
    results = [
        refresh_table(warehouse, FACT_TRIPS, null_safe=null_safe) for _ in range(2)
    ]
    assert [(result.inserted, result.updated) for result in results] == [first, second]


def test_only_changed_partitions_are_rewritten(warehouse, any_size):
    target_only = make_trip(month=1)
    unchanged = make_trip(month=2)
    null_pickup = make_trip(pickup_date=None)
    incoming = [
        unchanged,
        make_trip(month=3, passenger_count=2),
        make_trip(month=4),
        make_trip(1, pickup_date=None),
    ]
    seed_trips(
        warehouse, [target_only, unchanged, make_trip(month=3), null_pickup], incoming
    )
    before = partition_fact(warehouse).version
    table = refresh_table(warehouse, FACT_TRIPS, compact=True).table

    new_folders = set(table.version.folders) - set(before.folders)
    rewritten_partitions = sorted(map(before.partition_of, new_folders))
    assert rewritten_partitions == ["2024-03-01", "2024-04-01", NULL_PARTITION]
    assert len(table.version.folders) == 5
    assert_rows(table.read(), [target_only, null_pickup, *incoming])


def test_target_duplicates_are_compared_individually_in_partitioned_table(
    warehouse, any_size
):
    current = make_trip(remark="kept", passenger_count=2)
    corrected = make_trip(passenger_count=2)
    seed_trips(warehouse, [make_trip(), make_trip(), current], [corrected])
    partition_fact(warehouse, unit="day")
    result = refresh_table(warehouse, FACT_TRIPS)
    assert (result.inserted, result.updated) == (0, 2)
    assert_rows(result.table.read(), [corrected, corrected, current])


def test_write_volume_scales_with_change_size(spark, warehouse, any_size):
    def refresh_and_read_new_files(*incoming):
        write_trip_feeds(warehouse, incoming)
        existing_files = set(Path(warehouse.curated.root).rglob("*.parquet"))
        refresh_table(warehouse, FACT_TRIPS)
        new_files = (
            set(Path(warehouse.curated.root).rglob("*.parquet")) - existing_files
        )
        return (
            spark.read.parquet(*map(str, new_files))
            if new_files
            else make_trips_df(spark, [])
        )

    stored = [
        make_trip(month=1),
        make_trip(month=2),
        make_trip(1, month=2),
        make_trip(month=3),
    ]
    seed_trips(warehouse, stored)
    assert (
        refresh_table(warehouse, FACT_TRIPS).table.version.partitioning
        == FACT_TRIPS.layout
    )

    new_trip = make_trip(1, month=1)
    corrected = make_trip(month=2, passenger_count=2)
    assert_rows(refresh_and_read_new_files(*stored), [])
    assert_rows(refresh_and_read_new_files(*stored, new_trip), [new_trip])
    assert_rows(
        refresh_and_read_new_files(corrected, make_trip(5)),
        [corrected, stored[2], make_trip(5)],
    )
    expected = [stored[0], new_trip, corrected, *stored[2:], make_trip(5)]
    assert_rows(warehouse.curated.table(FACT_TRIPS.name).read(), expected)


def test_insert_only_refresh_appends_to_large_dimension(warehouse, as_if_large):
    seed_dimension(warehouse, DIM_ZONE, [(1, "old")], [(1, "old"), (2, "new")])
    original_folders = warehouse.curated.table(DIM_ZONE.name).version.folders
    table = refresh_table(warehouse, DIM_ZONE).table
    assert table.version.folders[:-1] == original_folders
    assert_rows(table.read(["location_id", "borough"]), [(1, "old"), (2, "new")])
