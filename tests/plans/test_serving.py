from __future__ import annotations

from pathlib import Path

import pytest

from starkeep.errors import UnsupportedFormat
from starkeep.model import FACT_TRIPS, TRIP_COLUMNS
from starkeep.plans import serving
from starkeep.plans.maintenance import partition_fact
from starkeep.plans.refresh import refresh_table
from starkeep.sources.files import Folder
from tests.building import SimulatedFailure, seed_trips, make_trip
from tests.comparing import assert_rows

STORED = [make_trip(month=1), make_trip(), make_trip(pickup_date=None)]
REFRESHED = [
    make_trip(month=1),
    make_trip(passenger_count=2),
    make_trip(pickup_date=None),
]


def serve(warehouse):
    return serving.serve_tables(warehouse, [FACT_TRIPS.name])[FACT_TRIPS.name]


def assert_served(spark, served_table, expected):
    for df in (spark.table(served_table.name), spark.read.parquet(served_table.path)):
        assert df.dtypes == list(TRIP_COLUMNS.items())
        assert_rows(df, expected)


def test_serve_publishes_refresh_and_copies_only_changed_partitions(spark, warehouse):
    seed_trips(warehouse, STORED, REFRESHED[:2])
    partition_fact(warehouse)
    served_table = serve(warehouse)
    original_files = set(Path(served_table.path).glob("*.parquet"))
    refresh_table(warehouse, FACT_TRIPS)
    assert_served(spark, served_table, STORED)
    assert serve(warehouse) == serve(warehouse) == served_table
    assert_served(spark, served_table, REFRESHED)
    assert len(original_files & set(Path(served_table.path).glob("*.parquet"))) == 2


def test_serve_handles_transitions_to_and_from_empty_table(spark, warehouse):
    for rows in ([], STORED, [], []):
        seed_trips(warehouse, rows)
        assert_served(spark, serve(warehouse), rows)


@pytest.mark.parametrize("moves", [0, 2])
def test_interrupted_serve_does_not_expose_inconsistent_data(
    spark, warehouse, monkeypatch, moves
):
    seed_trips(warehouse, STORED, REFRESHED[:2])
    served_table = serve(warehouse)
    original_move = Folder.move
    remaining_moves = [True] * moves
    refresh_table(warehouse, FACT_TRIPS)

    def move_or_fail(*args):
        if not remaining_moves:
            raise SimulatedFailure
        remaining_moves.pop()
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Folder, "move", move_or_fail)
        serve(warehouse)
    assert_rows(spark.table(served_table.name), STORED)
    if Path(served_table.path).exists():
        assert_served(spark, served_table, STORED)
    assert_served(spark, serve(warehouse), REFRESHED)


def test_rejects_path_with_unsupported_table_format(spark, warehouse):
    seed_trips(warehouse, STORED)
    served_table = serve(warehouse)
    Path(served_table.path, "_delta_log").mkdir()
    seed_trips(warehouse, REFRESHED)
    with pytest.raises(UnsupportedFormat, match="delta"):
        serve(warehouse)
    assert_served(spark, served_table, STORED)


def test_tables_can_be_served_while_curated_zone_is_locked(spark, warehouse):
    seed_trips(warehouse, STORED)
    with warehouse.curated.locked():
        assert_served(spark, serve(warehouse), STORED)
