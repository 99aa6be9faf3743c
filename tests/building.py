"""Builders for small synthetic test tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starkeep.model import DIMENSIONS, FACT_TRIPS, TRIP_COLUMNS, TRIP_SCHEMA, StarTable
from starkeep.quality.suites import suite_file_name
from starkeep.sources.literal import create_literal_df
from starkeep.sources.warehouse import Warehouse


class SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a job."""


def make_trip(index: int = 0, month: int = 3, **overrides: object) -> dict:
    """Build a valid trip record. A different index or month produces a different key."""
    pickup = datetime(2024, month, 5, 8) + timedelta(minutes=index)
    return {
        "vendor_id": 1,
        "pickup_date": pickup,
        "dropoff_date": pickup + timedelta(minutes=12),
        "pickup_location_id": 1,
        "dropoff_location_id": 2,
        "trip_type_id": 1,
        "rate_code_id": 1,
        "payment_type_id": 1,
        "loaded_at": datetime(2024, month, 5, 23),
        "passenger_count": 1,
        "trip_distance": 4.0,
        "total_amount": Decimal(10),
        "trip_time_mn": 12,
        "tip_amount": Decimal(1),
        "trip_mode_id": "1",
        "remark": None,
        **overrides,
    }


def as_tuples(rows: Iterable[dict]) -> list[tuple]:
    """Convert trip records to tuples in the fact table's column order."""
    return [tuple(row[name] for name in TRIP_COLUMNS) for row in rows]


def make_trips_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_literal_df(spark, as_tuples(rows), TRIP_SCHEMA)


def seed_trips(
    warehouse: Warehouse,
    stored: Sequence[dict] = (),
    yellow: Sequence[dict] = (),
    green: Sequence[dict] = (),
) -> None:
    """Seed the curated fact table and both of its feeds."""
    warehouse.curated.save(
        FACT_TRIPS.name, make_trips_df(warehouse.spark, stored), FACT_TRIPS.kind
    )
    write_trip_feeds(warehouse, yellow, green)


def write_trip_feeds(
    warehouse: Warehouse, yellow: Sequence[dict] = (), green: Sequence[dict] = ()
) -> None:
    """Overwrite the yellow and green trip feeds."""
    for feed, rows in zip(FACT_TRIPS.feeds, (yellow, green)):
        warehouse.standardized.save(
            feed, make_trips_df(warehouse.spark, rows), FACT_TRIPS.kind
        )


def make_dimension_df(
    spark: SparkSession, dimension: StarTable, rows: Sequence[tuple]
) -> DataFrame:
    """Build a dimension or its feed from (key, label) pairs. The label fills all non-key columns."""
    (key,), label_columns = dimension.rule.key, dimension.rule.compared
    pairs_df = create_literal_df(spark, rows, "code int, label string")
    key_type = TRIP_COLUMNS.get(key, "int")
    return pairs_df.selectExpr(
        f"{key_type}(code) AS {key}", *[f"label AS {name}" for name in label_columns]
    )


def seed_dimension(
    warehouse: Warehouse,
    dimension: StarTable,
    stored: Sequence[tuple],
    feed: Sequence[tuple],
) -> None:
    stored_df = make_dimension_df(warehouse.spark, dimension, stored)
    warehouse.curated.save(dimension.name, stored_df, dimension.kind)
    write_dimension_feed(warehouse, dimension, feed)


def write_dimension_feed(
    warehouse: Warehouse, dimension: StarTable, feed: Sequence[tuple]
) -> None:
    feed_df = make_dimension_df(warehouse.spark, dimension, feed)
    warehouse.standardized.save(dimension.feeds[0], feed_df, dimension.kind)


def seed_star_schema(warehouse: Warehouse) -> None:
    """Seed one row per table, with feeds that update that row and insert one with a null key."""
    for dimension in DIMENSIONS:
        seed_dimension(warehouse, dimension, [(1, "old")], [(1, "new"), (None, "none")])
    seed_trips(
        warehouse,
        [make_trip(1)],
        [make_trip(1, passenger_count=2)],
        [make_trip(2, vendor_id=None)],
    )


def suite(*expectations: tuple[str, dict]) -> str:
    """Build the JSON for an expectation suite from (expectation type, kwargs) pairs."""
    configs = [
        {"expectation_type": type_name, "kwargs": kwargs}
        for type_name, kwargs in expectations
    ]
    return json.dumps({"expectations": configs})


def write_suites(warehouse: Warehouse, branch: str, **suites_by_table: str) -> None:
    """Write an expectation suite file for each given table."""
    for table_name, body in suites_by_table.items():
        warehouse.suite_folder(branch).create_text(suite_file_name(table_name), body)
