"""The taxi star schema: table definitions, source feeds and merge rules."""

from __future__ import annotations

from dataclasses import dataclass

from starkeep.operators.merge import MergeRule
from starkeep.sources.namespace import kind_of
from starkeep.sources.tables import Partitioning, Unit

# Columns shared by the trip feeds and the fact table, in fact table order.
TRIP_COLUMNS = {
    "vendor_id": "bigint",
    "pickup_date": "timestamp_ntz",
    "dropoff_date": "timestamp_ntz",
    "pickup_location_id": "int",
    "dropoff_location_id": "int",
    "trip_type_id": "int",
    "rate_code_id": "int",
    "payment_type_id": "int",
    "loaded_at": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "total_amount": "decimal(10,2)",
    "trip_time_mn": "int",
    "tip_amount": "decimal(10,2)",
    "trip_mode_id": "string",
    "remark": "string",
}
TRIP_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TRIP_COLUMNS.items()
)

# Trips have no ID, so the first eight columns form the natural key. The remaining columns order
# a trip's versions, so the latest load wins and ties within a load are broken deterministically.
TRIP_KEY = tuple(TRIP_COLUMNS)[:8]
TRIP_VERSION_ORDER = tuple(TRIP_COLUMNS)[8:]

# The trip key, reordered for grouping and joining. A selective first column resolves most of
# Spark's sort comparisons, and files are written in pickup order, which helps time filters.
TRIP_SORT_KEY = ("pickup_date", *(name for name in TRIP_KEY if name != "pickup_date"))

MEASURES = ("passenger_count", "trip_distance", "total_amount", "trip_time_mn")
ZONE_COLUMNS = ("pickup_location_id", "dropoff_location_id")

YELLOW, GREEN = "yellow_trips", "green_trips"


def partition_by_pickup(unit: Unit) -> Partitioning:
    """Return the spec for partitioning a trip table by `pickup_month` or `pickup_day`."""
    return Partitioning(f"pickup_{unit}", "pickup_date", unit)


@dataclass(frozen=True)
class StarTable:
    """A target table, its source feeds in the standardized zone, and its merge rule.

    An unpartitioned table is partitioned by `layout` when it is loaded or first refreshed.
    """

    name: str
    feeds: tuple[str, ...]
    rule: MergeRule
    layout: Partitioning | None = None

    @property
    def kind(self) -> str:
        """The directory name used for the table and its feeds in their respective zones."""
        return kind_of(self.name)


def _dimension(name: str, feed: str, key: str, *compared_cols: str) -> StarTable:
    return StarTable(name, (feed,), MergeRule((key,), compared_cols))


DIM_MODE = _dimension("dim_mode", "mode_feed", "trip_mode_id", "trip_mode")
DIM_PAYMENT_TYPE = _dimension(
    "dim_payment_type", "payment_type_feed", "payment_type_id", "payment_desc"
)
DIM_RATE_CODE = _dimension(
    "dim_rate_code", "rate_code_feed", "rate_code_id", "rate_code_desc"
)
DIM_TRIP_TYPE = _dimension(
    "dim_trip_type", "trip_type_feed", "trip_type_id", "trip_type"
)
DIM_ZONE = _dimension(
    "dim_zone", "zone_feed", "location_id", "borough", "zone_name", "service_zone"
)
FACT_TRIPS = StarTable(
    "fact_trips",
    (YELLOW, GREEN),
    MergeRule(TRIP_SORT_KEY, MEASURES, dedupe=True),
    partition_by_pickup("month"),
)

CODE_DIMENSIONS = (DIM_MODE, DIM_PAYMENT_TYPE, DIM_RATE_CODE, DIM_TRIP_TYPE)
DIMENSIONS = (*CODE_DIMENSIONS, DIM_ZONE)
STAR = {table.name: table for table in (*DIMENSIONS, FACT_TRIPS)}

# Maps each foreign key in the fact table to the dimension it references.
FOREIGN_KEYS = {
    "pickup_location_id": DIM_ZONE,
    "dropoff_location_id": DIM_ZONE,
    "trip_type_id": DIM_TRIP_TYPE,
    "rate_code_id": DIM_RATE_CODE,
    "payment_type_id": DIM_PAYMENT_TYPE,
    "trip_mode_id": DIM_MODE,
}
