"""Build tables derived from the star schema: denormalized trips, trip history and models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starkeep.functions.clock import timestamp_ntz_literal
from starkeep.learning import anomalies, durations, fares, ranges
from starkeep.model import FACT_TRIPS, STAR, TRIP_COLUMNS, TRIP_KEY
from starkeep.operators.versions import build_version_history
from starkeep.parallel import parallel_map
from starkeep.plans.refresh import read_feeds
from starkeep.reports.star import trip_details
from starkeep.sources.tables import Table
from starkeep.sources.warehouse import UNSET, Warehouse

DETAILS_TABLE = "trip_details"
HISTORY_TABLE = "trip_history"

TARIFFS_TABLE = "tariffs"
DURATION_MODEL_TABLE = "duration_model"
VALUE_RANGES_TABLE = "value_ranges"
PEERS_TABLE = "trip_peers"


def _fit_durations(trips: DataFrame) -> DataFrame:
    return durations.fit_duration_model(
        durations.with_split_roles(trips).filter("role = 'train'")
    )


# Maps each model's table name to the function that fits it on the fact table.
MODELS = {
    TARIFFS_TABLE: fares.fit_fare_models,
    DURATION_MODEL_TABLE: _fit_durations,
    VALUE_RANGES_TABLE: ranges.fit_ranges,
    PEERS_TABLE: anomalies.fit_peer_baselines,
}


def denormalize_star(
    warehouse: Warehouse, repo: str = UNSET, branch: str = UNSET
) -> Table:
    """Write a wide table of trips with all dimension attributes, so readers need no joins."""
    target = warehouse.target(repo, branch)
    tables = {name: table.read() for name, table in target.tables(STAR).items()}
    return target.save(DETAILS_TABLE, trip_details(tables[FACT_TRIPS.name], tables))


def build_history(
    warehouse: Warehouse, repo: str = UNSET, branch: str = UNSET
) -> Table:
    """Write the SCD Type 2 history of every trip in the feeds, versioned by load time."""
    source_df = read_feeds(warehouse, FACT_TRIPS).select(*TRIP_COLUMNS)
    history_df = build_version_history(source_df, TRIP_KEY, "loaded_at")
    return warehouse.target(repo, branch).save(HISTORY_TABLE, history_df)


def trips_as_of(history: Table, timestamp: datetime) -> DataFrame:
    """Return the version of each trip valid at `timestamp`, excluding trips first loaded later."""
    as_of = timestamp_ntz_literal(timestamp.isoformat())
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    return history.read().filter(
        (valid_from.isNull() | (valid_from <= as_of))
        & (valid_to.isNull() | (valid_to > as_of))
    )


def train_models(
    warehouse: Warehouse,
    repo: str = UNSET,
    branch: str = UNSET,
    names: Sequence[str] = tuple(MODELS),
) -> list[Table]:
    """Train models on the fact table and save them as tables for validating later loads."""
    target = warehouse.target(repo, branch)
    trips_df = target.table(FACT_TRIPS.name).read()

    def train_model(name: str) -> Table:
        model_df = MODELS[name](trips_df)
        return target.blank_table(name, model_df.schema).replace(model_df)

    return target.commit(*parallel_map(warehouse.spark, train_model, names))
