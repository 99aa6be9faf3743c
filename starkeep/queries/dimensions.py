"""Refresh each dimension from its feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starkeep.errors import AmbiguousMerge
from starkeep.model import (
    DIM_MODE,
    DIM_PAYMENT_TYPE,
    DIM_RATE_CODE,
    DIM_TRIP_TYPE,
    DIM_ZONE,
    FACT_TRIPS,
    StarTable,
)
from starkeep.plans.maintenance import infer_zones
from starkeep.plans.refresh import refresh_table
from starkeep.queries import sql_parts as sql
from starkeep.queries.staging import stage_warehouse

_LOG = logging.getLogger(__name__)


def _refresh_dimension(
    spark: SparkSession, sf_dir: str, dimension: StarTable
) -> DataFrame:
    """Refresh and return a dimension. `merged` is false if the merge was rejected as ambiguous."""
    warehouse = stage_warehouse(spark, sf_dir, dimension)
    merged = True
    try:
        refresh_table(warehouse, dimension)
    except AmbiguousMerge as error:
        _LOG.error("The refresh of %s failed: %s", dimension.name, error)
        merged = False
    return (
        warehouse.curated.table(dimension.name).read().withColumn("merged", lit(merged))
    )


def _refresh_dimension_sql(dimension: StarTable) -> str:
    return f"""
        SELECT * EXCLUDE (action), NOT {sql.refused(dimension)} AS merged
        FROM {sql.refreshed_dimension(dimension)}"""


def dim_mode_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert changed labels and new codes into the trip mode dimension."""
    return _refresh_dimension(spark, sf_dir, DIM_MODE)


REFRESHED_MODES_SQL = _refresh_dimension_sql(DIM_MODE)


def dim_payment_type_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert changed labels and new codes into the payment type dimension."""
    return _refresh_dimension(spark, sf_dir, DIM_PAYMENT_TYPE)


REFRESHED_PAYMENT_TYPES_SQL = _refresh_dimension_sql(DIM_PAYMENT_TYPE)


def dim_rate_code_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert changed labels and new codes into the rate code dimension."""
    return _refresh_dimension(spark, sf_dir, DIM_RATE_CODE)


REFRESHED_RATE_CODES_SQL = _refresh_dimension_sql(DIM_RATE_CODE)


def dim_trip_type_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert changed labels and new codes into the trip type dimension."""
    return _refresh_dimension(spark, sf_dir, DIM_TRIP_TYPE)


REFRESHED_TRIP_TYPES_SQL = _refresh_dimension_sql(DIM_TRIP_TYPE)


def dim_zone_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the zone dimension, updating zones whose borough, name or service zone changed."""
    return _refresh_dimension(spark, sf_dir, DIM_ZONE)


REFRESHED_ZONES_SQL = _refresh_dimension_sql(DIM_ZONE)


def infer_missing_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the zones plus an `inferred` placeholder for each missing ID referenced by trips."""
    return infer_zones(stage_warehouse(spark, sf_dir, DIM_ZONE, FACT_TRIPS)).annotated


COMPLETED_ZONES_SQL = f"""
    SELECT *, false AS inferred FROM dim_zone
    UNION ALL
    SELECT DISTINCT location_id, 'Unknown', 'Unknown', 'Unknown', true
    FROM (SELECT unnest([pickup_location_id, dropoff_location_id]) AS location_id
          FROM {sql.TRIP_TABLES})
    ANTI JOIN dim_zone USING (location_id)
    WHERE location_id IS NOT NULL"""
