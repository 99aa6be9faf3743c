"""Reporting queries on the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.model import CODE_DIMENSIONS, DIM_ZONE, FACT_TRIPS, StarTable
from starkeep.plans.derived import denormalize_star
from starkeep.queries import sql_parts as sql
from starkeep.queries.staging import stage_star
from starkeep.reports import star
from starkeep.sources.extract import Extract


def _boroughs_sql(zone_table: str, alias: str) -> str:
    return f"""(
        SELECT location_id AS pickup_location_id, max(borough) AS {alias} FROM {zone_table} GROUP BY 1)"""


def star_trip_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and read back a denormalized table of every trip with all its dimension labels."""
    return denormalize_star(stage_star(spark, sf_dir)).read()


def _labels_sql(table: StarTable) -> str:
    order_by = sql.format_each("{0} DESC NULLS LAST", table.rule.compared)
    return f"(SELECT DISTINCT ON ({table.rule.key[0]}) * FROM {sql.extract_table(table)} ORDER BY {order_by})"


TRIP_DETAILS_SQL = f"""
    SELECT f.*, p.borough AS pickup_borough, p.zone_name AS pickup_zone,
        d.borough AS dropoff_borough, d.zone_name AS dropoff_zone,
        trip_type, rate_code_desc, payment_desc, trip_mode
    FROM fact_trips f
    LEFT JOIN {_labels_sql(DIM_ZONE)} p ON p.location_id = f.pickup_location_id
    LEFT JOIN {_labels_sql(DIM_ZONE)} d ON d.location_id = f.dropoff_location_id
    """ + " ".join(
    f"LEFT JOIN {_labels_sql(table)} USING ({table.rule.key[0]})"
    for table in CODE_DIMENSIONS
)


def borough_revenue_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up trips and revenue by month, borough and payment type, including a grand total."""
    trips_df, zones_df = (
        Extract(spark, sf_dir).read_all([FACT_TRIPS.name, DIM_ZONE.name]).values()
    )
    return star.revenue_rollup(trips_df, zones_df)


REVENUE_ROLLUP_SQL = f"""
    SELECT
        (3 - grouping(pickup_month) - grouping(borough) - grouping(payment_type_id))::INT AS depth,
        pickup_month, borough, payment_type_id, count(*) AS trips,
        {sql.money_sum("total_amount")} AS amount, {sql.money_sum("tip_amount")} AS tips
    FROM (SELECT *, {sql.month("pickup_date")} AS pickup_month FROM fact_trips)
    LEFT JOIN {_boroughs_sql("dim_zone", "borough")} USING (pickup_location_id)
    GROUP BY ROLLUP (pickup_month, borough, payment_type_id)"""


def top_routes_per_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each pickup zone's five busiest destinations, with revenue and median duration."""
    return star.top_routes(Extract(spark, sf_dir).stored_trips())


TOP_ROUTES_SQL = f"""
    SELECT pickup_location_id, dropoff_location_id,
        row_number() OVER (
            PARTITION BY pickup_location_id ORDER BY count(*) DESC, dropoff_location_id
        )::INT AS place,
        count(*) AS trips, {sql.money_sum("total_amount")} AS amount,
        median(trip_time_mn)::DOUBLE AS median_minutes
    FROM fact_trips WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    GROUP BY 1, 2 QUALIFY place <= 5"""


def zone_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the trips and revenue that a zone dimension refresh would move between boroughs."""
    tables = Extract(spark, sf_dir).read_all(
        [FACT_TRIPS.name, DIM_ZONE.name, *DIM_ZONE.feeds]
    )
    return star.zone_change_impact(*tables.values())


BOROUGH_MOVES_SQL = f"""
    SELECT old_borough, new_borough, count(DISTINCT pickup_location_id) AS zones, count(*) AS trips,
        {sql.money_sum("total_amount")} AS amount
    FROM fact_trips
    LEFT JOIN {_boroughs_sql("dim_zone", "old_borough")} USING (pickup_location_id)
    LEFT JOIN {_boroughs_sql(sql.refreshed_dimension(DIM_ZONE), "new_borough")}
        USING (pickup_location_id)
    WHERE old_borough IS DISTINCT FROM new_borough GROUP BY ALL"""
