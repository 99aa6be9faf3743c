"""Star schema business reports. Duplicate or null dimension keys never fan out or drop trips."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, desc, grouping_id, row_number

from starkeep.errors import AmbiguousMerge
from starkeep.functions.clock import truncate_to_month
from starkeep.functions.columns import all_not_null, sum_money
from starkeep.model import DIM_ZONE, FOREIGN_KEYS, ZONE_COLUMNS
from starkeep.operators.dedupe import deduplicate_by_key
from starkeep.operators.joins import join_many_to_one
from starkeep.operators.merge import upsert
from starkeep.operators.quantiles import (
    percentile_position,
    upper_median_position,
    values_at_ranks,
)
from starkeep.operators.sizing import materialize_if_expensive
from starkeep.sources.literal import create_literal_df

# Dimension label columns to select for each foreign key.
_LABEL_EXPRS = {
    "pickup_location_id": ("borough AS pickup_borough", "zone_name AS pickup_zone"),
    "dropoff_location_id": ("borough AS dropoff_borough", "zone_name AS dropoff_zone"),
    "trip_type_id": ("trip_type",),
    "rate_code_id": ("rate_code_desc",),
    "payment_type_id": ("payment_desc",),
    "trip_mode_id": ("trip_mode",),
}


def trip_details(trips: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Enrich trips with dimension labels, using the highest-sorting row for duplicate keys."""
    for foreign_key, labels in _LABEL_EXPRS.items():
        dimension = FOREIGN_KEYS[foreign_key]
        (key,) = dimension.rule.key
        deduplicated = deduplicate_by_key(dimensions[dimension.name], [key])
        lookup = deduplicated.selectExpr(f"{key} AS {foreign_key}", *labels)
        trips = join_many_to_one(trips, lookup, [foreign_key])
    return trips


def revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips, amount and tips by pickup month, borough and payment type.

    `depth` is the number of grouping columns, which distinguishes a subtotal from a null value.
    """
    levels = ["pickup_month", "borough", "payment_type_id"]
    zone_totals = trips.groupBy(
        truncate_to_month("pickup_date").alias("pickup_month"),
        "pickup_location_id",
        "payment_type_id",
    ).agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("amount"),
        F.sum("tip_amount").alias("tips"),
    )
    with_borough = join_many_to_one(
        zone_totals, _borough_lookup(zones, "borough"), ["pickup_location_id"]
    )
    # A rollup of empty input has no grand total, so add a placeholder row with zero trips.
    placeholder = create_literal_df(trips.sparkSession, [(0,)], "trips bigint")
    return (
        with_borough.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            F.sum("trips").alias("trips"),
            sum_money("amount").alias("amount"),
            sum_money("tips").alias("tips"),
        )
        .filter("trips > 0 OR depth = 0")
        .select("depth", *levels, "trips", "amount", "tips")
    )


def top_routes(trips: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each pickup zone's busiest destinations, with revenue and exact median duration."""
    route_key = list(ZONE_COLUMNS)
    duration_histogram = materialize_if_expensive(
        trips.filter(all_not_null(route_key))
        .groupBy(*route_key, col("trip_time_mn").cast("double").alias("value"))
        .agg(count("*").alias("count"), F.sum("total_amount").alias("amount")),
        "route-minutes",
    )
    rank_window = Window.partitionBy(route_key[0]).orderBy(desc("trips"), route_key[1])
    top_ranked = materialize_if_expensive(
        duration_histogram.groupBy(*route_key)
        .agg(F.sum("count").alias("trips"), sum_money("amount").alias("amount"))
        .select(
            *route_key, row_number().over(rank_window).alias("place"), "trips", "amount"
        )
        .filter(col("place") <= top_n),
        "top-routes",
    )
    non_null_durations = duration_histogram.filter("value IS NOT NULL").drop("amount")
    median_bounds = values_at_ranks(
        join_many_to_one(
            non_null_durations, top_ranked.select(*route_key), route_key, "semi"
        ),
        route_key,
        {"lower": percentile_position(50), "upper": upper_median_position},
    )
    return top_ranked.join(median_bounds, route_key, "left").selectExpr(
        *top_ranked.columns, "(lower + upper) / 2 AS median_minutes"
    )


def zone_change_impact(
    trips: DataFrame, zones: DataFrame, zone_feed: DataFrame
) -> DataFrame:
    """Report the zones, trips and revenue that would change borough if the feed were merged."""
    try:
        refreshed = upsert(zones, zone_feed, DIM_ZONE.rule)
    except AmbiguousMerge:
        refreshed = zones
    join_key = "pickup_location_id"
    return (
        trips.groupBy(join_key)
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("amount"))
        .join(_borough_lookup(zones, "old_borough"), join_key, "left")
        .join(_borough_lookup(refreshed, "new_borough"), join_key, "left")
        .filter("old_borough IS DISTINCT FROM new_borough")
        .groupBy("old_borough", "new_borough")
        .agg(
            count("*").alias("zones"),
            F.sum("trips").alias("trips"),
            sum_money("amount").alias("amount"),
        )
    )


def _borough_lookup(zones: DataFrame, output_column: str) -> DataFrame:
    """Map each pickup zone to one borough, taking the maximum if the zone has several rows."""
    zone_id = col("location_id").alias("pickup_location_id")
    return zones.groupBy(zone_id).agg(F.max("borough").alias(output_column))
