"""Checks that suites can't express: composite keys, row-level rules and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from starkeep.functions.columns import MONEY_TYPE, all_not_null, total
from starkeep.model import FOREIGN_KEYS, TRIP_KEY, ZONE_COLUMNS
from starkeep.operators.joins import join_many_to_one
from starkeep.operators.union import union_with_source
from starkeep.operators.value_counts import has_value, cast_value, value_counts

# Trip validation rules. A rule is skipped for rows where it evaluates to null.
TRIP_RULES = {
    "key_complete": " AND ".join(f"{name} IS NOT NULL" for name in TRIP_KEY),
    "time_order": "dropoff_date >= pickup_date",
    "amount_sign": "total_amount >= 0",
    "distance_range": "trip_distance BETWEEN 0 AND 200",
    "rider_range": "passenger_count BETWEEN 1 AND 9",
}


def check_key_uniqueness(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Check that a composite key is unique and return a single row of duplicate statistics.

    Rows with a null key column are counted separately and are never treated as duplicates.
    """
    key_counts = (
        rows.groupBy(*key)
        .count()
        .select("count", when(all_not_null(key), col("count")).alias("copies"))
    )
    is_duplicate = col("copies") > 1
    return key_counts.agg(
        total("count").alias("row_count"),
        (total("count") - total("copies")).alias("incomplete_rows"),
        count("copies").alias("distinct_keys"),
        count_if(is_duplicate).alias("repeated_keys"),
        total(when(is_duplicate, col("copies"))).alias("unexpected_count"),
        zeroifnull(F.max("copies")).alias("max_copies"),
    ).withColumn("success", col("repeated_keys") == 0)


def check_row_rules(
    rows: DataFrame, rules: Mapping[str, str] = TRIP_RULES, tolerated_percent: int = 1
) -> DataFrame:
    """Evaluate all rules in one scan, returning `checked`, `failed` and `success` for each."""
    rule_counts = [
        struct(
            lit(name).alias("rule_name"),
            expr(f"count({condition}) AS checked"),
            expr(f"count_if(NOT ({condition})) AS failed"),
        )
        for name, condition in rules.items()
    ]
    return (
        rows.agg(array(*rule_counts).alias("tallies"))
        .select(inline("tallies"))
        .withColumn(
            "success", col("failed") * 100 <= col("checked") * tolerated_percent
        )
    )


def with_rejection_reason(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the first `reason` for rejecting each trip from the fact table, or null if it is valid."""
    zone_lookup = zones.select("location_id").distinct().withColumn("known", lit(True))
    joined = trips
    for column in ZONE_COLUMNS:
        joined = join_many_to_one(
            joined, zone_lookup.toDF(column, f"known_{column}"), [column]
        )
    has_unknown_zone = " OR ".join(f"known_{column} IS NULL" for column in ZONE_COLUMNS)
    reason = (
        when(~all_not_null(TRIP_KEY), "incomplete_key")
        .when(col("dropoff_date") < col("pickup_date"), "ends_before_start")
        .when(expr(has_unknown_zone), "unknown_zone")
    )
    return joined.select(*trips.columns, reason.alias("reason"))


def find_orphan_keys(
    trips: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign key values missing from their dimension, with trip counts and total amounts.

    Trips are pre-aggregated to one row per column and value before the anti join.
    """
    counts = value_counts(
        {"trips": trips.select(*FOREIGN_KEYS, "total_amount")}, ["total_amount"]
    )
    referenced_keys = counts.filter(has_value(counts)).select(
        "column_name",
        cast_value(counts, "string").alias("missing_value"),
        col("count").alias("trips"),
        zeroifnull("total_amount").cast(MONEY_TYPE).alias("amount"),
    )
    keys_by_column = {
        column: dimensions[table.name].selectExpr(
            f"string({table.rule.key[0]}) AS missing_value"
        )
        for column, table in FOREIGN_KEYS.items()
    }
    dimension_keys = union_with_source(keys_by_column, "column_name").distinct()
    return referenced_keys.join(
        dimension_keys, ["column_name", "missing_value"], "anti"
    )
