"""Merge audits: expected changes, blocking conditions and missed updates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from starkeep.functions.clock import truncate_to_month
from starkeep.functions.columns import all_not_null, sum_money, total
from starkeep.model import (
    FACT_TRIPS,
    GREEN,
    MEASURES,
    TRIP_KEY,
    TRIP_SORT_KEY,
    TRIP_VERSION_ORDER,
    YELLOW,
)
from starkeep.operators.dedupe import deduplicate_by_key
from starkeep.operators.merge import INSERT, NOOP, UPDATE, match_rows
from starkeep.operators.proximity import find_proximity_groups
from starkeep.operators.union import union_with_source


def check_merge_readiness(
    stored: DataFrame, feed: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a single row of counts that show whether a feed can be merged safely.

    `ambiguous_keys` would cause a dimension merge to be rejected, and `null_key_rows` are inserted
    on every run. Keys that contain a null are excluded from the key counts.
    """
    key_not_null = all_not_null(key)
    conditions = {
        "new_keys": "incoming_rows > 0 AND stored_rows = 0",
        "repeated_keys": "incoming_rows > 1",
        "ambiguous_keys": "incoming_rows > 1 AND stored_rows > 0",
        "stored_repeated_keys": "stored_rows > 1",
    }
    key_counts = (
        union_with_source(
            {False: stored.select(*key), True: feed.select(*key)}, "is_sent"
        )
        .groupBy(*key)
        .agg(
            expr("count_if(NOT is_sent) AS stored_rows"),
            expr("count_if(is_sent) AS incoming_rows"),
        )
    )
    return key_counts.agg(
        total("incoming_rows").alias("feed_rows"),
        total(when(~key_not_null, col("incoming_rows"))).alias("null_key_rows"),
        *[
            count_if(key_not_null & expr(condition)).alias(name)
            for name, condition in conditions.items()
        ],
    )


def reconcile_load(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Reconcile a refresh per vendor: row counts by outcome, and deduplicated and merged amounts.

    `feed_rows` equals `dropped` (duplicates) + `inserted` + `matched`.
    """
    # The remaining columns only break ties between rows with equal measures.
    required_columns = [*TRIP_KEY, "loaded_at", *MEASURES]
    deduplicated = deduplicate_by_key(
        incoming.select(*required_columns), TRIP_SORT_KEY, copies="copies"
    )
    target = stored.select(*required_columns, lit(0).cast("bigint").alias("copies"))
    merged_row = when(col("_action").isin(INSERT, UPDATE), col("_new")).otherwise(
        col("_old")
    )
    # An incoming trip joins to every stored duplicate, but counts once. If its key contains a null
    # it is inserted, so it must not be grouped with stored rows that have the same key values.
    trip_totals = (
        match_rows(target, deduplicated, FACT_TRIPS.rule)
        .groupBy(*TRIP_SORT_KEY, col("_action") == INSERT)
        .agg(
            F.max("_new.copies").alias("sent"),
            count("_old.copies").alias("stored"),
            F.max("_new.total_amount").alias("kept_amount"),
            F.sum(merged_row["total_amount"]).alias("table_amount"),
        )
    )
    return trip_totals.groupBy("vendor_id").agg(
        total("sent").alias("feed_rows"),
        total(col("sent") - 1).alias("dropped"),
        expr("count_if(stored = 0) AS inserted"),
        expr("count_if(stored > 0 AND sent > 0) AS matched"),
        expr("sum(if(sent IS NULL, stored, 0)) AS stored_only"),
        sum_money("kept_amount").alias("kept_amount"),
        sum_money("table_amount").alias("table_amount"),
    )


def find_missed_updates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Find stored trips that differ from the feeds but that a refresh will never update.

    `differing` lists the changed columns. `reason` is 'null_measure' if a measure changed to or
    from null, or 'not_compared' if the only changes are in columns the merge doesn't compare.
    """

    def is_distinct_sql(column: str) -> str:
        return f"_old.{column} IS DISTINCT FROM _new.{column}"

    value_columns = [name for name in TRIP_VERSION_ORDER if name != "loaded_at"]
    changed_names = ", ".join(
        f"if({is_distinct_sql(name)}, '{name}', NULL)" for name in value_columns
    )
    measure_changed = " OR ".join(is_distinct_sql(name) for name in MEASURES)
    return (
        match_rows(stored, incoming, FACT_TRIPS.rule)
        .filter(col("_action") == NOOP)
        .selectExpr(
            *TRIP_KEY,
            f"concat_ws(',', {changed_names}) AS differing",
            f"if({measure_changed}, 'null_measure', 'not_compared') AS reason",
        )
        .filter("differing <> ''")
    )


def preview_backfill(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Preview a backfill from the feeds, so each pickup month can be reviewed before overwriting.

    A backfill would delete `withdrawn` trips and duplicates of the rest (`extra_copies`), insert
    `missing` trips, and update `stale` ones, whose latest stored and incoming versions differ.
    """
    version_struct = f"struct({', '.join(TRIP_VERSION_ORDER)})"
    trip_versions = (
        union_with_source({False: stored, True: incoming}, "is_sent")
        .filter("pickup_date IS NOT NULL")
        .groupBy(*TRIP_SORT_KEY)
        .agg(
            expr("count_if(NOT is_sent) AS copies"),
            expr(f"max({version_struct}) FILTER (WHERE NOT is_sent) AS old"),
            expr(f"max({version_struct}) FILTER (WHERE is_sent) AS new"),
        )
    )
    return trip_versions.groupBy(
        truncate_to_month("pickup_date").alias("pickup_month")
    ).agg(
        expr("sum(copies) AS rows_before"),
        expr("sum(if(new IS NULL, copies, 0)) AS withdrawn"),
        expr("sum(if(new IS NULL, 0, greatest(copies - 1, 0))) AS extra_copies"),
        expr("count_if(old IS NULL) AS missing"),
        expr("count_if(old <> new) AS stale"),
        expr("count(new) AS rows_after"),
    )


def find_duplicate_trips(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate trip keys, with row counts per feed and the number of distinct `variants`."""
    variants = (
        union_with_source(feeds, "feed")
        .groupBy(*TRIP_KEY, *MEASURES)
        .agg(
            count_if(col("feed") == YELLOW).alias("yellow_rows"),
            count_if(col("feed") == GREEN).alias("green_rows"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
    )
    return (
        variants.groupBy(*TRIP_KEY)
        .agg(
            F.sum("yellow_rows").alias("yellow_rows"),
            F.sum("green_rows").alias("green_rows"),
            count("*").alias("variants"),
            F.min("total_amount").alias("min_amount"),
            F.max("total_amount").alias("max_amount"),
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
        )
        .filter("yellow_rows + green_rows > 1")
    )


def find_near_duplicate_trips(
    incoming: DataFrame, tolerance_seconds: int = 5
) -> DataFrame:
    """Group trip keys that differ by only a few seconds, such as retries with clock drift."""
    time_columns = ("pickup_date", "dropoff_date")
    id_columns = [name for name in TRIP_KEY if name not in time_columns]
    return find_proximity_groups(
        incoming, id_columns, *time_columns, tolerance_seconds
    ).selectExpr(
        *TRIP_KEY,
        "group_start AS group_pickup",
        "group_end AS group_dropoff",
        "group_size",
    )
