"""Refresh, repair and rebuild the fact table. Results are read back from the written tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from starkeep.functions.clock import truncate_to_month
from starkeep.functions.columns import sum_money
from starkeep.model import DIM_ZONE, FACT_TRIPS, TRIP_COLUMNS, TRIP_VERSION_ORDER
from starkeep.operators.merge import INSERT, UPDATE_AFTER
from starkeep.operators.union import union_with_source, union_with_missing_columns
from starkeep.plans import derived, fact_loads, maintenance
from starkeep.plans.rebuild import replay_loads
from starkeep.plans.refresh import refresh_table
from starkeep.queries import sql_parts as sql
from starkeep.queries.staging import stage_warehouse
from starkeep.sources.tables import NULL_PARTITION


def fact_trip_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest version of each trip from both feeds and return the fact table."""
    return refresh_table(
        stage_warehouse(spark, sf_dir, FACT_TRIPS), FACT_TRIPS
    ).table.read()


REFRESHED_TRIPS_SQL = f"SELECT * FROM {sql.merged()}"


def fact_refresh_null_safe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the fact table using null-safe comparisons, which make the refresh idempotent."""
    return refresh_table(
        stage_warehouse(spark, sf_dir, FACT_TRIPS), FACT_TRIPS, null_safe=True
    ).table.read()


NULL_SAFE_TRIPS_SQL = (
    f"SELECT * FROM {sql.merged(rule=replace(FACT_TRIPS.rule, null_safe=True))}"
)


def fact_refresh_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh twice from unchanged feeds and return the metrics for each run.

    The second run reinserts trips that have a null key column.
    """
    warehouse = stage_warehouse(spark, sf_dir, FACT_TRIPS)

    def run_refresh() -> DataFrame:
        merge_result = refresh_table(warehouse, FACT_TRIPS)
        return merge_result.table.read().agg(
            lit(merge_result.inserted).cast("bigint").alias("inserted"),
            lit(merge_result.updated).cast("bigint").alias("updated"),
            count("*").alias("rows_after"),
            sum_money("total_amount").alias("amount_after"),
        )

    return union_with_source({1: run_refresh(), 2: run_refresh()}, "run_no")


TWO_REFRESHES_SQL = " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no, count(*) FILTER (action = 'insert') AS inserted,
        count(*) FILTER (action = 'update') AS updated, count(*) AS rows_after,
        {sql.money_sum("total_amount")} AS amount_after
    FROM {sql.classified(target)}"""
    for run_no, target in ((1, "fact_trips"), (2, sql.merged()))
)


def fact_refresh_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh a fact table partitioned by pickup month.

    Returns each partition's change metrics and whether it was `rewritten`.
    """
    warehouse = stage_warehouse(spark, sf_dir, FACT_TRIPS)
    old_table = maintenance.partition_fact(warehouse, unit="month")
    merge_result = refresh_table(warehouse, FACT_TRIPS, compact=True)
    new_version = merge_result.table.version
    rewritten = [
        new_version.partition_of(f)
        for f in new_version.folders
        if f not in old_table.version.folders
    ]

    tagged_dfs = [
        old_table.read().selectExpr("pickup_date", "'before' AS kind"),
        merge_result.changes.selectExpr("pickup_date", "change_type AS kind"),
        merge_result.table.read().selectExpr(
            "pickup_date", "'after' AS kind", "total_amount"
        ),
    ]
    partition = coalesce(col("pickup_month").cast("string"), lit(NULL_PARTITION))
    return (
        union_with_missing_columns(tagged_dfs)
        .groupBy(truncate_to_month("pickup_date").alias("pickup_month"))
        .agg(
            count_if(col("kind") == "before").alias("rows_before"),
            count_if(col("kind") == INSERT).alias("inserted"),
            count_if(col("kind") == UPDATE_AFTER).alias("updated"),
            count_if(col("kind") == "after").alias("rows_after"),
            sum_money("total_amount").alias("amount_after"),
        )
        .withColumn("rewritten", partition.isin(rewritten))
    )


MONTHLY_CHANGES_SQL = f"""
    SELECT {sql.month("pickup_date")} AS pickup_month,
        count(*) FILTER (action <> 'insert') AS rows_before,
        count(*) FILTER (action = 'insert') AS inserted,
        count(*) FILTER (action = 'update') AS updated,
        count(*) AS rows_after, {sql.money_sum("total_amount")} AS amount_after,
        bool_or(action IN ('insert', 'update')) AS rewritten
    FROM {sql.classified()} GROUP BY 1"""


def fact_refresh_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the fact table incrementally, using its latest `loaded_at` as the high-water mark."""
    return fact_loads.refresh_incrementally(
        stage_warehouse(spark, sf_dir, FACT_TRIPS, lay_out=True)
    ).read()


_NEW_FEED_ROWS_SQL = f"""(
    FROM {sql.FEED_TRIPS} WHERE coalesce(loaded_at > (SELECT max(loaded_at) FROM fact_trips), true))"""
INCREMENTAL_REFRESH_SQL = (
    f"SELECT * FROM {sql.merged(incoming=sql.deduplicated(_NEW_FEED_ROWS_SQL))}"
)


def fact_refresh_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge only valid rows and return the fact table plus quarantined rows with their `reason`."""
    warehouse = stage_warehouse(spark, sf_dir, FACT_TRIPS, DIM_ZONE)
    fact, quarantine = fact_loads.refresh_with_quarantine(warehouse)
    return fact.read().unionByName(quarantine.read(), allowMissingColumns=True)


QUARANTINED_TRIPS_SQL = f"""
    WITH zones AS (
        SELECT location_id FROM (FROM dim_zone UNION ALL BY NAME FROM zone_feed)
        WHERE location_id IS NOT NULL),
    screened AS (
        SELECT *, CASE WHEN NOT {sql.KEY_NOT_NULL} THEN 'incomplete_key'
            WHEN dropoff_date < pickup_date THEN 'ends_before_start'
            WHEN pickup_location_id NOT IN (FROM zones) OR dropoff_location_id NOT IN (FROM zones)
            THEN 'unknown_zone' END AS reason
        FROM {sql.FEED_TRIPS}),
    valid AS (SELECT {sql.COLUMNS} FROM screened WHERE reason IS NULL)
    SELECT * FROM screened WHERE reason IS NOT NULL
    UNION ALL SELECT *, NULL FROM {sql.merged(incoming=sql.deduplicated("valid"))}"""


def fact_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a refresh's change data feed: inserts, plus before and after images of updates."""
    _, changes = fact_loads.refresh_with_change_feed(
        stage_warehouse(spark, sf_dir, FACT_TRIPS, lay_out=True)
    )
    return changes.read([*TRIP_COLUMNS, "change_type"])


TRIP_CHANGES_SQL = f"""
    SELECT {sql.COLUMNS}, if(action = 'insert', 'insert', 'update_after') AS change_type
    FROM {sql.classified()} WHERE action IN ('insert', 'update')
    UNION ALL
    SELECT s.*, 'update_before'
    FROM fact_trips s JOIN {sql.deduplicated()} i ON {sql.join_condition()} AND {sql.changed()}"""


def daily_summary_upkeep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize trips and revenue per day and zone, then apply a refresh's changes incrementally."""
    warehouse = stage_warehouse(spark, sf_dir, FACT_TRIPS, lay_out=True)
    fact_loads.build_summary(warehouse)
    _, summary = fact_loads.refresh_with_summary(warehouse)
    return summary.read()


DAILY_SUMMARY_SQL = f"""
    SELECT CAST(pickup_date AS DATE) AS pickup_day, pickup_location_id, count(*) AS trips,
        {sql.money_sum("total_amount")} AS amount, bool_or(action IN ('insert', 'update')) AS touched
    FROM {sql.classified()} GROUP BY 1, 2"""


def fact_backfill_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill March 2024 from the feeds and return the fact table."""
    return maintenance.backfill_month(
        stage_warehouse(spark, sf_dir, FACT_TRIPS), date(2024, 3, 1)
    ).read()


BACKFILLED_TRIPS_SQL = f"""
    SELECT * FROM fact_trips WHERE {sql.month("pickup_date")} IS DISTINCT FROM DATE '2024-03-01'
    UNION ALL SELECT * FROM {sql.deduplicated()} WHERE {sql.month("pickup_date")} = DATE '2024-03-01'"""


def fact_repair_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the fact table by trip key. `removed` counts the duplicates dropped per key."""
    return maintenance.repair_duplicates(
        stage_warehouse(spark, sf_dir, FACT_TRIPS)
    ).annotated


REPAIRED_TRIPS_SQL = "SELECT * FROM " + sql.deduplicated(
    f"(SELECT *, count(*) OVER (PARTITION BY {sql.KEY}) - 1 AS removed FROM fact_trips)"
)


def replay_monthly_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the fact table from the feeds, returning change counts and totals per load month."""
    _, replay_log = replay_loads(stage_warehouse(spark, sf_dir, FACT_TRIPS))
    return replay_log.read()


# The `states` CTE holds a full snapshot of the table after each batch.
REPLAYED_LOADS_SQL = f"""
    WITH RECURSIVE loads AS (
        SELECT *, dense_rank() OVER (ORDER BY load_month NULLS FIRST) AS batch_no
        FROM (SELECT *, {sql.month("loaded_at")} AS load_month FROM {sql.FEED_TRIPS})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY load_month, {sql.KEY}
            ORDER BY {sql.format_each("{0} DESC NULLS LAST", TRIP_VERSION_ORDER)})),
    states AS (
        SELECT {sql.COLUMNS}, batch_no, 'insert' AS action FROM loads
        QUALIFY NOT {sql.KEY_NOT_NULL} OR batch_no = min(batch_no) OVER (PARTITION BY {sql.KEY})
        UNION ALL
        SELECT {sql.format_each(f"if({sql.changed()}, i.{{0}}, s.{{0}})", TRIP_COLUMNS)},
            s.batch_no + 1, if({sql.changed()}, 'update', 'keep')
        FROM states s LEFT JOIN loads i ON {sql.join_condition()} AND i.batch_no = s.batch_no + 1
        WHERE s.batch_no < (SELECT max(batch_no) FROM loads))
    SELECT load_month, count(*) FILTER (action = 'insert') AS inserted,
        count(*) FILTER (action = 'update') AS updated, count(*) AS rows_after,
        {sql.money_sum("total_amount")} AS amount_after
    FROM states JOIN (SELECT DISTINCT batch_no, load_month FROM loads) USING (batch_no)
    GROUP BY load_month"""


def trip_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every trip version with its validity period (SCD Type 2) for point-in-time queries."""
    return derived.build_history(stage_warehouse(spark, sf_dir, FACT_TRIPS)).read()


_VALUE_COLUMNS = TRIP_VERSION_ORDER[1:]
TRIP_HISTORY_SQL = f"""
    WITH loads AS (
        FROM {sql.FEED_TRIPS} QUALIFY 1 = row_number() OVER (
            PARTITION BY {sql.KEY}, loaded_at ORDER BY {sql.format_each("{0} DESC NULLS LAST", _VALUE_COLUMNS)})),
    starts AS (
        FROM loads WINDOW trip AS (PARTITION BY {sql.KEY} ORDER BY loaded_at NULLS FIRST)
        QUALIFY row_number() OVER trip = 1
            OR {sql.format_each("{0} IS DISTINCT FROM lag({0}) OVER trip", _VALUE_COLUMNS, " OR ")})
    SELECT {sql.KEY}, {", ".join(_VALUE_COLUMNS)}, CAST(row_number() OVER later AS INT) AS version_no,
        loaded_at AS valid_from, lead(loaded_at) OVER later AS valid_to
    FROM starts WINDOW later AS (PARTITION BY {sql.KEY} ORDER BY loaded_at NULLS FIRST)"""
