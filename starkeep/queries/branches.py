"""Branch snapshots, diffs, merges and samples of the fact table."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starkeep.functions.columns import sum_money
from starkeep.model import FACT_TRIPS, GREEN, TRIP_KEY, YELLOW
from starkeep.operators.union import union_with_source
from starkeep.parallel import parallel_map, run_concurrently
from starkeep.plans.branches import diff_published, fill_sample_branch
from starkeep.plans.maintenance import backfill_month
from starkeep.plans.merge_back import compare_branch, merge_back, trace_origins
from starkeep.plans.refresh import refresh_table
from starkeep.queries import sql_parts as sql
from starkeep.queries.staging import MAIN, REPO, stage_warehouse
from starkeep.sources.catalog import Catalog


def publish_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-vendor totals visible to readers at each publishing stage.

    The stages are after the initial publish (1), after a refresh (2) and after republishing (3).
    """
    warehouse = stage_warehouse(spark, sf_dir, FACT_TRIPS, branches=[MAIN])
    catalog = Catalog(warehouse, REPO, MAIN)
    catalog.publish(warehouse.branch(REPO, MAIN).table(FACT_TRIPS.name))
    snapshots = {1: catalog.read(FACT_TRIPS.name)}
    refreshed = refresh_table(warehouse, FACT_TRIPS, REPO, MAIN).table
    snapshots[2] = catalog.read(FACT_TRIPS.name)
    catalog.publish(refreshed)
    snapshots[3] = catalog.read(FACT_TRIPS.name)
    return (
        union_with_source(snapshots, "stage")
        .groupBy("stage", "vendor_id")
        .agg(count("*").alias("row_count"), sum_money("total_amount").alias("amount"))
    )


SNAPSHOT_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT {stage_no} AS stage, vendor_id, count(*) AS row_count,
        {sql.money_sum("total_amount")} AS amount
    FROM {trips} GROUP BY vendor_id"""
    for stage_no, trips in ((1, "fact_trips"), (2, "fact_trips"), (3, sql.merged()))
)


def branch_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff the rows of two similarly named branches, each refreshed from a different feed."""
    feed_by_branch = {"dev-audit": YELLOW, "dev0audit": GREEN}
    warehouse = stage_warehouse(
        spark, sf_dir, FACT_TRIPS, branches=list(feed_by_branch)
    )

    def refresh_and_publish(branch: str) -> None:
        spec = replace(FACT_TRIPS, feeds=(feed_by_branch[branch],))
        Catalog(warehouse, REPO, branch).publish(
            refresh_table(warehouse, spec, REPO, branch).table
        )

    parallel_map(spark, refresh_and_publish, feed_by_branch)
    return diff_published(warehouse, REPO, *feed_by_branch, FACT_TRIPS.name)


BRANCH_DIFFERENCES_SQL = f"""
    SELECT {sql.COLUMNS},
        count(*) FILTER (is_left) AS left_copies, count(*) FILTER (NOT is_left) AS right_copies
    FROM (SELECT *, true AS is_left
          FROM {sql.merged(incoming=sql.deduplicated(f"(SELECT {sql.COLUMNS} FROM yellow_trips)"))}
          UNION ALL SELECT *, false
          FROM {sql.merged(incoming=sql.deduplicated(f"(SELECT {sql.COLUMNS} FROM green_trips)"))})
    GROUP BY ALL HAVING left_copies <> right_copies"""


def branch_merge_back(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge a branch's March 2024 backfill into the refreshed production fact table.

    Returns the merged rows, with `origin` indicating which side changed each trip.
    """
    warehouse = stage_warehouse(
        spark, sf_dir, FACT_TRIPS, branches=["release"], lay_out=True
    )
    run_concurrently(
        spark,
        lambda: backfill_month(warehouse, date(2024, 3, 1), REPO, "release"),
        lambda: refresh_table(warehouse, FACT_TRIPS),
    )
    comparison = compare_branch(warehouse, REPO, "release")
    merged, _ = merge_back(warehouse, REPO, "release", compared=comparison)
    return trace_origins(merged, comparison)


_IN_MARCH_SQL = f"{sql.month('pickup_date')} IS NOT DISTINCT FROM DATE '2024-03-01'"
_KEY_STATE_SQL = (
    f"list_sort(list(row({sql.COLUMNS})) FILTER (side = '{{0}}')) AS {{0}}_state"
)
MERGED_BACK_TRIPS_SQL = f"""
    WITH sides AS (
        SELECT *, 'base' AS side FROM fact_trips
        UNION ALL SELECT *, 'branch' FROM fact_trips WHERE NOT ({_IN_MARCH_SQL})
        UNION ALL SELECT *, 'branch' FROM {sql.deduplicated()} WHERE {_IN_MARCH_SQL}
        UNION ALL SELECT *, 'curated' FROM {sql.merged()}),
    origins AS (
        SELECT {sql.KEY}, {sql.format_each(_KEY_STATE_SQL, ("base", "branch", "curated"))},
            CASE WHEN branch_state IS NOT DISTINCT FROM curated_state
                 THEN if(branch_state IS NOT DISTINCT FROM base_state, 'base', 'both')
                 WHEN branch_state IS NOT DISTINCT FROM base_state THEN 'curated'
                 WHEN curated_state IS NOT DISTINCT FROM base_state THEN 'branch'
                 ELSE 'conflict' END AS origin
        FROM sides GROUP BY {sql.KEY})
    SELECT s.* EXCLUDE (side), origin FROM sides s JOIN origins i ON {sql.TRIP_KEY_MATCH}
    WHERE side = if(origin = 'branch', 'branch', 'curated')"""


def branch_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a test branch's rows: a consistent 5% trip sample of both feeds and the fact table."""
    tables = fill_sample_branch(
        stage_warehouse(spark, sf_dir, FACT_TRIPS), REPO, "sample"
    )
    return union_with_source(
        {table.name: table.read() for table in tables}, "table_name"
    )
