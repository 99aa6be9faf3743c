"""Queries that serve the curated tables and check log, and read them as a downstream consumer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starkeep.functions.columns import MONEY_TYPE, sum_money
from starkeep.model import FACT_TRIPS, STAR
from starkeep.operators.union import union_with_source
from starkeep.plans.loading import load_check_log
from starkeep.plans.quality_run import run_quality
from starkeep.plans.serving import ServedTable, serve_tables
from starkeep.plans.star import refresh_star
from starkeep.quality.check_log import SERVED_LOG, CheckLog
from starkeep.queries import sql_parts as sql
from starkeep.queries.staging import REPO, stage_star
from starkeep.sources.extract import Extract
from starkeep.sources.scratch import materialize

# The branch, job ID and start time of two quality runs.
_RUNS = (
    ("release", "7002", datetime(2024, 8, 2)),
    ("dev-broken", "7003", datetime(2024, 8, 3)),
)


def serve_curated_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return served totals, read by name and path, before (stage 1) and after (2) a refresh."""
    warehouse = stage_star(spark, sf_dir)

    def serve_and_read() -> DataFrame:
        totals = {
            name: _compute_served_totals(spark, name, served)
            for name, served in serve_tables(warehouse).items()
        }
        return union_with_source(totals, "table_name")

    # Materialize the totals first, because serving again replaces the files at these paths.
    before_df = materialize(serve_and_read(), "served-totals")
    refresh_star(warehouse)
    return union_with_source({1: before_df, 2: serve_and_read()}, "stage")


def _compute_served_totals(
    spark: SparkSession, table_name: str, served: ServedTable
) -> DataFrame:
    is_fact = table_name == FACT_TRIPS.name
    amount = sum_money("total_amount") if is_fact else lit(None).cast(MONEY_TYPE)
    agg_exprs = count("*").alias("row_count"), amount.alias("amount")
    dfs_by_method = {
        "name": spark.table(served.name),
        "path": spark.read.parquet(served.path),
    }
    return union_with_source(
        {method: df.agg(*agg_exprs) for method, df in dfs_by_method.items()}, "read_by"
    )


SERVED_TOTALS_SQL = f"""
    WITH {sql.star_refresh_ctes()}
    SELECT stage, table_name, unnest(['name', 'path']) AS read_by,
        if(stage = 1, rows_before, rows_after) AS row_count,
        CASE WHEN table_name <> 'fact_trips' THEN NULL
             WHEN stage = 1 THEN (SELECT {sql.money_sum("total_amount")} FROM fact_trips)
             ELSE (SELECT {sql.money_sum("total_amount")} FROM new_fact_trips) END AS amount
    FROM (SELECT *, unnest([1, 2]) AS stage FROM merges)"""


def serve_check_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the served check log initially (stage 1) and after each quality run (2 and 3)."""
    warehouse = stage_star(spark, sf_dir, *[branch for branch, _, _ in _RUNS])
    load_check_log(warehouse, Extract(spark, sf_dir))
    CheckLog(warehouse).serve()
    snapshots = [spark.table(SERVED_LOG)]
    for branch, job_id, started_at in _RUNS:
        run_quality(warehouse, REPO, branch, job_id=job_id, started_at=started_at)
        snapshots.append(spark.table(SERVED_LOG))
    return (
        union_with_source(dict(enumerate(snapshots, start=1)), "stage")
        .groupBy("stage", "repo", "branch", "table_name", "expectation_success")
        .agg(count("*").alias("log_rows"), F.max("checked_at").alias("last_checked_at"))
    )


SERVED_LOG_SQL = f"""
    WITH {sql.validation_ctes()},
    runs(since, branch, checked_at) AS (
        VALUES (2, 'release', TIMESTAMP '2024-08-02'), (3, 'dev-broken', TIMESTAMP '2024-08-03')),
    logged AS (
        SELECT 1 AS since, repo, branch, table_name, expectation_success, checked_at FROM check_log
        UNION ALL
        SELECT since, '{REPO}', branch, table_name,
            CASE outcome WHEN 'passed' THEN 'True' WHEN 'failed' THEN 'False' ELSE 'false' END,
            checked_at
        FROM (SELECT *, unnest({list(STAR)}) AS table_name FROM runs)
        LEFT JOIN verdicts USING (branch, table_name))
    SELECT stage, repo, branch, table_name, expectation_success, count(*) AS log_rows,
        max(checked_at) AS last_checked_at
    FROM (SELECT *, unnest([1, 2, 3]) AS stage FROM logged) WHERE stage >= since GROUP BY ALL"""
