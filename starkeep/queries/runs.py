"""End-to-end runs: refresh the star schema, validate it, log the results, publish and promote.

Row counts come from the tables, the check log and the catalog after the run, not from its report.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, lit

from starkeep.functions.columns import all_not_null
from starkeep.model import FACT_TRIPS, STAR
from starkeep.operators.union import union_with_source
from starkeep.operators.value_counts import row_counts
from starkeep.plans.branches import audit_branch, promote_branch
from starkeep.plans.loading import export_suites, load_check_log
from starkeep.plans.quality_run import QualityReport, run_quality, select_tables
from starkeep.plans.run import LOGGED, WRITTEN
from starkeep.plans.star import StarReport, refresh_star
from starkeep.quality.check_log import CheckLog
from starkeep.queries import sql_parts as sql
from starkeep.queries.staging import (
    JOB_ID,
    MAIN,
    REPO,
    STARTED_AT,
    stage_warehouse,
    stage_star,
)
from starkeep.sources.catalog import Catalog
from starkeep.sources.extract import Extract
from starkeep.sources.literal import create_literal_df
from starkeep.sources.namespace import Namespace
from starkeep.sources.warehouse import Warehouse


def read_star_tables(namespace: Namespace) -> dict[str, DataFrame]:
    """Read the current version of each of the six star schema tables."""
    return {name: table.read() for name, table in namespace.tables(STAR).items()}


def read_published_tables(
    spark: SparkSession, report: QualityReport | None
) -> dict[str, DataFrame]:
    """Read the tables that a quality stage published, using their catalog names."""
    catalog_names = report.published if report else {}
    return {table: spark.table(name) for table, name in catalog_names.items()}


def read_run_log(warehouse: Warehouse, branch: str = MAIN) -> DataFrame:
    """Read the check log rows for the fixed job ID and start time used by the built-in jobs."""
    return CheckLog(warehouse).of_run(JOB_ID, STARTED_AT, REPO, branch)


def merge_tasks_to_df(spark: SparkSession, report: StarReport) -> DataFrame:
    """Return one row per table with its merge `status` and `inserted` and `updated` counts."""
    rows = [
        (task.table_name, task.status, task.inserted, task.updated)
        for task in report.merges
    ]
    schema = "table_name string, status string, inserted long, updated long"
    return create_literal_df(spark, rows, schema)


def with_row_counts(
    summary_df: DataFrame, **tables_by_column: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a row count column per keyword argument, null for tables missing from its mapping."""
    for column, tables in tables_by_column.items():
        if not tables:
            summary_df = summary_df.withColumn(column, lit(None).cast("bigint"))
            continue
        counts_df = broadcast(row_counts(tables).withColumnRenamed("count", column))
        summary_df = summary_df.join(counts_df, "table_name", "left")
    return summary_df


def with_log_rows(summary_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Add `log_rows`, the number of check log rows for each table."""
    counts_df = log_df.groupBy("table_name").agg(count("*").alias("log_rows"))
    return summary_df.join(counts_df, "table_name", "left").fillna(0, ["log_rows"])


def quality_run_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate and publish every table on the main branch, and return the new check log rows."""
    warehouse = stage_star(spark, sf_dir, MAIN)
    load_check_log(warehouse, Extract(spark, sf_dir))
    run_quality(warehouse, REPO, MAIN, job_id=JOB_ID, started_at=STARTED_AT)
    return read_run_log(warehouse)


_BROKEN_SUITES_BRANCH = "dev-broken"
_SELECTION = "dim_zone,trip_notes,dim_mode,dim_driver,dim_trip_type,fact_trips"


def quality_run_selected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate and publish selected tables on a branch with broken suites; return each outcome."""
    warehouse = stage_warehouse(
        spark, sf_dir, *STAR.values(), branches=[_BROKEN_SUITES_BRANCH]
    )
    export_suites(
        warehouse,
        Extract(spark, sf_dir),
        _BROKEN_SUITES_BRANCH,
        select_tables(_SELECTION),
    )
    report = run_quality(
        warehouse,
        REPO,
        _BROKEN_SUITES_BRANCH,
        _SELECTION,
        JOB_ID,
        started_at=STARTED_AT,
    )
    rows = [(check.table_name, check.outcome) for check in report.checks]
    outcomes_df = create_literal_df(spark, rows, "table_name string, outcome string")
    summary_df = with_log_rows(
        outcomes_df, read_run_log(warehouse, _BROKEN_SUITES_BRANCH)
    )
    return with_row_counts(
        summary_df, published_rows=read_published_tables(spark, report)
    )


SELECTED_OUTCOMES_SQL = f"""
    WITH {sql.star_refresh_ctes()}, {sql.validation_ctes()}
    SELECT table_name,
        CASE WHEN lower(left(table_name, 3)) NOT IN ('dim', 'fac') THEN 'bad_name'
             WHEN table_name || '.data.expectations.json' NOT IN (
                 SELECT file_name FROM check_suites WHERE branch = '{_BROKEN_SUITES_BRANCH}')
             THEN 'no_suite'
             ELSE coalesce(own.outcome, 'error') END AS outcome,
        CAST(lower(left(table_name, 3)) IN ('dim', 'fac') AS BIGINT) AS log_rows,
        rows_before AS published_rows
    FROM (SELECT unnest(string_split('{_SELECTION}', ',')) AS table_name)
    LEFT JOIN (FROM verdicts WHERE branch = '{_BROKEN_SUITES_BRANCH}') own USING (table_name)
    LEFT JOIN merges USING (table_name)"""


def star_refresh_curated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the production refresh directly on the curated zone and return metrics per table."""
    warehouse = stage_star(spark, sf_dir)
    tables_before = read_star_tables(warehouse.curated)
    tasks_df = merge_tasks_to_df(spark, refresh_star(warehouse))
    tasks_df = with_row_counts(
        tasks_df,
        rows_before=tables_before,
        rows_after=read_star_tables(warehouse.curated),
    )
    return tasks_df.select(
        "table_name", "status", "rows_before", "inserted", "updated", "rows_after"
    )


CURATED_RUN_SQL = f"""
    WITH {sql.star_refresh_ctes()}
    SELECT table_name, status, rows_before, inserted, updated, rows_after FROM merges"""


def star_refresh_branch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full job on a branch without changing the curated zone; return results per table."""
    warehouse = stage_star(spark, sf_dir, MAIN)
    load_check_log(warehouse, Extract(spark, sf_dir))
    report = refresh_star(warehouse, REPO, MAIN, JOB_ID, started_at=STARTED_AT)
    log_df = read_run_log(warehouse).select("table_name", "expectation_success")
    return with_row_counts(
        merge_tasks_to_df(spark, report).join(log_df, "table_name", "left"),
        branch_rows=read_star_tables(warehouse.branch(REPO, MAIN)),
        curated_rows=read_star_tables(warehouse.curated),
        published_rows=read_published_tables(spark, report.quality),
    ).select(
        "table_name",
        "status",
        "updated",
        "branch_rows",
        "curated_rows",
        "expectation_success",
        "published_rows",
    )


BRANCH_RUN_SQL = f"""
    WITH {sql.star_refresh_ctes()}, {sql.validation_ctes(refreshed=True)}
    SELECT table_name, status, updated, rows_after AS branch_rows, rows_before AS curated_rows,
        CASE WHEN blocked THEN NULL WHEN outcome = 'passed' THEN 'True'
             WHEN outcome = 'failed' THEN 'False' ELSE 'false' END AS expectation_success,
        if(blocked, NULL, rows_after) AS published_rows
    FROM merges LEFT JOIN (FROM verdicts WHERE branch = 'main') USING (table_name)"""


class _SimulatedFailure(Exception):
    """Raised to interrupt a run when testing restart recovery."""


def star_refresh_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inject two failures into a run, resume after each, and return the final state.

    The run fails between writing and committing the fact rows, and after logging three tables.
    """
    warehouse = stage_star(spark, sf_dir, MAIN)
    load_check_log(warehouse, Extract(spark, sf_dir))
    step_counts: Counter[str] = Counter()

    def inject_failure(step: str, table_name: str) -> None:
        if step == LOGGED or table_name == FACT_TRIPS.name:
            step_counts[step] += 1
            if (step, step_counts[step]) in ((WRITTEN, 1), (LOGGED, 3)):
                raise _SimulatedFailure

    report, resume = None, False
    while report is None:
        try:
            reopened_warehouse = Warehouse(spark, warehouse.root)
            options = {
                "started_at": STARTED_AT,
                "resume": resume,
                "progress": inject_failure,
            }
            report = refresh_star(reopened_warehouse, REPO, MAIN, JOB_ID, **options)
        except _SimulatedFailure:
            resume = True

    tables = read_star_tables(warehouse.branch(REPO, MAIN))
    return with_row_counts(
        with_log_rows(merge_tasks_to_df(spark, report), read_run_log(warehouse)),
        rows_after=tables,
        null_key_rows={
            name: df.filter(~all_not_null(STAR[name].rule.key))
            for name, df in tables.items()
        },
        published_rows=read_published_tables(spark, report.quality),
    ).select("table_name", "rows_after", "null_key_rows", "log_rows", "published_rows")


UNINTERRUPTED_RUN_SQL = f"""
    WITH {sql.star_refresh_ctes()}
    SELECT table_name, rows_after, null_key_rows, CAST(NOT blocked AS BIGINT) AS log_rows,
        if(blocked, NULL, rows_after) AS published_rows
    FROM merges"""


def audit_then_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh a published branch, republish only passing tables, and return the row counts."""
    warehouse = stage_star(spark, sf_dir, MAIN)
    branch = warehouse.branch(REPO, MAIN)
    catalog = Catalog(warehouse, REPO, MAIN)
    for table in branch.tables(STAR).values():
        catalog.publish(table)
    checks = audit_branch(warehouse, REPO, MAIN, JOB_ID).quality.checks
    rows = [(check.table_name, check.passed) for check in checks]
    return with_row_counts(
        create_literal_df(spark, rows, "table_name string, passed boolean"),
        branch_rows=read_star_tables(branch),
        published_rows={name: catalog.read(name) for name in STAR},
    )


AUDITED_TABLES_SQL = f"""
    WITH {sql.star_refresh_ctes()}, {sql.validation_ctes(refreshed=True)}
    SELECT table_name, coalesce(outcome = 'passed', false) AS passed, rows_after AS branch_rows,
        if(passed, rows_after, rows_before) AS published_rows
    FROM merges LEFT JOIN (FROM verdicts WHERE branch = 'main') USING (table_name)"""


def branch_promote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Try to promote 'main' and then 'release'; return curated row counts after each attempt."""
    branches = (MAIN, "release")
    warehouse = stage_star(spark, sf_dir, *branches)

    def attempt_promotion(branch: str) -> DataFrame:
        promotion = promote_branch(warehouse, REPO, branch)
        checks = promotion.report.quality.checks
        rows = [
            (check.table_name, check.passed, promotion.promoted) for check in checks
        ]
        outcomes_df = create_literal_df(
            spark, rows, "table_name string, passed boolean, promoted boolean"
        )
        return with_row_counts(
            outcomes_df, curated_rows=read_star_tables(warehouse.curated)
        )

    return union_with_source(
        {branch: attempt_promotion(branch) for branch in branches}, "branch"
    )


PROMOTIONS_SQL = f"""
    WITH {sql.star_refresh_ctes()}, {sql.validation_ctes(refreshed=True)},
    attempts AS (
        SELECT *, coalesce(outcome = 'passed', false) AS passed,
            bool_and(passed AND NOT blocked) OVER (PARTITION BY branch) AS promoted
        FROM (SELECT *, unnest(['main', 'release']) AS branch FROM merges)
        LEFT JOIN verdicts USING (branch, table_name))
    SELECT branch, table_name, passed, promoted,
        if(bool_or(promoted) OVER (ORDER BY branch), rows_after, rows_before) AS curated_rows
    FROM attempts"""
