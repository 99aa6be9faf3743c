"""Write to the check log and query its history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starkeep.functions.clock import timestamp_ntz_literal
from starkeep.operators.union import union_with_source
from starkeep.plans.loading import load_check_log
from starkeep.quality import history
from starkeep.quality.check_log import CHECK_LOG, CheckLog, log_results
from starkeep.queries.staging import create_empty_warehouse
from starkeep.sources.extract import Extract

_CHECKS_SQL = """(
    SELECT repo, branch, table_name, checked_at,
        count(*) FILTER (expectation_success NOT ILIKE 'true') = 0 AS passed
    FROM check_log GROUP BY ALL)"""

_EVALUATIONS_SQL = """(
    SELECT *, unnest(items) AS item
    FROM (SELECT *, json_extract(
              if(json_valid(expectation_result), expectation_result, '0'), '$[*]') AS items
          FROM (SELECT DISTINCT * FROM check_log))
    WHERE len([1 FOR e IN items IF json_type(e) <> 'OBJECT']) = 0)"""


def append_check_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append two batches to a new log (before April 2024, then the rest) and read it back."""
    warehouse = create_empty_warehouse(spark)
    results = Extract(spark, sf_dir).read(CHECK_LOG)
    before_cutoff = col("checked_at") < timestamp_ntz_literal("2024-04-01")
    log_results(warehouse, results.filter(before_cutoff), CHECK_LOG)
    log_results(warehouse, results.filter(~before_cutoff.eqNullSafe(True)), CHECK_LOG)
    return CheckLog(warehouse).table().read()


WHOLE_LOG_SQL = "SELECT * FROM check_log"


def archive_check_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive checks before April 2024 and return all rows, with `kept_in` naming their table."""
    warehouse = create_empty_warehouse(spark)
    columns = load_check_log(warehouse, Extract(spark, sf_dir)).version.schema.names
    log = CheckLog(warehouse)
    log.archive(datetime(2024, 4, 1))
    tables = {"log": log.table().read(), "archive": log.archive_table().read()}
    return union_with_source(tables, "kept_in").select(*columns, "kept_in")


ARCHIVED_LOG_SQL = """
    SELECT *, if(checked_at < TIMESTAMP '2024-04-01'
                 AND checked_at < max(checked_at) OVER (PARTITION BY repo, branch, table_name),
                 'archive', 'log') AS kept_in
    FROM check_log"""


def log_latest_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest status and failure count for each table on each branch."""
    return history.get_latest_status(Extract(spark, sf_dir).read(CHECK_LOG))


LATEST_STATUS_SQL = f"""
    SELECT repo, branch, table_name, count(*) AS checks, count(*) FILTER (NOT passed) AS failures,
        max(checked_at) AS last_checked_at, last(passed ORDER BY checked_at) AS last_passed,
        max(if(passed, checked_at, NULL)) AS last_pass_at
    FROM {_CHECKS_SQL} GROUP BY ALL"""


def log_expectation_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count evaluations, failures and failing branches for each expectation."""
    return history.count_expectation_failures(Extract(spark, sf_dir).read(CHECK_LOG))


EXPECTATION_FAILURES_SQL = f"""
    SELECT table_name, item ->> '$.expectation_config.expectation_type' AS expectation_type,
        item ->> '$.expectation_config.kwargs.column' AS column_name,
        count(*) AS evaluations, count(*) FILTER (failed) AS failures,
        count(DISTINCT (repo, branch)) FILTER (failed) AS failing_branches,
        max(checked_at) FILTER (failed) AS last_failed_at,
        CAST(coalesce(sum(TRY_CAST(item ->> '$.result.unexpected_count' AS BIGINT))
            FILTER (json_type(item, '$.result.unexpected_count') LIKE '%BIGINT'), 0) AS BIGINT)
            AS unexpected_rows
    FROM (SELECT *, CAST(item -> 'success' AS VARCHAR) = 'false' AS failed FROM {_EVALUATIONS_SQL})
    GROUP BY ALL"""


def log_failure_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group consecutive failed checks into incidents, each with its recovery time."""
    return history.find_failure_streaks(Extract(spark, sf_dir).read(CHECK_LOG))


FAILURE_STREAKS_SQL = f"""
    SELECT f.repo, f.branch, f.table_name, min(f.checked_at) AS started_at,
        max(f.checked_at) AS last_failed_at, count(*) AS checks, p.checked_at AS recovered_at
    FROM (FROM {_CHECKS_SQL} WHERE NOT passed) f
    ASOF LEFT JOIN (FROM {_CHECKS_SQL} WHERE passed) p
        ON f.repo = p.repo AND f.branch = p.branch AND f.table_name = p.table_name
        AND f.checked_at < p.checked_at
    GROUP BY ALL"""


def log_row_count_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the checks at which a table's row count decreased."""
    return history.find_row_count_drops(Extract(spark, sf_dir).read(CHECK_LOG))


ROW_COUNT_DROPS_SQL = f"""
    SELECT *, lag(checked_at) OVER series AS previous_at,
        lag(row_count) OVER series AS previous_count
    FROM (
        SELECT repo, branch, table_name, checked_at,
            max(TRY_CAST(item ->> '$.result.observed_value' AS BIGINT)) AS row_count
        FROM {_EVALUATIONS_SQL}
        WHERE json_type(item, '$.result.observed_value') LIKE '%BIGINT'
          AND (item ->> '$.expectation_config.expectation_type')
              = 'expect_table_row_count_to_be_between'
        GROUP BY ALL)
    WINDOW series AS (PARTITION BY repo, branch, table_name ORDER BY checked_at)
    QUALIFY row_count < previous_count"""


def log_branch_regressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each branch failure is a regression or was inherited from the main branch."""
    return history.find_branch_regressions(Extract(spark, sf_dir).read(CHECK_LOG))


BRANCH_REGRESSIONS_SQL = f"""
    SELECT b.repo, b.branch, b.table_name, b.checked_at, m.checked_at AS main_checked_at,
        CASE WHEN m.passed THEN 'regression' WHEN NOT m.passed THEN 'inherited'
             ELSE 'no_baseline' END AS verdict
    FROM (FROM {_CHECKS_SQL} WHERE branch <> 'main' AND NOT passed) b
    ASOF LEFT JOIN (FROM {_CHECKS_SQL} WHERE branch = 'main') m
        ON b.repo = m.repo AND b.table_name = m.table_name AND b.checked_at >= m.checked_at"""
