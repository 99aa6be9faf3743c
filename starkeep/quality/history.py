"""Analyze check log history: latest status, failing expectations, incidents and regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, struct, when

from starkeep.functions.columns import total
from starkeep.functions.json_text import json_integer, json_is_false, parse_json_objects
from starkeep.operators.running import with_preceding_max
from starkeep.operators.sizing import ensure_parallelism
from starkeep.quality.suites import ROW_COUNT

# The checks of one table on one branch form a time series.
_SERIES_KEY = ("repo", "branch", "table_name")

_RESULT_FIELDS = """
    success variant,
    expectation_config struct<expectation_type string, kwargs struct<column string>>,
    result struct<observed_value variant, unexpected_count variant>"""


def checks(log: DataFrame) -> DataFrame:
    """Return one row per series and timestamp; `passed` is true only if all its log rows passed."""
    return log.groupBy(*_SERIES_KEY, "checked_at").agg(
        expr("bool_and(lower(expectation_success) = 'true') AS passed")
    )


def explode_evaluations(log: DataFrame) -> DataFrame:
    """Explode the log to one row per expectation result, skipping plain text and truncated JSON."""
    passthrough_cols = [name for name in log.columns if name != "expectation_result"]
    parsed_results = parse_json_objects("expectation_result", "$", _RESULT_FIELDS)
    return log.select(*passthrough_cols, inline(parsed_results)).select(
        *passthrough_cols,
        "expectation_config.expectation_type",
        col("expectation_config.kwargs.column").alias("column_name"),
        json_is_false("success").alias("failed"),
        json_integer("result.observed_value").alias("observed_count"),
        json_integer("result.unexpected_count").alias("unexpected_count"),
    )


def get_latest_status(log: DataFrame) -> DataFrame:
    """Return each series' check and failure counts, latest result and last passing timestamp."""
    return (
        checks(log)
        .groupBy(*_SERIES_KEY)
        .agg(
            expr("count(*) AS checks"),
            expr("count_if(NOT passed) AS failures"),
            expr("max(checked_at) AS last_checked_at"),
            expr("max_by(passed, checked_at) AS last_passed"),
            expr("max(checked_at) FILTER (WHERE passed) AS last_pass_at"),
        )
    )


def count_expectation_failures(log: DataFrame) -> DataFrame:
    """Count failures and affected branches for each table, expectation type and column."""
    expectation_key = ("table_name", "expectation_type", "column_name")
    # Group before parsing: results mostly repeat across runs, and parsing costs more than grouping.
    results_df = (
        log.distinct()
        .groupBy(*_SERIES_KEY, "expectation_result")
        .agg(count("*").alias("runs"), F.max("checked_at").alias("last_run_at"))
    )
    branch_stats_df = (
        explode_evaluations(ensure_parallelism(results_df))
        .groupBy(*expectation_key, "repo", "branch")
        .agg(
            expr("sum(runs) AS evaluations"),
            expr("sum(if(failed, runs, 0)) AS failures"),
            expr("max(last_run_at) FILTER (WHERE failed) AS last_failed_at"),
            expr("sum(runs * unexpected_count) AS unexpected_rows"),
        )
    )
    return branch_stats_df.groupBy(*expectation_key).agg(
        F.sum("evaluations").alias("evaluations"),
        F.sum("failures").alias("failures"),
        count("last_failed_at").alias("failing_branches"),
        F.max("last_failed_at").alias("last_failed_at"),
        total("unexpected_rows").alias("unexpected_rows"),
    )


def find_failure_streaks(log: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failed checks, with its recovery time, if any."""
    # Gaps and islands: a streak's failures and the pass that ends it share the same previous pass.
    pass_time = when(col("passed"), col("checked_at"))
    return (
        with_preceding_max(
            checks(log), _SERIES_KEY, ["checked_at"], pass_time, "pass_before"
        )
        .groupBy(*_SERIES_KEY, "pass_before")
        .agg(
            expr("min(checked_at) FILTER (WHERE NOT passed) AS started_at"),
            expr("max(checked_at) FILTER (WHERE NOT passed) AS last_failed_at"),
            expr("count_if(NOT passed) AS checks"),
            F.max(pass_time).alias("recovered_at"),
        )
        .filter("checks > 0")
        .drop("pass_before")
    )


def find_row_count_drops(log: DataFrame) -> DataFrame:
    """Find row count drops between consecutive checks, which are unexpected as merges never delete."""
    counts_df = (
        explode_evaluations(ensure_parallelism(log))
        .filter(f"expectation_type = '{ROW_COUNT}' AND observed_count IS NOT NULL")
        .groupBy(*_SERIES_KEY, "checked_at")
        .agg(F.max("observed_count").alias("row_count"))
    )
    timestamped_count = expr(
        "struct(checked_at AS previous_at, row_count AS previous_count)"
    )
    return (
        with_preceding_max(
            counts_df, _SERIES_KEY, ["checked_at"], timestamped_count, "previous"
        )
        .select(*counts_df.columns, "previous.*")
        .filter("row_count < previous_count")
    )


def find_branch_regressions(log: DataFrame, trunk: str = "main") -> DataFrame:
    """Compare each failed non-trunk check with the table's status on the trunk as of that time.

    The `verdict` is 'regression' if the trunk passed, 'inherited' if it also failed, and
    'no_baseline' if it hadn't been checked yet.
    """
    timeline_df = checks(log).withColumn("off_trunk", col("branch") != trunk)
    baseline = when(~col("off_trunk"), struct("checked_at", "passed"))
    return (
        with_preceding_max(
            timeline_df.filter("NOT (off_trunk AND passed)"),
            ["repo", "table_name"],
            ["checked_at", "off_trunk", "branch"],
            baseline,
            "baseline",
        )
        .filter("off_trunk")
        .selectExpr(
            *_SERIES_KEY,
            "checked_at",
            "baseline.checked_at AS main_checked_at",
            """CASE baseline.passed WHEN true THEN 'regression' WHEN false THEN 'inherited'
               ELSE 'no_baseline' END AS verdict""",
        )
    )
