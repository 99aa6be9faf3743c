"""Evaluate expectations against tables.

Metric computation is separate from evaluation. Metrics are computed once per table for all suites
that reference it: column names and types come from its schema, and all uniqueness checks share one
scan of only the required columns. Evaluation then joins the expectations to this small metric set.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from starkeep.functions.columns import quote_identifiers, total
from starkeep.operators.joins import join_on
from starkeep.operators.union import union_with_missing_columns
from starkeep.operators.value_counts import (
    has_value,
    row_counts,
    cast_value,
    value_counts,
)
from starkeep.quality.suites import (
    COLUMN_EXISTS,
    COLUMN_TYPE,
    ROW_COUNT,
    VALUES_UNIQUE,
    parse_table_suites,
)
from starkeep.sources.literal import create_literal_df

# Possible outcomes of validating a table.
PASSED = "passed"
FAILED = "failed"
ERROR = "error"
NO_SUITE = "no_suite"
BAD_NAME = "bad_name"

# Success condition per expectation type. A missing metric or an unsupported type is a failure.
_SUCCESS_CONDITIONS = {
    COLUMN_EXISTS: "observed_type IS NOT NULL",
    COLUMN_TYPE: "observed_type = type_name",
    VALUES_UNIQUE: "unexpected_count = 0",
    ROW_COUNT: "element_count BETWEEN nvl(min_value, 0) AND nvl(max_value, element_count)",
}

_COUNTS = ("element_count", "missing_count", "unexpected_count")
_MEASURED_COLUMN = (
    f"if(expectation_type = '{ROW_COUNT}', NULL, column_name) AS measured_column"
)


def evaluate(expectations_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add observed metrics and a non-null `success` column to the output of `parse_table_suites`."""
    join_keys = ["table_name", "expectation_type", "measured_column"]
    keyed_expectations_df = expectations_df.selectExpr("*", _MEASURED_COLUMN)
    # Safe to broadcast: there is at most one row per table, expectation type and column.
    metrics_df = broadcast(_compute_metrics(expectations_df, tables))
    cases = " ".join(
        f"WHEN '{expectation_type}' THEN {condition}"
        for expectation_type, condition in _SUCCESS_CONDITIONS.items()
    )
    return (
        join_on(keyed_expectations_df, metrics_df, join_keys, "left", null_safe=True)
        .withColumn("success", expr(f"CASE expectation_type {cases} END <=> true"))
        .drop("measured_column")
    )


def summarize_outcomes(results_df: DataFrame) -> DataFrame:
    """Aggregate the results of `evaluate` to one row per branch and table.

    `outcome` is 'error' for a broken suite, otherwise 'failed' or 'passed'. `evaluated` and `failed`
    count expectations, and `details` is a JSON array of their results for the check log.
    """
    entry = when(col("item_no") > 0, struct("item_no", _result_to_json().alias("json")))
    return (
        results_df.groupBy("branch", "table_name")
        .agg(
            expr("bool_or(status = 'broken') AS broken"),
            expr("int(count_if(item_no > 0)) AS evaluated"),
            expr("int(count_if(item_no > 0 AND NOT success)) AS failed"),
            sort_array(collect_list(entry)).alias("entries"),
        )
        .selectExpr(
            "branch",
            "table_name",
            f"if(broken, '{ERROR}', if(failed > 0, '{FAILED}', '{PASSED}')) AS outcome",
            "evaluated",
            "failed",
            "'[' || array_join(entries.json, ',') || ']' AS details",
        )
    )


def validate_branches(
    suite_files_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's outcome for every branch in the suite files, including 'no_suite'."""
    table_name_col = explode(lit(list(tables))).alias("table_name")
    branch_tables_df = (
        suite_files_df.select("branch").distinct().select("branch", table_name_col)
    )
    outcomes_df = summarize_outcomes(
        evaluate(parse_table_suites(suite_files_df, tables), tables)
    ).drop("details")
    return branch_tables_df.join(outcomes_df, ["branch", "table_name"], "left").fillna(
        {"outcome": NO_SUITE, "evaluated": 0, "failed": 0}
    )


def find_duplicate_values(
    expectations_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each `value` that fails a uniqueness check, as a string, with its count in `copies`."""
    uniqueness_tables = _select_uniqueness_columns(
        _get_required_scans(expectations_df, tables), tables
    )
    if not uniqueness_tables:
        schema = "table_name string, column_name string, value string, copies bigint"
        return create_literal_df(expectations_df.sparkSession, [], schema)
    counts_df = value_counts(uniqueness_tables)
    return counts_df.filter(has_value(counts_df) & (col("count") > 1)).select(
        "table_name",
        "column_name",
        cast_value(counts_df, "string").alias("value"),
        col("count").alias("copies"),
    )


def get_column_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's columns with `observed_type`, the Spark type name without parameters."""
    spark = next(iter(tables.values())).sparkSession
    rows = [
        (name, field.name, type(field.dataType).__name__)
        for name, df in tables.items()
        for field in df.schema
    ]
    return create_literal_df(
        spark, rows, "table_name string, column_name string, observed_type string"
    )


def count_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, nulls and rows with a duplicated value for each table and column."""
    counts_df = value_counts(tables)
    is_not_null = has_value(counts_df)
    count = col("count")
    return counts_df.groupBy("table_name", "column_name").agg(
        total(count).alias("element_count"),
        total(when(~is_not_null, count)).alias("missing_count"),
        total(when(is_not_null & (count > 1), count)).alias("unexpected_count"),
    )


def _compute_metrics(
    expectations_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    required_scans = _get_required_scans(expectations_df, tables)
    metric_dfs = [
        get_column_types(tables).selectExpr(
            "*",
            f"explode(array('{COLUMN_EXISTS}', '{COLUMN_TYPE}')) AS expectation_type",
            *[f"bigint(NULL) AS {name}" for name in _COUNTS],
        )
    ]
    if row_count_tables := {
        name: tables[name]
        for name in tables
        if (name, ROW_COUNT, None) in required_scans
    }:
        row_counts_df = row_counts(row_count_tables).withColumnRenamed(
            "count", "element_count"
        )
        metric_dfs.append(row_counts_df.withColumn("expectation_type", lit(ROW_COUNT)))
    if uniqueness_tables := _select_uniqueness_columns(required_scans, tables):
        metric_dfs.append(
            count_duplicates(uniqueness_tables).withColumn(
                "expectation_type", lit(VALUES_UNIQUE)
            )
        )
    return union_with_missing_columns(metric_dfs).withColumnRenamed(
        "column_name", "measured_column"
    )


def _get_required_scans(
    expectations_df: DataFrame, tables: Mapping[str, DataFrame]
) -> set[tuple]:
    """Collect the (table, expectation type, column) tuples to scan; the schemas bound their count."""
    columns = sorted({column for df in tables.values() for column in df.columns})
    expectation_type = col("expectation_type")
    requires_scan = (expectation_type == ROW_COUNT) | (
        (expectation_type == VALUES_UNIQUE) & col("column_name").isin(columns)
    )
    scans_df = expectations_df.filter(requires_scan).select(
        "table_name", expectation_type, expr(_MEASURED_COLUMN)
    )
    return {tuple(row) for row in scans_df.distinct().collect()}


def _select_uniqueness_columns(
    required_scans: set[tuple], tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Select each table's columns that have uniqueness expectations, omitting tables with none."""
    columns_by_table = {
        name: [
            column
            for column in df.columns
            if (name, VALUES_UNIQUE, column) in required_scans
        ]
        for name, df in tables.items()
    }
    return {
        name: tables[name].selectExpr(*quote_identifiers(columns))
        for name, columns in columns_by_table.items()
        if columns
    }


def _result_to_json() -> Column:
    """Serialize an expectation result to the check log's JSON format, omitting null fields."""
    return expr(f"""to_json(struct(
            success,
            struct(
                expectation_type,
                struct(column_name AS column, type_name AS type_, min_value, max_value) AS kwargs
            ) AS expectation_config,
            struct(
                if(expectation_type = '{ROW_COUNT}', element_count::variant, observed_type::variant)
                    AS observed_value,
                element_count, missing_count, unexpected_count
            ) AS result), map('ignoreNullFields', 'true'))""")
