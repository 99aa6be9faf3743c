"""Compute exact column profiles and generate expectation suites from table data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, length, when
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from starkeep.functions.columns import finite_or_null, total
from starkeep.operators.value_counts import has_value, cast_value, value_counts
from starkeep.quality.expectations import get_column_types, count_duplicates
from starkeep.quality.suites import (
    COLUMN_EXISTS,
    COLUMN_TYPE,
    ROW_COUNT,
    SUITE_SUFFIX,
    VALUES_UNIQUE,
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count, distinct count, top value frequency and range per table and column.

    Numeric columns report their finite min and max, timestamp columns their min and max, and
    string columns their maximum length. Each table is scanned once.
    """
    counts = value_counts(tables)
    is_not_null = has_value(counts)
    count = col("count")
    numeric_value = finite_or_null(cast_value(counts, "double", NumericType))
    timestamp_value = cast_value(
        counts, "timestamp_ntz", TimestampNTZType, TimestampType
    )
    return counts.groupBy("table_name", "column_name").agg(
        total(count).alias("row_count"),
        total(when(~is_not_null, count)).alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        F.max(when(is_not_null, count).otherwise(0)).alias("top_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min(timestamp_value).alias("min_time"),
        F.max(timestamp_value).alias("max_time"),
        F.max(length(cast_value(counts, "string", StringType))).alias("max_length"),
    )


def draft_suites(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Generate an initial suite (`file_name`, `body`) for each table that its current data passes.

    The suite asserts every column's name and type, and uniqueness for columns that are currently
    non-null and unique. It uses the current row count as the minimum, since merges never delete.
    """

    def build_expectation_sql(expectation_type: str, kwargs_sql: str) -> str:
        return f"to_json(struct('{expectation_type}' AS expectation_type, struct({kwargs_sql}) AS kwargs))"

    column_kwarg = "column_name AS column"
    is_key = "element_count > 1 AND missing_count = 0 AND unexpected_count = 0"
    expectations_sql = f"""concat_ws(',',
        {build_expectation_sql(COLUMN_EXISTS, column_kwarg)},
        {build_expectation_sql(COLUMN_TYPE, f"{column_kwarg}, observed_type AS type_")},
        if({is_key}, {build_expectation_sql(VALUES_UNIQUE, column_kwarg)}, NULL))"""
    body_sql = f"""concat(
        '{{"expectations":[', {build_expectation_sql(ROW_COUNT, "max(element_count) AS min_value")}, ',',
        array_join(sort_array(collect_list({expectations_sql})), ','), ']}}')"""
    return (
        count_duplicates(tables)
        .join(get_column_types(tables), ["table_name", "column_name"])
        .groupBy(expr(f"lower(table_name) || '{SUITE_SUFFIX}' AS file_name"))
        .agg(expr(body_sql).alias("body"))
    )
