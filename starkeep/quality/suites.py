"""Parse expectation suites (one JSON file per table and branch) into one row per expectation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from starkeep.functions.json_text import json_integer, parse_json_objects
from starkeep.sources.literal import create_literal_df

# Suite file format: the file name suffix and the supported expectation types.
SUITE_SUFFIX = ".data.expectations.json"
COLUMN_EXISTS = "expect_column_to_exist"
COLUMN_TYPE = "expect_column_values_to_be_of_type"
VALUES_UNIQUE = "expect_column_values_to_be_unique"
ROW_COUNT = "expect_table_row_count_to_be_between"
EXPECTATION_TYPES = (COLUMN_EXISTS, COLUMN_TYPE, VALUES_UNIQUE, ROW_COUNT)

SUITE_FILES_SCHEMA = "branch string, file_name string, body string"

_EXPECTATION_FIELDS = """
    expectation_type string,
    kwargs struct<column string, type_ string, min_value variant, max_value variant>"""


def suite_file_name(table_name: str) -> str:
    """Return the file name of a table's suite within a branch directory."""
    return table_name.lower() + SUITE_SUFFIX


def parse_suites(files: DataFrame) -> DataFrame:
    """Parse the suites in `files` (branch, file_name, body) into one row per expectation.

    `item_no` is 1-based and `status` is 'ok' or 'unknown_type'. A suite without expectations
    yields a single row with `item_no` 0 and status 'empty', or 'broken' if it can't be parsed.
    """
    expectations = parse_json_objects("body", "$.expectations", _EXPECTATION_FIELDS)
    status = (
        when(col("items").isNull(), "broken")
        .when(col("item").isNull(), "empty")
        .when(col("item.expectation_type").isin(*EXPECTATION_TYPES), "ok")
        .otherwise("unknown_type")
    )
    return (
        files.filter(col("file_name").endswith(SUITE_SUFFIX))
        .select("branch", "file_name", expectations.alias("items"))
        .selectExpr("*", "posexplode_outer(items) AS (place, item)")
        .select(
            "branch",
            "file_name",
            expr("coalesce(place + 1, 0) AS item_no"),
            status.alias("status"),
            "item.expectation_type",
            col("item.kwargs.column").alias("column_name"),
            col("item.kwargs.type_").alias("type_name"),
            json_integer("item.kwargs.min_value").alias("min_value"),
            json_integer("item.kwargs.max_value").alias("max_value"),
        )
    )


def parse_table_suites(files: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """Parse the given tables' suites and add `table_name`. File names must match exactly."""
    lookup_rows = [(suite_file_name(name), name) for name in table_names]
    table_lookup = create_literal_df(
        files.sparkSession, lookup_rows, "file_name string, table_name string"
    )
    return parse_suites(files).join(table_lookup, "file_name").drop("file_name")
