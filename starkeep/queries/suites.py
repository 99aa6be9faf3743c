"""Load every branch's expectation suites and validate the stored tables against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starkeep.model import STAR
from starkeep.quality.expectations import (
    evaluate,
    find_duplicate_values,
    validate_branches,
)
from starkeep.quality.profile import draft_suites
from starkeep.quality.suites import (
    COLUMN_EXISTS,
    COLUMN_TYPE,
    ROW_COUNT,
    VALUES_UNIQUE,
    parse_suites,
    parse_table_suites,
)
from starkeep.queries import sql_parts as sql
from starkeep.sources.extract import SUITES_FILE, Extract


def _load_inputs(
    spark: SparkSession, extract_dir: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load the suite files and the six stored tables."""
    tables = Extract(spark, extract_dir).read_all([*STAR, SUITES_FILE])
    return tables.pop(SUITES_FILE), tables


def _expectation_results(
    spark: SparkSession, extract_dir: str, expectation_type: str, *columns: str
) -> DataFrame:
    """Evaluate all expectations of one type, computing only the metrics that type needs."""
    suite_files, tables = _load_inputs(spark, extract_dir)
    results = evaluate(
        parse_table_suites(suite_files, tables).filter(
            col("expectation_type") == expectation_type
        ),
        tables,
    )
    return results.selectExpr("branch", "table_name", "item_no", *columns, "success")


def _expectation_results_sql(expectation_type: str, columns: str) -> str:
    return f"""
        WITH {sql.validation_ctes()}
        SELECT branch, table_name, item_no, {columns}, success
        FROM results WHERE expectation_type = '{expectation_type}'"""


def load_suites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse all suite files into typed expectations, flagging malformed and empty files."""
    return parse_suites(Extract(spark, sf_dir).read("check_suites"))


SUITE_ITEMS_SQL = f"WITH {sql.SUITE_ITEMS} SELECT * FROM suite_items"


def expect_column_exists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each expected column exists, using an exact name match."""
    return _expectation_results(spark, sf_dir, COLUMN_EXISTS, "column_name")


EXISTENCE_RESULTS_SQL = _expectation_results_sql(COLUMN_EXISTS, "column_name")


def expect_column_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each expected column type with the observed type."""
    columns = ("column_name", "type_name AS expected_type", "observed_type")
    return _expectation_results(spark, sf_dir, COLUMN_TYPE, *columns)


TYPE_RESULTS_SQL = _expectation_results_sql(
    COLUMN_TYPE, "column_name, type_name AS expected_type, observed_type"
)


def expect_values_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the nulls and duplicates in each column that is expected to be unique."""
    columns = ("column_name", "element_count", "missing_count", "unexpected_count")
    return _expectation_results(spark, sf_dir, VALUES_UNIQUE, *columns)


UNIQUENESS_RESULTS_SQL = _expectation_results_sql(
    VALUES_UNIQUE, "column_name, element_count, missing_count, unexpected_count"
)


def expect_row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each expected row count range with the table's observed row count."""
    return _expectation_results(
        spark, sf_dir, ROW_COUNT, "min_value", "max_value", "element_count AS observed"
    )


ROW_COUNT_RESULTS_SQL = _expectation_results_sql(
    ROW_COUNT, "min_value, max_value, row_count AS observed"
)


def validate_branch_suites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one outcome per branch and stored table, scanning each table once for all branches."""
    return validate_branches(*_load_inputs(spark, sf_dir))


BRANCH_VERDICTS_SQL = f"""
    WITH {sql.validation_ctes()}
    SELECT branch, table_name, coalesce(outcome, 'no_suite') AS outcome,
        coalesce(evaluated, 0) AS evaluated, coalesce(failed, 0) AS failed
    FROM (SELECT DISTINCT branch, unnest({list(STAR)}) AS table_name FROM check_suites)
    LEFT JOIN verdicts USING (branch, table_name)"""


def list_duplicate_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the values that fail any branch's uniqueness expectations, with counts in `copies`."""
    suite_files, tables = _load_inputs(spark, sf_dir)
    return find_duplicate_values(parse_table_suites(suite_files, tables), tables)


def draft_table_suites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each stored table and generate a draft suite file for manual editing."""
    return draft_suites(Extract(spark, sf_dir).read_all(STAR))
