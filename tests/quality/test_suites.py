from __future__ import annotations

from collections import Counter

import pytest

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
    SUITE_FILES_SCHEMA,
    VALUES_UNIQUE,
    parse_suites,
    suite_file_name,
    parse_table_suites,
)
from starkeep.queries.suites import draft_table_suites
from starkeep.sources.extract import Extract
from starkeep.sources.literal import create_literal_df
from starkeep.sources.scratch import materialize
from tests.building import suite
from tests.comparing import assert_rows, get_physical_plan


@pytest.fixture
def table(spark):
    rows = [(1, "a", None), (2, "a", None), (None, "A", None), (None, "a ", None)]
    return materialize(
        create_literal_df(spark, rows, "id int, `la.bel` string, note string"), "table"
    )


def files(spark, *bodies):
    """Build a DataFrame of `dim_t` suite files, with each body on its own branch."""
    rows = [
        (str(index), suite_file_name("dim_t"), body)
        for index, body in enumerate(bodies)
    ]
    return create_literal_df(spark, rows, SUITE_FILES_SCHEMA)


def make_validation_inputs(df, *expectations):
    return parse_table_suites(
        files(df.sparkSession, suite(*expectations)), ["dim_t"]
    ), {"dim_t": df}


def test_malformed_suite_is_flagged_without_blocking_other_suites(spark):
    # These malformed files are synthetic test data.
    malformed = [
        "",
        "[]",
        "{}",
        '{"expectations": {}}',
        '{"expectations": [1]}',
        suite()[:-1],
    ]
    well_formed = [suite(), suite((ROW_COUNT, {}), ("expect_miracles", {}))]
    parsed_df = parse_suites(files(spark, *malformed, *well_formed)).select(
        "status", "item_no"
    )
    assert_rows(
        parsed_df, [("broken", 0)] * 6 + [("empty", 0), ("ok", 1), ("unknown_type", 2)]
    )


def test_expectations_are_evaluated_independently(table):
    cases = [
        (COLUMN_EXISTS, {"column": "la.bel"}, True),
        (COLUMN_EXISTS, {"column": "ID"}, False),
        (COLUMN_EXISTS, {}, False),
        (COLUMN_TYPE, {"column": "id", "type_": "IntegerType"}, True),
        (COLUMN_TYPE, {"column": "id", "type_": "LongType"}, False),
        (COLUMN_TYPE, {"column": "absent"}, False),
        (VALUES_UNIQUE, {"column": "id"}, True),
        (VALUES_UNIQUE, {"column": "note"}, True),
        (VALUES_UNIQUE, {"column": "la.bel"}, False),
        (VALUES_UNIQUE, {"column": "absent"}, False),
        (ROW_COUNT, {"min_value": 4, "max_value": 4}, True),
        (ROW_COUNT, {"min_value": None, "max_value": 2.5}, True),
        (ROW_COUNT, {"min_value": 5}, False),
        (ROW_COUNT, {"max_value": 3}, False),
        ("expect_miracles", {"column": "id"}, False),
    ]
    results_df = evaluate(*make_validation_inputs(table, *[case[:2] for case in cases]))
    expected = [(item_no, case[2]) for item_no, case in enumerate(cases, start=1)]
    assert_rows(results_df.select("item_no", "success"), expected)


def test_scans_only_columns_with_uniqueness_checks(table):
    schema_checks = [
        (COLUMN_EXISTS, {"column": "note"}),
        (COLUMN_TYPE, {"column": "note"}),
    ]
    assert "FileScan" not in get_physical_plan(
        evaluate(*make_validation_inputs(table, *schema_checks))
    )
    uniqueness_checks = [(VALUES_UNIQUE, {"column": "id"})] * 2
    plan = get_physical_plan(
        evaluate(*make_validation_inputs(table, *schema_checks, *uniqueness_checks))
    )
    assert plan.count("FileScan") == 1 and "ReadSchema: struct<id:int>" in plan


def test_lists_duplicate_values_for_failed_uniqueness_checks(table):
    uniqueness_checks = [(VALUES_UNIQUE, {"column": name}) for name in table.columns]
    assert_rows(
        find_duplicate_values(*make_validation_inputs(table, *uniqueness_checks)),
        [("dim_t", "la.bel", "a", 2)],
    )
    assert_rows(find_duplicate_values(*make_validation_inputs(table)), [])


def test_drafted_suite_detects_missing_rows_and_duplicate_keys(spark):
    suites_df = draft_suites({"dim_t": spark.range(3)}).selectExpr(
        "'main' AS branch", "*"
    )
    invalid_tables = {"dim_t": spark.range(2).selectExpr("0L AS id")}
    failures_df = evaluate(
        parse_table_suites(suites_df, invalid_tables), invalid_tables
    ).filter("NOT success")
    assert_rows(
        failures_df.select("expectation_type"), [(ROW_COUNT,), (VALUES_UNIQUE,)]
    )


def test_every_table_passes_its_drafted_suite(spark, odd_extract):
    suites_df = draft_table_suites(spark, odd_extract).selectExpr(
        "'main' AS branch", "*"
    )
    tables = Extract(spark, odd_extract).read_all(STAR)
    results = validate_branches(materialize(suites_df, "suites"), tables).collect()
    assert Counter(result.outcome for result in results) == {"passed": len(STAR)}
    assert all(
        row.evaluated > 2 * len(tables[row.table_name].columns) for row in results
    )
