from __future__ import annotations

import json
from datetime import datetime

import pytest

from starkeep.model import STAR
from starkeep.plans.quality_run import run_quality, select_tables, write_missing_suites
from starkeep.plans.run import Run
from starkeep.quality.suites import COLUMN_EXISTS, ROW_COUNT, VALUES_UNIQUE
from starkeep.queries.runs import quality_run_all
from starkeep.queries.suites import BRANCH_VERDICTS_SQL
from tests.building import suite
from tests.comparing import run_sql

SPECIAL_CHARS_NAME = 'rider\'s "note"\\\n'
PASSING_SUITE = suite((VALUES_UNIQUE, {"column": "id"}))
FAILING_SUITE = suite(
    (COLUMN_EXISTS, {"column": SPECIAL_CHARS_NAME}), (ROW_COUNT, {"max_value": 3})
)


def test_select_tables_accepts_comma_separated_names_or_all():
    assert select_tables("dim_zone, fact_trips,,dim_zone") == ["dim_zone", "fact_trips"]
    assert select_tables("dim_zone,All") == list(STAR)


def test_missing_job_id_defaults_to_start_time():
    run = Run.start("", datetime(2024, 8, 1, 2, 3, 4, 56))
    assert (run.job_id, run.checked_at) == (
        "20240801020304000056",
        datetime(2024, 8, 1, 2, 3, 4),
    )


@pytest.mark.parametrize("extract", ["usual_extract", "empty_extract"])
def test_quality_run_all_logs_results_matching_reference_sql(spark, request, extract):
    extract_dir = request.getfixturevalue(extract)
    expected_results = run_sql(
        extract_dir, f"FROM ({BRANCH_VERDICTS_SQL}) WHERE branch = 'main'"
    ).to_pylist()
    logs_by_table = {
        row.table_name: row for row in quality_run_all(spark, extract_dir).collect()
    }
    assert set(logs_by_table) == set(STAR)
    for expected in expected_results:
        row = logs_by_table[expected["table_name"]]
        success_flags = [
            result["success"] for result in json.loads(row.expectation_result)
        ]
        assert (row.job_id, row.checked_at) == ("7001", datetime(2024, 8, 1))
        assert row.expectation_success == str(expected["outcome"] == "passed")
        assert (len(success_flags), success_flags.count(False)) == (
            expected["evaluated"],
            expected["failed"],
        )
