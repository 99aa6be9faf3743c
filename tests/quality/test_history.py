from __future__ import annotations

import json
from datetime import datetime

from starkeep.quality import history
from starkeep.quality.check_log import LOG_SCHEMA
from starkeep.quality.suites import ROW_COUNT
from starkeep.sources.literal import create_literal_df
from tests.comparing import assert_rows


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def make_log_entry(
    day_of_month, success="False", branch="main", result="[]", job_id="1"
):
    return job_id, day(day_of_month), "rides", branch, "dim_zone", success, result


def make_row_count_result(row_count, success=True):
    config = {"expectation_type": ROW_COUNT}
    item = {
        "success": success,
        "expectation_config": config,
        "result": {"observed_value": row_count},
    }
    return json.dumps([item])


def report(report_fn, spark, *entries):
    return report_fn(create_literal_df(spark, entries, LOG_SCHEMA)).drop(
        "repo", "table_name"
    )


def test_failure_streak_ends_only_when_all_rows_of_a_check_pass(spark, any_size):
    entries = [
        make_log_entry(1),
        make_log_entry(2, "True"),
        make_log_entry(2, "false"),
        make_log_entry(3, "true"),
        make_log_entry(4),
        make_log_entry(4),
    ]
    expected = [("main", day(1), day(2), 2, day(3)), ("main", day(4), day(4), 1, None)]
    assert_rows(report(history.find_failure_streaks, spark, *entries), expected)
    assert_rows(
        report(history.get_latest_status, spark, *entries),
        [("main", 4, 3, day(4), False, day(3))],
    )


def test_branch_regressions_use_trunk_baseline_as_of_check_time(spark, any_size):
    entries = [
        make_log_entry(2, "True"),
        make_log_entry(3),
        *[make_log_entry(day_of_month, branch="dev") for day_of_month in (1, 2, 4)],
    ]
    expected = [
        ("dev", day(1), None, "no_baseline"),
        ("dev", day(2), day(2), "regression"),
        ("dev", day(4), day(3), "inherited"),
    ]
    assert_rows(report(history.find_branch_regressions, spark, *entries), expected)


def test_row_count_drops_skip_truncated_results_and_non_integer_counts(spark, any_size):
    # The truncated JSON result is synthetic test data.
    results = [
        make_row_count_result(9),
        make_row_count_result(1)[:-2],
        make_row_count_result("1"),
        make_row_count_result(1.5),
        make_row_count_result(8),
        make_row_count_result(8),
    ]
    entries = [
        make_log_entry(day_of_month, result=result)
        for day_of_month, result in enumerate(results, start=1)
    ]
    assert_rows(
        report(history.find_row_count_drops, spark, *entries),
        [("main", day(5), 8, day(1), 9)],
    )


def test_failure_counts_deduplicate_log_rows_but_not_identical_results(spark, any_size):
    failure_kwargs = {"result": make_row_count_result(0, success=False)}
    entries = [
        make_log_entry(1, **failure_kwargs),
        make_log_entry(1, **failure_kwargs),
        make_log_entry(1, job_id="2", **failure_kwargs),
    ]
    entries += [
        make_log_entry(2, branch="dev", **failure_kwargs),
        make_log_entry(3, branch="other", result=make_row_count_result(5)),
    ]
    expected = [(ROW_COUNT, None, 4, 3, 2, day(2), 0)]
    assert_rows(report(history.count_expectation_failures, spark, *entries), expected)
