from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from starkeep.model import STAR
from starkeep.plans.branches import create_branch
from starkeep.plans.quality_run import PublishMode, run_quality
from starkeep.quality.check_log import ENTRY, LOG_SCHEMA, CheckLog
from starkeep.sources.catalog import Schema
from starkeep.sources.literal import create_literal_df
from tests.building import seed_star_schema
from tests.comparing import assert_rows

CUTOFF = datetime(2024, 4, 1)


def make_log_entry(month, table_name="dim_zone", branch="main", job_id="1"):
    return job_id, datetime(2024, month, 1), "rides", branch, table_name, "True", "[]"


EXPIRED_ENTRIES = [
    make_log_entry(1),
    make_log_entry(1),
    make_log_entry(3),
    make_log_entry(1, "dim_mode"),
]
RETAINED_ENTRIES = [
    make_log_entry(4),
    make_log_entry(5),
    make_log_entry(2, "dim_mode"),
    make_log_entry(2, "dim_mode"),
    make_log_entry(1, branch="Main"),
]


@pytest.fixture
def log(spark, warehouse):
    log = CheckLog(warehouse)
    for rows in (EXPIRED_ENTRIES, RETAINED_ENTRIES):
        log.append(create_literal_df(spark, rows, LOG_SCHEMA))
    return log


def test_many_appends_avoid_rewrites_and_log_can_be_filtered_by_run(
    spark, warehouse, log
):
    entries_df = create_literal_df(
        spark, [make_log_entry(6, job_id=str(n)) for n in range(100)], LOG_SCHEMA
    )
    expected_folders = list(log.table().version.folders)
    for entry, written in log.write_entries(
        entries_df.withColumn(ENTRY, col("job_id"))
    ).items():
        log.append_entry(entry, written)
        expected_folders += written.folders
    assert list(log.table().version.folders) == expected_folders

    seed_star_schema(warehouse)
    create_branch(warehouse, "rides", "main")
    run_quality(
        warehouse,
        "rides",
        "main",
        job_id="7",
        started_at=CUTOFF,
        publish=PublishMode.NEVER,
    )
    assert log.of_run("7", CUTOFF, "rides", "main").count() == len(STAR)


def test_archive_is_idempotent_and_retains_latest_check_per_table(log):
    for _ in range(2):
        log.archive(CUTOFF)
        assert_rows(log.table().read(), RETAINED_ENTRIES)
        assert_rows(log.archive_table().read(), EXPIRED_ENTRIES)
    assert len(log.table().read().inputFiles()) == 1
    log.archive(datetime(2025, 1, 1))
    assert_rows(log.archive_table().read(), [*EXPIRED_ENTRIES, make_log_entry(4)])


def test_served_log_reflects_appends_and_archiving(spark, warehouse):
    CheckLog(warehouse).serve("quality.checks")
    assert_rows(spark.table("quality.checks"), [])
    for rows, expected in (
        (EXPIRED_ENTRIES, EXPIRED_ENTRIES),
        (RETAINED_ENTRIES, EXPIRED_ENTRIES + RETAINED_ENTRIES),
    ):
        CheckLog(warehouse).append(create_literal_df(spark, rows, LOG_SCHEMA))
        assert_rows(spark.table("quality.checks"), expected)
    CheckLog(warehouse).archive(CUTOFF)
    assert_rows(spark.table("quality.checks"), RETAINED_ENTRIES)


def test_serve_name_conflict_preserves_existing_table_and_allows_later_appends(
    spark, warehouse, log
):
    name = f"{Schema(warehouse, 'occupied').schema}.checks"
    spark.range(1).write.saveAsTable(name)
    with pytest.raises(AnalysisException):
        log.serve(name)
    log.append(create_literal_df(spark, EXPIRED_ENTRIES, LOG_SCHEMA))
    assert_rows(spark.table(name), [(0,)])
