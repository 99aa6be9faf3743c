from __future__ import annotations

import pytest

from starkeep.errors import RunFailed, RunInProgress
from starkeep.model import DIM_ZONE, DIMENSIONS, FACT_TRIPS, STAR, StarTable
from starkeep.operators.merge import MergeRule
from starkeep.operators.value_counts import row_counts
from starkeep.plans.branches import create_branch
from starkeep.plans.run import COMMITTED, LOGGED, PUBLISHED, WRITTEN
from starkeep.plans.star import MERGED, REFUSED, SKIPPED, MergeTask, refresh_star
from starkeep.quality.check_log import CheckLog
from starkeep.sources.literal import create_literal_df
from starkeep.sources.warehouse import Warehouse
from tests.building import SimulatedFailure, seed_star_schema, write_dimension_feed
from tests.comparing import assert_rows


@pytest.fixture
def branch(warehouse):
    seed_star_schema(warehouse)
    return create_branch(warehouse, "rides", "main")


def collect_row_counts(namespace):
    tables = {name: table.read() for name, table in namespace.tables(STAR).items()}
    return dict(row_counts(tables).collect())


def test_refresh_runs_dimensions_then_fact_then_quality_checks(warehouse, branch):
    steps = []
    report = refresh_star(
        warehouse, "rides", "main", progress=lambda *step: steps.append(step)
    )
    assert {name for _, name in steps[:10]} == {
        dimension.name for dimension in DIMENSIONS
    }
    assert steps[10:12] == [(WRITTEN, FACT_TRIPS.name), (COMMITTED, FACT_TRIPS.name)]
    assert steps[12:] == [(step, name) for name in STAR for step in (LOGGED, PUBLISHED)]
    assert report.merges == [
        MergeTask(name, MERGED, inserted=1, updated=1) for name in STAR
    ]
    assert collect_row_counts(branch) == dict.fromkeys(STAR, 2)
    assert collect_row_counts(warehouse.curated) == dict.fromkeys(STAR, 1)


def test_run_without_repo_locks_curated_zone_and_skips_quality_checks(
    warehouse, branch
):
    def assert_concurrent_run_rejected(step, table_name):
        with pytest.raises(RunInProgress):
            refresh_star(warehouse)

    assert (
        refresh_star(warehouse, progress=assert_concurrent_run_rejected).quality is None
    )
    assert collect_row_counts(warehouse.curated) == dict.fromkeys(STAR, 2)
    assert CheckLog(warehouse).table().read().isEmpty()


def test_rejected_dimension_merge_blocks_downstream_tasks_until_feed_is_fixed(
    warehouse, branch
):
    write_dimension_feed(warehouse, DIM_ZONE, [(1, "one"), (1, "other")])
    report = refresh_star(warehouse, "rides", "main")
    assert [task.status for task in report.merges] == [MERGED] * 4 + [REFUSED, SKIPPED]
    assert report.quality is None
    assert collect_row_counts(branch) == {
        **dict.fromkeys(STAR, 2),
        DIM_ZONE.name: 1,
        FACT_TRIPS.name: 1,
    }
    with pytest.raises(RunFailed, match="dim_zone: 2 feed rows"):
        report.raise_if_failed()

    write_dimension_feed(warehouse, DIM_ZONE, [(2, "two")])
    refresh_star(warehouse, "rides", "main", resume=True).raise_if_failed()
    assert collect_row_counts(branch) == dict.fromkeys(STAR, 2)


def test_resume_after_failure_at_each_step_type_applies_steps_exactly_once(
    spark, warehouse, branch
):
    failure_points = {
        (step, name)
        for step in (WRITTEN, COMMITTED)
        for name in ("dim_mode", "fact_trips")
    }
    failure_points |= {(LOGGED, "dim_rate_code"), (PUBLISHED, "dim_zone")}

    def fail_once(*step):
        if step in failure_points:
            failure_points.remove(step)
            raise SimulatedFailure

    for attempt in range(len(failure_points)):
        with pytest.raises(SimulatedFailure):
            reopened = Warehouse(spark, warehouse.root)
            refresh_star(
                reopened, "rides", "main", "42", resume=attempt > 0, progress=fail_once
            )
    report = refresh_star(warehouse, "rides", "main", resume=True)

    assert collect_row_counts(branch) == dict.fromkeys(STAR, 2)
    assert list(report.quality.published) == list(STAR)
    log_df = CheckLog(warehouse).table().read(["job_id", "table_name"])
    assert_rows(log_df, [("42", name) for name in STAR])


def test_resume_fails_without_previous_run(warehouse):
    with pytest.raises(RunFailed, match="no run to resume"):
        refresh_star(warehouse, resume=True)


def test_refreshes_custom_star_schema(spark, warehouse):
    rule = MergeRule(key=("ID",), compared=("Value",))
    star = {
        name: StarTable(name, (f"{name}Feed",), rule) for name in ("FacSale", "DimShop")
    }
    target_df, source_df = (
        create_literal_df(spark, [(1, value)], "ID int, Value int") for value in (1, 2)
    )
    for spec in star.values():
        warehouse.branch("shops", "main").save(spec.name, target_df, spec.kind)
        warehouse.standardized.save(spec.feeds[0], source_df, spec.kind)
    report = refresh_star(warehouse, "shops", "main", star=star)
    assert [task.table_name for task in report.merges] == ["DimShop", "FacSale"]
    assert_rows(spark.table("data_quality_shops_main.FacSale"), [(1, 2)])


def test_active_run_cannot_be_resumed(warehouse, branch):
    def assert_resume_rejected(step, table_name):
        with pytest.raises(RunInProgress):
            refresh_star(warehouse, "rides", "main", resume=True)

    refresh_star(warehouse, "rides", "main", progress=assert_resume_rejected)
    assert CheckLog(warehouse).table().read().count() == len(STAR)


@pytest.mark.parametrize("moment", [(COMMITTED, FACT_TRIPS.name), (LOGGED, "dim_mode")])
def test_original_run_stops_logging_and_publishing_after_takeover(
    warehouse, branch, moment
):
    steps = []

    def take_over(*step):
        steps.append(step)
        if step == moment:
            refresh_star(warehouse, "rides", "main", resume=True, take_over=True)

    with pytest.raises(RunInProgress):
        refresh_star(warehouse, "rides", "main", progress=take_over)
    assert steps[-1] == moment
    assert_rows(
        CheckLog(warehouse).table().read("table_name"), [(name,) for name in STAR]
    )
