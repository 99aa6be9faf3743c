from __future__ import annotations

import pytest

from starkeep.cli import main
from starkeep.model import DIM_ZONE, DIMENSIONS, FACT_TRIPS, STAR
from starkeep.quality.check_log import CheckLog
from starkeep.queries.fact import REFRESHED_TRIPS_SQL
from starkeep.queries.reports import TOP_ROUTES_SQL
from starkeep.queries.streams import TRIP_VERSIONS_SQL
from tests.building import (
    seed_dimension,
    seed_star_schema,
    seed_trips,
    write_dimension_feed,
    write_trip_feeds,
    make_trip,
)
from tests.comparing import assert_matches_sql, assert_rows


def test_extract_is_loaded_branched_refreshed_and_published(
    spark, warehouse, usual_extract
):
    branch_args = [warehouse.root, "--repo", "rides", "--branch", "main"]
    assert main(["load", warehouse.root, usual_extract]) == 0
    assert main(["branch", *branch_args]) == 0
    assert main(["refresh", *branch_args, "--job-id", "nightly"]) == 0
    assert (
        main(["check", *branch_args, "--job-id", "nightly", "--tables", "dim_zone"])
        == 0
    )

    published_df = spark.table("data_quality_rides_main.fact_trips")
    assert_matches_sql(published_df, usual_extract, REFRESHED_TRIPS_SQL)
    log_df = CheckLog(warehouse).table().read().filter("job_id = 'nightly'")
    assert_rows(log_df.select("table_name"), [(name,) for name in (*STAR, "dim_zone")])


def test_serving_and_maintenance_commands_succeed(spark, warehouse):
    seed_star_schema(warehouse)
    branch_args = ["--repo", "rides", "--branch", "main"]
    commands = [
        ["branch", *branch_args],
        ["refresh", *branch_args],
        ["merge-back", *branch_args],
    ]
    commands += [
        ["history"],
        ["compact"],
        ["serve"],
        ["serve-log"],
        ["archive-log", "2999-01-01"],
    ]
    for name, *arguments in commands:
        assert main([name, warehouse.root, *arguments]) == 0
    assert spark.table("curated.fact_trips").count() == 2
    assert spark.table("default.data_quality_results").count() == len(STAR)


def test_failed_job_exits_with_code_1_and_logs_error(warehouse, caplog):
    seed_star_schema(warehouse)
    write_dimension_feed(warehouse, DIM_ZONE, [(1, "one"), (1, "other")])
    assert main(["refresh", warehouse.root]) == 1
    assert "dim_zone: 2 feed rows match the stored key location_id=1" in caplog.text
    assert main(["refresh-table", warehouse.root, "dim_zone"]) == 1
    assert main(["refresh", warehouse.root, "--repo", "rides"]) == 1


@pytest.mark.parametrize(
    "command",
    [
        "refresh-table fact_trips --null-safe",
        "refresh-incremental",
        "refresh-with-quarantine",
        "refresh-with-changes",
        "refresh-with-summary",
        "backfill 2024-03",
    ],
)
def test_each_refresh_command_updates_fact_table(warehouse, command):
    seed_trips(warehouse, [make_trip(month=1)], [make_trip(month=3)])
    seed_dimension(warehouse, DIM_ZONE, [(1, "a")], [(2, "b")])
    name, *arguments = command.split()
    assert main(["partition", warehouse.root, "month"]) == 0
    assert main([name, warehouse.root, *arguments]) == 0
    assert_rows(
        warehouse.curated.table(FACT_TRIPS.name).read(),
        [make_trip(month=1), make_trip(month=3)],
    )


def test_branch_promotion_requires_suites_and_can_be_rolled_back(warehouse, capsys):
    seed_star_schema(warehouse)
    branch_args = [warehouse.root, "--repo", "rides", "--branch", "main"]
    assert main(["status", warehouse.root]) == 0
    original_commit = capsys.readouterr().out.split()[1]

    commands = ("branch", "promote", "draft-suites")
    assert [main([command, *branch_args]) for command in commands] == [0, 1, 0]
    # The first attempt already merged the feeds; clear them to avoid reinserting null-key rows.
    write_trip_feeds(warehouse)
    for dimension in DIMENSIONS:
        write_dimension_feed(warehouse, dimension, [])
    assert main(["promote", *branch_args]) == 0
    assert warehouse.curated.table(FACT_TRIPS.name).read().count() == 2

    assert main(["roll-back", warehouse.root, original_commit]) == 0
    assert_rows(warehouse.curated.table(FACT_TRIPS.name).read(), [make_trip(1)])


def test_status_lists_tables_created_by_other_commands(warehouse, capsys):
    seed_star_schema(warehouse)
    for command in (
        "repair-duplicates",
        "infer-zones",
        "replay-loads",
        "flatten",
        "learn",
    ):
        assert main([command, warehouse.root]) == 0
    assert main(["status", warehouse.root]) == 0
    status = capsys.readouterr().out
    for name in (
        "removed_trip_copies",
        "fact_trips_rebuilt",
        "trip_details",
        "tariffs",
    ):
        assert f"/{name}: version" in status


def test_query_command_writes_builtin_query_results(spark, usual_extract, tmp_path):
    output_path = str(tmp_path / "routes")
    assert (
        main(
            [
                "query",
                "reports.top_routes_per_zone",
                usual_extract,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(output_path), usual_extract, TOP_ROUTES_SQL)
    with pytest.raises(SystemExit):
        main(["query", "reports.unheard_of", usual_extract])
