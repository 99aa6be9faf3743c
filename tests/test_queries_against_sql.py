"""Verify each built-in query against its DuckDB reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from starkeep.queries import (
    branches,
    check_log,
    dimensions,
    fact,
    feeds,
    models,
    monitoring,
    reports,
    runs,
    serving,
    streams,
    suites,
)
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.conftest import LARGE_TABLE_SETTINGS

SQL_BY_QUERY = {
    dimensions.dim_mode_refresh: dimensions.REFRESHED_MODES_SQL,
    dimensions.dim_payment_type_refresh: dimensions.REFRESHED_PAYMENT_TYPES_SQL,
    dimensions.dim_rate_code_refresh: dimensions.REFRESHED_RATE_CODES_SQL,
    dimensions.dim_trip_type_refresh: dimensions.REFRESHED_TRIP_TYPES_SQL,
    dimensions.dim_zone_refresh: dimensions.REFRESHED_ZONES_SQL,
    dimensions.infer_missing_zones: dimensions.COMPLETED_ZONES_SQL,
    fact.fact_trip_refresh: fact.REFRESHED_TRIPS_SQL,
    fact.fact_refresh_null_safe: fact.NULL_SAFE_TRIPS_SQL,
    fact.fact_refresh_rerun: fact.TWO_REFRESHES_SQL,
    fact.fact_refresh_partitioned: fact.MONTHLY_CHANGES_SQL,
    fact.fact_refresh_incremental: fact.INCREMENTAL_REFRESH_SQL,
    fact.fact_refresh_quarantine: fact.QUARANTINED_TRIPS_SQL,
    fact.fact_change_feed: fact.TRIP_CHANGES_SQL,
    fact.daily_summary_upkeep: fact.DAILY_SUMMARY_SQL,
    fact.fact_backfill_month: fact.BACKFILLED_TRIPS_SQL,
    fact.fact_repair_duplicates: fact.REPAIRED_TRIPS_SQL,
    fact.replay_monthly_loads: fact.REPLAYED_LOADS_SQL,
    feeds.read_table_columns: feeds.GREEN_COLUMNS_SQL,
    feeds.union_trip_feeds: feeds.FEED_TRIPS_SQL,
    feeds.dedupe_trips: feeds.LATEST_TRIPS_SQL,
    feeds.classify_trip_merge: feeds.TRIP_ACTIONS_SQL,
    feeds.merge_preflight: feeds.KEY_COUNTS_SQL,
    feeds.load_reconciliation: feeds.LOAD_RECONCILIATION_SQL,
    feeds.missed_updates: feeds.MISSED_UPDATES_SQL,
    feeds.backfill_preview: feeds.BACKFILL_EFFECTS_SQL,
    feeds.duplicate_trip_report: feeds.DUPLICATE_TRIPS_SQL,
    feeds.near_duplicate_trip_groups: feeds.NEAR_DUPLICATE_GROUPS_SQL,
    runs.quality_run_selected: runs.SELECTED_OUTCOMES_SQL,
    runs.star_refresh_curated: runs.CURATED_RUN_SQL,
    runs.star_refresh_branch: runs.BRANCH_RUN_SQL,
    runs.star_refresh_restart: runs.UNINTERRUPTED_RUN_SQL,
    runs.audit_then_publish: runs.AUDITED_TABLES_SQL,
    runs.branch_promote: runs.PROMOTIONS_SQL,
    branches.publish_snapshot: branches.SNAPSHOT_TOTALS_SQL,
    branches.branch_diff: branches.BRANCH_DIFFERENCES_SQL,
    branches.branch_merge_back: branches.MERGED_BACK_TRIPS_SQL,
    fact.trip_version_history: fact.TRIP_HISTORY_SQL,
    serving.serve_curated_tables: serving.SERVED_TOTALS_SQL,
    serving.serve_check_log: serving.SERVED_LOG_SQL,
    check_log.archive_check_log: check_log.ARCHIVED_LOG_SQL,
    suites.load_suites: suites.SUITE_ITEMS_SQL,
    suites.expect_column_exists: suites.EXISTENCE_RESULTS_SQL,
    suites.expect_column_type: suites.TYPE_RESULTS_SQL,
    suites.expect_values_unique: suites.UNIQUENESS_RESULTS_SQL,
    suites.expect_row_count: suites.ROW_COUNT_RESULTS_SQL,
    suites.validate_branch_suites: suites.BRANCH_VERDICTS_SQL,
    check_log.append_check_log: check_log.WHOLE_LOG_SQL,
    check_log.log_latest_status: check_log.LATEST_STATUS_SQL,
    check_log.log_expectation_failures: check_log.EXPECTATION_FAILURES_SQL,
    check_log.log_failure_streaks: check_log.FAILURE_STREAKS_SQL,
    check_log.log_row_count_drops: check_log.ROW_COUNT_DROPS_SQL,
    check_log.log_branch_regressions: check_log.BRANCH_REGRESSIONS_SQL,
    monitoring.expect_trip_key_unique: monitoring.KEY_UNIQUENESS_SQL,
    monitoring.expect_row_rules: monitoring.RULE_FAILURES_SQL,
    monitoring.orphan_references: monitoring.ORPHANS_SQL,
    monitoring.trip_column_profile: monitoring.COLUMN_PROFILES_SQL,
    monitoring.late_arrival_report: monitoring.LATE_ARRIVALS_SQL,
    monitoring.daily_volume_alerts: monitoring.VOLUME_ALERTS_SQL,
    monitoring.amount_drift: monitoring.AMOUNT_DRIFT_SQL,
    monitoring.approx_heavy_keys: monitoring.HEAVY_KEYS_SQL,
    reports.star_trip_details: reports.TRIP_DETAILS_SQL,
    reports.borough_revenue_rollup: reports.REVENUE_ROLLUP_SQL,
    reports.top_routes_per_zone: reports.TOP_ROUTES_SQL,
    reports.zone_change_impact: reports.BOROUGH_MOVES_SQL,
    streams.stream_fact_upsert: streams.STREAMED_TRIPS_SQL,
    streams.stream_drop_resends: streams.TRIP_VERSIONS_SQL,
    streams.stream_zone_hourly_totals: streams.HOURLY_TOTALS_SQL,
    streams.stream_load_checks: streams.LOAD_CHECKS_SQL,
    streams.stream_cross_feed_matches: streams.CROSS_FEED_MATCHES_SQL,
    models.learn_fare_model: models.TARIFFS_SQL,
    models.learn_value_ranges: models.VALUE_RANGES_SQL,
}

# Spark config overrides for each extract fixture.
SETTINGS_BY_EXTRACT = {
    "usual_extract": {},
    "odd_extract": LARGE_TABLE_SETTINGS,
    "empty_extract": {},
}

# These queries publish under the same catalog names, so they must run serially.
PUBLISHING_QUERIES = {
    branches.publish_snapshot,
    runs.audit_then_publish,
    runs.star_refresh_branch,
    runs.star_refresh_restart,
}


def assert_no_cross_join(df):
    plan = get_physical_plan(df)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.fixture(scope="module")
def checked_writes():
    """Check every Parquet write for cross joins, since many queries only read back their output."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_no_cross_join(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


def test_detects_cross_join_on_write(spark, checked_writes, tmp_path):
    with pytest.raises(AssertionError):
        spark.range(2).crossJoin(spark.range(2).toDF("other")).write.parquet(
            str(tmp_path / "out")
        )


@pytest.fixture(scope="module", params=SETTINGS_BY_EXTRACT)
def comparisons(request, spark, checked_writes):
    """Yield futures, keyed by query, for the selected tests' comparisons on one extract.

    Comparisons run concurrently because each uses only a few cores.
    """
    extract_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for name, value in SETTINGS_BY_EXTRACT[request.param].items():
        session.conf.set(name, value)

    def compare(query):
        result_df = query(session, extract_dir)
        assert_matches_sql(result_df, extract_dir, SQL_BY_QUERY[query])
        assert_no_cross_join(result_df)

    items = request.session.items
    cases = [
        item.callspec.params for item in items if "comparisons" in item.fixturenames
    ]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(1) as serial_pool, ThreadPoolExecutor(4) as parallel_pool:
        yield {
            q: (serial_pool if q in PUBLISHING_QUERIES else parallel_pool).submit(
                compare, q
            )
            for q in selected_queries
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
