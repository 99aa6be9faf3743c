"""Replay an extract's feeds through the streaming jobs in load order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.model import FACT_TRIPS
from starkeep.plans.maintenance import partition_fact
from starkeep.queries import sql_parts as sql
from starkeep.queries.staging import create_empty_warehouse
from starkeep.sources.extract import Extract
from starkeep.sources.namespace import DERIVED, Namespace
from starkeep.streaming import jobs, lateness
from starkeep.streaming.playback import replay_feeds
from starkeep.streaming.runner import StreamJob


def _run_stream_job(spark: SparkSession, extract_dir: str, job: StreamJob) -> Namespace:
    """Replay the trip feeds through the job in a new warehouse and return its curated zone."""
    warehouse = create_empty_warehouse(spark)
    replay_feeds(warehouse, Extract(spark, extract_dir).trip_feeds(), job)
    return warehouse.curated


def _run_and_read_output(
    spark: SparkSession, extract_dir: str, job: StreamJob
) -> DataFrame:
    return (
        _run_stream_job(spark, extract_dir, job).table(job.table_name, DERIVED).read()
    )


def stream_fact_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert both feeds into the fact table, keeping the latest version of each streamed trip."""
    warehouse = create_empty_warehouse(spark)
    extract = Extract(spark, sf_dir)
    warehouse.curated.point_at({FACT_TRIPS.name: extract.version(FACT_TRIPS.name)})
    partition_fact(warehouse)
    replay_feeds(warehouse, extract.trip_feeds(), jobs.UpsertFact())
    return warehouse.curated.table(FACT_TRIPS.name).read()


STREAMED_TRIPS_SQL = f"""
    WITH rivals AS (
        SELECT s.* FROM fact_trips s SEMI JOIN {sql.FEED_TRIPS} i ON {sql.TRIP_KEY_MATCH}
        UNION ALL FROM {sql.FEED_TRIPS})
    SELECT s.* FROM fact_trips s ANTI JOIN {sql.FEED_TRIPS} i ON {sql.TRIP_KEY_MATCH}
    UNION ALL FROM {sql.deduplicated("rivals")}"""


def stream_drop_resends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate trip versions, regardless of how often or how late they are resent."""
    return _run_and_read_output(
        spark, sf_dir, jobs.DeduplicateTripVersions(unit="month")
    )


TRIP_VERSIONS_SQL = f"SELECT DISTINCT * EXCLUDE (loaded_at) FROM {sql.FEED_TRIPS}"


def stream_zone_hourly_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate trips and revenue by pickup hour and zone, using each trip's latest version."""
    return _run_and_read_output(spark, sf_dir, jobs.AggregateZoneHours(unit="month"))


HOURLY_TOTALS_SQL = f"""
    SELECT date_trunc('hour', pickup_date) AS pickup_hour, pickup_location_id, count(*) AS trips,
        {sql.money_sum("total_amount")} AS amount
    FROM {sql.deduplicated()} WHERE pickup_date IS NOT NULL GROUP BY ALL"""


def stream_load_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each hourly load for incomplete and duplicate trip keys."""
    return _run_and_read_output(spark, sf_dir, jobs.CheckLoads(unit="month"))


LOAD_CHECKS_SQL = f"""
    SELECT feed, load_hour, count(*) AS row_count,
        count(*) FILTER (NOT {sql.KEY_NOT_NULL}) AS incomplete_rows,
        count(*) FILTER ({sql.KEY_NOT_NULL} AND copies > 1) AS unexpected_count,
        incomplete_rows + unexpected_count = 0 AS success
    FROM (SELECT *, date_trunc('hour', loaded_at) AS load_hour,
              count(*) OVER (PARTITION BY feed, load_hour, {sql.KEY}) AS copies
          FROM {sql.LABELLED_FEED_TRIPS})
    GROUP BY feed, load_hour"""


def stream_cross_feed_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return trips present in both feeds; `agree` shows whether their latest amounts match."""
    return _run_and_read_output(spark, sf_dir, jobs.MatchFeeds(unit="month"))


_LATEST_AMOUNT_SQL = """
    first(total_amount ORDER BY loaded_at DESC NULLS LAST, total_amount DESC NULLS LAST)"""
CROSS_FEED_MATCHES_SQL = f"""
    SELECT *, yellow_amount IS NOT DISTINCT FROM green_amount AS agree
    FROM (SELECT {sql.KEY}, {_LATEST_AMOUNT_SQL} AS yellow_amount FROM yellow_trips GROUP BY ALL)
    JOIN (SELECT {sql.KEY}, {_LATEST_AMOUNT_SQL} AS green_amount FROM green_trips GROUP BY ALL)
    USING ({sql.KEY})"""


def stream_late_row_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the `route` of each pickup day's rows, with an allowed lateness of three days."""
    job = lateness.RouteLateRows(unit="month", lateness_days=3)
    return lateness.routing_report(_run_stream_job(spark, sf_dir, job))
