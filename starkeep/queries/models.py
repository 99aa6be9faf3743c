"""Queries that train models on the stored trips. Models are saved to and loaded from tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.learning import anomalies, demand, durations, flow, ranges
from starkeep.model import FACT_TRIPS, MEASURES
from starkeep.operators.union import union_with_source
from starkeep.plans import derived
from starkeep.queries import sql_parts as sql
from starkeep.queries.staging import stage_warehouse
from starkeep.sources.extract import Extract


def _train_model(spark: SparkSession, sf_dir: str, model_name: str) -> DataFrame:
    (table,) = derived.train_models(
        stage_warehouse(spark, sf_dir, FACT_TRIPS), names=[model_name]
    )
    return table.read()


def learn_fare_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the base fare, price per kilometre and price per minute for each rate code."""
    return _train_model(spark, sf_dir, derived.TARIFFS_TABLE)


# Fit one regressor at a time: the per-minute price uses the residuals of duration on distance.
TARIFFS_SQL = """
    WITH usable AS (
        SELECT rate_code_id, trip_distance AS km, trip_time_mn::DOUBLE AS mn,
            total_amount::DOUBLE AS y
        FROM fact_trips
        WHERE rate_code_id IS NOT NULL AND trip_distance > 0 AND trip_distance <= 200
          AND trip_time_mn BETWEEN 1 AND 300 AND total_amount > 0 AND total_amount <= 1000),
    rests AS (
        SELECT *, mn - km * regr_slope(mn, km) OVER (PARTITION BY rate_code_id) AS rest
        FROM usable),
    timed AS (
        SELECT *, CASE WHEN isfinite(rest) AND var_pop(mn) OVER code > 0
            AND covar_pop(rest, rest) OVER code > 1e-12 * var_pop(mn) OVER code
            THEN regr_slope(y, rest) OVER code END AS per_minute
        FROM rests WINDOW code AS (PARTITION BY rate_code_id)),
    fitted AS (
        SELECT *, regr_slope(y - per_minute * mn, km) OVER code AS per_km,
            regr_intercept(y - per_minute * mn, km) OVER code AS base
        FROM timed WINDOW code AS (PARTITION BY rate_code_id))
    SELECT rate_code_id, count(*) AS trips, max(base) AS base, max(per_km) AS per_km,
        max(per_minute) AS per_minute,
        sqrt(avg((y - base - per_km * km - per_minute * mn) ^ 2)) AS rmse
    FROM fitted GROUP BY rate_code_id HAVING count(*) >= 30"""


def predict_trip_minutes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict trip durations where they are missing ('fill') and for held-out days ('test')."""
    model_df = _train_model(spark, sf_dir, derived.DURATION_MODEL_TABLE)
    return durations.predict_held_out_and_missing(
        Extract(spark, sf_dir).stored_trips(), model_df
    )


def learn_value_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn each measure's expected range per rate code and count the feed values outside it."""
    ranges_df = _train_model(spark, sf_dir, derived.VALUE_RANGES_TABLE)
    return ranges.check_ranges(Extract(spark, sf_dir).sent_trips(), ranges_df)


def _values_sql(relation: str) -> str:
    template = f"SELECT rate_code_id, '{{0}}' AS measure, {{0}}::DOUBLE AS value FROM {relation}"
    return f"""(
        FROM ({sql.format_each(template, MEASURES, " UNION ALL ")})
        WHERE rate_code_id IS NOT NULL AND isfinite(value))"""


VALUE_RANGES_SQL = f"""
    WITH learned AS (
        SELECT rate_code_id, measure, count(*) AS trained_on,
            min(value) FILTER (100 * place >= n) AS low,
            min(value) FILTER (100 * place >= 99 * n) AS high
        FROM (SELECT *,
                  row_number() OVER (PARTITION BY rate_code_id, measure ORDER BY value) AS place,
                  count(*) OVER (PARTITION BY rate_code_id, measure) AS n
              FROM {_values_sql("fact_trips")})
        GROUP BY ALL HAVING count(*) >= 100)
    SELECT learned.*, count(value) AS checked,
        count(*) FILTER (value < low) AS below, count(*) FILTER (value > high) AS above
    FROM learned LEFT JOIN {_values_sql(sql.FEED_TRIPS)} USING (rate_code_id, measure) GROUP BY ALL"""


def cluster_zone_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their time-of-day demand profile."""
    return demand.cluster_zones(Extract(spark, sf_dir).stored_trips())


def zone_flow_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each zone's PageRank (long-run share of vehicles) from the stored trips."""
    return flow.compute_zone_pagerank(Extract(spark, sf_dir).stored_trips())


def trip_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every feed row with an anomaly score and reason, relative to similar stored trips."""
    feeds_df = union_with_source(Extract(spark, sf_dir).trip_feeds(), "feed")
    return anomalies.score_trips(
        feeds_df, _train_model(spark, sf_dir, derived.PEERS_TABLE)
    )
