"""Data quality checks, profiles and monitors for trips that expectation suites cannot express."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starkeep.model import FACT_TRIPS, FOREIGN_KEYS, STAR, TRIP_COLUMNS, TRIP_KEY
from starkeep.operators.union import union_with_source
from starkeep.quality import monitors, rules, sketches
from starkeep.quality.profile import profile_columns
from starkeep.queries import sql_parts as sql
from starkeep.sources.extract import Extract

_TRIP_TABLES = (*FACT_TRIPS.feeds, FACT_TRIPS.name)


def _check_each_table(
    tables: Mapping[str, DataFrame],
    source_column: str,
    check: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_with_source(
        {name: check(df) for name, df in tables.items()}, source_column
    )


def expect_trip_key_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether the eight-column trip key is unique in each feed and in the fact table."""
    check = partial(rules.check_key_uniqueness, key=TRIP_KEY)
    return _check_each_table(Extract(spark, sf_dir).trip_tables(), "table_name", check)


KEY_UNIQUENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        count(*) FILTER (copies IS NULL) AS incomplete_rows,
        count(*) FILTER (copies > 0 AND is_first) AS distinct_keys,
        count(*) FILTER (copies > 1 AND is_first) AS repeated_keys,
        count(*) FILTER (copies > 1) AS unexpected_count,
        coalesce(max(copies), 0) AS max_copies, repeated_keys = 0 AS success
    FROM (SELECT if({sql.KEY_NOT_NULL}, count(*) OVER trip, NULL) AS copies,
              row_number() OVER trip = 1 AS is_first
          FROM {table} WINDOW trip AS (PARTITION BY {sql.KEY}))"""
    for table in _TRIP_TABLES
)


def expect_row_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each feed against five row-level rules, allowing a 1% failure rate per rule."""
    return _check_each_table(
        Extract(spark, sf_dir).trip_feeds(), "feed", rules.check_row_rules
    )


RULE_FAILURES_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, '{rule_name}' AS rule_name, count({violation}) AS checked,
        count(*) FILTER ({violation}) AS failed, 100 * failed <= checked AS success FROM {feed}"""
    for feed in FACT_TRIPS.feeds
    for rule_name, violation in (
        ("key_complete", f"NOT {sql.KEY_NOT_NULL}"),
        ("time_order", "dropoff_date < pickup_date"),
        ("amount_sign", "total_amount < 0"),
        ("distance_range", "trip_distance < 0 OR trip_distance > 200"),
        ("rider_range", "passenger_count < 1 OR passenger_count > 9"),
    )
)


def orphan_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table's foreign key values that have no matching dimension row."""
    tables = Extract(spark, sf_dir).read_all(STAR)
    return rules.find_orphan_keys(tables[FACT_TRIPS.name], tables)


ORPHANS_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, CAST(f.{column} AS VARCHAR) AS missing_value,
        count(*) AS trips, {sql.money_sum("total_amount")} AS amount
    FROM fact_trips f ANTI JOIN {sql.extract_table(table)} d ON f.{column} = d.{table.rule.key[0]}
    WHERE f.{column} IS NOT NULL GROUP BY f.{column}"""
    for column, table in FOREIGN_KEYS.items()
)


def trip_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an exact profile of every column in both feeds and the fact table."""
    return profile_columns(Extract(spark, sf_dir).trip_tables())


def _profile_sql(table: str, column: str, data_type: str) -> str:
    time_expr = column if data_type == "timestamp_ntz" else "NULL::TIMESTAMP"
    text_expr = column if data_type == "string" else "NULL::VARCHAR"
    number_expr = (
        "NULL::DOUBLE" if column in (time_expr, text_expr) else f"{column}::DOUBLE"
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
            coalesce(max(copies), 0) AS top_count,
            min({number_expr}) FILTER (isfinite({number_expr})) AS min_number,
            max({number_expr}) FILTER (isfinite({number_expr})) AS max_number,
            min({time_expr}) AS min_time, max({time_expr}) AS max_time, max(length({text_expr}))::INT AS max_length
        FROM (SELECT {column}, count({column}) OVER (PARTITION BY {column}) AS copies
              FROM {table})"""


COLUMN_PROFILES_SQL = " UNION ALL ".join(
    _profile_sql(table, *column)
    for table in _TRIP_TABLES
    for column in TRIP_COLUMNS.items()
)


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report row counts by arrival lag and the number of pickup days, per feed and load day."""
    return monitors.count_late_arrivals(
        union_with_source(Extract(spark, sf_dir).trip_feeds(), "feed")
    )


LATE_ARRIVALS_SQL = f"""
    SELECT feed, CAST(loaded_at AS DATE) AS load_day,
        count(*) FILTER (loaded_at IS NULL OR dropoff_date IS NULL) AS unknown_lag,
        count(*) FILTER (loaded_at < dropoff_date) AS early,
        count(*) FILTER (loaded_at < dropoff_date + INTERVAL 24 HOUR) - early AS on_time,
        count(*) FILTER (loaded_at < dropoff_date + INTERVAL 7 DAY) - early - on_time AS late,
        count(*) FILTER (loaded_at >= dropoff_date + INTERVAL 7 DAY) AS very_late,
        count(DISTINCT CAST(pickup_date AS DATE)) AS pickup_days
    FROM {sql.LABELLED_FEED_TRIPS} GROUP BY 1, 2"""


def daily_volume_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily row counts per feed, flagging large deviations from the weekday baseline."""
    return monitors.compute_volume_alerts(
        union_with_source(Extract(spark, sf_dir).trip_feeds(), "feed")
    )


VOLUME_ALERTS_SQL = f"""
    WITH counts AS (
        SELECT feed, CAST(loaded_at AS DATE) AS load_day, count(*) AS n
        FROM {sql.LABELLED_FEED_TRIPS} GROUP BY ALL),
    days AS (
        SELECT feed, load_day, coalesce(n, 0) AS row_count
        FROM (SELECT feed, unnest(
                  generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day
              FROM counts GROUP BY feed)
        LEFT JOIN counts USING (feed, load_day)),
    baselines AS (
        SELECT feed, load_day + ahead AS load_day, median(row_count) AS baseline
        FROM (SELECT *, unnest([7, 14, 21, 28]) AS ahead FROM days)
        GROUP BY 1, 2 HAVING count(*) = 4)
    SELECT *, CASE WHEN 2 * row_count < baseline THEN 'low'
                   WHEN row_count > 2 * baseline THEN 'high' ELSE 'none' END AS alert
    FROM days LEFT JOIN baselines USING (feed, load_day)"""


def amount_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the drift of each feed's monthly amount distribution against the fact table."""
    extract = Extract(spark, sf_dir)
    feeds_df = union_with_source(extract.trip_feeds(), "feed")
    return monitors.compute_amount_drift(feeds_df, extract.stored_trips())


_BIN_SHARES_SQL = sql.format_each(
    "(count(*) FILTER ({0}) + 1) / (count(*) + 23)",
    [
        "total_amount IS NULL",
        "total_amount < 0",
        *[
            f"total_amount >= {low} AND total_amount < {low + 5}"
            for low in range(0, 100, 5)
        ],
        "total_amount >= 100",
    ],
)
AMOUNT_DRIFT_SQL = f"""
    SELECT feed, load_month, row_count,
        list_sum([(p[i] - q[i]) * ln(p[i] / q[i]) FOR i IN range(1, 24)]) AS drift
    FROM (SELECT feed, {sql.month("loaded_at")} AS load_month, count(*) AS row_count,
              [{_BIN_SHARES_SQL}] AS p, (SELECT [{_BIN_SHARES_SQL}] FROM fact_trips) AS q
          FROM {sql.LABELLED_FEED_TRIPS} GROUP BY 1, 2)"""


def approx_distinct_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct trips and routes per load month and overall, with exact row counts."""
    return sketches.estimate_distinct_trips(Extract(spark, sf_dir).sent_trips())


def approx_measure_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of the four measures in each feed."""
    return _check_each_table(
        Extract(spark, sf_dir).trip_feeds(), "feed", sketches.estimate_quantiles
    )


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy-hitter trip keys, such as placeholders, covering at least 0.2% of feed rows."""
    return sketches.find_heavy_hitters(Extract(spark, sf_dir).sent_trips(), TRIP_KEY)


HEAVY_KEYS_SQL = f"""
    SELECT {sql.KEY}, count(*) AS estimated_rows, (SELECT count(*) FROM {sql.FEED_TRIPS}) AS total_rows
    FROM {sql.FEED_TRIPS} GROUP BY {sql.KEY} HAVING 500 * count(*) >= (SELECT count(*) FROM {sql.FEED_TRIPS})"""
