"""Queries that read, union and deduplicate the feeds, and audit merges without writing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.model import (
    FACT_TRIPS,
    GREEN,
    MEASURES,
    STAR,
    TRIP_KEY,
    TRIP_SORT_KEY,
    StarTable,
)
from starkeep.operators.dedupe import deduplicate_by_key
from starkeep.operators.merge import classify_changes
from starkeep.operators.union import union_by_name, union_with_source
from starkeep.queries import sql_parts as sql
from starkeep.queries.staging import create_empty_warehouse
from starkeep.reports import merge_audit
from starkeep.sources.extract import Extract
from starkeep.sources.namespace import TRANSACTIONAL


def read_table_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the green feed, look it up by warehouse zone, kind and name, and read three columns."""
    zone = create_empty_warehouse(spark).standardized
    zone.save(GREEN, Extract(spark, sf_dir).read(GREEN), TRANSACTIONAL)
    table = zone.table(GREEN, TRANSACTIONAL)
    return table.read(["pickup_date", "pickup_location_id", "total_amount"])


GREEN_COLUMNS_SQL = (
    "SELECT pickup_date, pickup_location_id, total_amount FROM green_trips"
)


def union_trip_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union both trip feeds by column name, since their column order differs."""
    return Extract(spark, sf_dir).sent_trips()


FEED_TRIPS_SQL = f"SELECT * FROM {sql.FEED_TRIPS}"


def dedupe_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest feed record for each trip key, with the key's row count in `copies`."""
    return deduplicate_by_key(
        Extract(spark, sf_dir).sent_trips(), TRIP_SORT_KEY, copies="copies"
    )


LATEST_TRIPS_SQL = "SELECT * FROM " + sql.deduplicated(
    f"(SELECT *, count(*) OVER (PARTITION BY {sql.KEY}) AS copies FROM {sql.FEED_TRIPS})"
)


def classify_trip_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the fact table merge and return each resulting row with its `action`."""
    extract = Extract(spark, sf_dir)
    return classify_changes(
        extract.stored_trips(), extract.sent_trips(), FACT_TRIPS.rule
    )


TRIP_ACTIONS_SQL = f"SELECT * FROM {sql.classified()}"


def merge_preflight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null, new, duplicate and ambiguous merge keys in each target table's feeds."""
    feeds = [feed for spec in STAR.values() for feed in spec.feeds]
    tables = Extract(spark, sf_dir).read_all([*STAR, *feeds])
    key_counts = {
        name: merge_audit.check_merge_readiness(
            tables[name],
            union_by_name(tables[feed] for feed in spec.feeds),
            spec.rule.key,
        )
        for name, spec in STAR.items()
    }
    return union_with_source(key_counts, "table_name")


def _key_counts_sql(table: StarTable) -> str:
    feed = sql.FEED_TRIPS if table is FACT_TRIPS else table.feeds[0]
    key = ", ".join(table.rule.key)
    key_not_null = sql.format_each("{0} IS NOT NULL", table.rule.key, " AND ")
    source_keys, target_keys = (
        f"SELECT {key} FROM {relation} WHERE {key_not_null} GROUP BY ALL"
        for relation in (feed, sql.extract_table(table))
    )
    return f"""
        SELECT '{table.name}' AS table_name, count(*) AS feed_rows,
            count(*) FILTER (NOT ({key_not_null})) AS null_key_rows,
            (SELECT count(*) FROM ({source_keys} EXCEPT {target_keys})) AS new_keys,
            (SELECT count(*) FROM ({source_keys} HAVING count(*) > 1)) AS repeated_keys,
            (SELECT count(*) FROM ({source_keys} HAVING count(*) > 1 INTERSECT {target_keys})) AS ambiguous_keys,
            (SELECT count(*) FROM ({target_keys} HAVING count(*) > 1)) AS stored_repeated_keys
        FROM {feed}"""


KEY_COUNTS_SQL = " UNION ALL ".join(_key_counts_sql(table) for table in STAR.values())


def load_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile row counts by merge outcome and amounts before and after a refresh, per vendor."""
    extract = Extract(spark, sf_dir)
    return merge_audit.reconcile_load(extract.stored_trips(), extract.sent_trips())


LOAD_RECONCILIATION_SQL = f"""
    SELECT vendor_id,
        count(*) FILTER (kind = 'sent') AS feed_rows,
        feed_rows - count(*) FILTER (kind = 'kept') AS dropped,
        count(*) FILTER (kind = 'insert') AS inserted,
        count(*) FILTER (kind = 'matched') AS matched,
        count(*) FILTER (kind = 'keep') AS stored_only,
        {sql.money_sum("if(kind = 'kept', total_amount, 0)")} AS kept_amount,
        {sql.money_sum("if(kind IN ('insert', 'update', 'noop', 'keep'), total_amount, 0)")}
            AS table_amount
    FROM (
        SELECT vendor_id, total_amount, 'sent' AS kind FROM {sql.FEED_TRIPS}
        UNION ALL SELECT vendor_id, total_amount, 'kept' FROM {sql.deduplicated()}
        UNION ALL SELECT vendor_id, total_amount, action FROM {sql.classified()}
        UNION ALL SELECT vendor_id, total_amount, 'matched'
            FROM {sql.deduplicated()} i SEMI JOIN fact_trips s ON {sql.join_condition()})
    GROUP BY vendor_id"""


def missed_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stored trips that differ from the feeds in ways that change detection misses."""
    extract = Extract(spark, sf_dir)
    return merge_audit.find_missed_updates(extract.stored_trips(), extract.sent_trips())


_DIFFERING_SQL = sql.format_each(
    "if(s.{0} IS DISTINCT FROM i.{0}, '{0}', NULL)",
    (*MEASURES, "tip_amount", "trip_mode_id", "remark"),
)
MISSED_UPDATES_SQL = f"""
    SELECT {sql.format_each("s.{0}", TRIP_KEY)}, concat_ws(',', {_DIFFERING_SQL}) AS differing,
        if(list_has_any(string_split(differing, ','), {list(MEASURES)}),
           'null_measure', 'not_compared') AS reason
    FROM fact_trips s JOIN {sql.deduplicated()} i ON {sql.join_condition()}
    WHERE NOT {sql.changed()} AND differing <> ''"""


def backfill_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that a backfill would delete, insert and update in each pickup month."""
    extract = Extract(spark, sf_dir)
    return merge_audit.preview_backfill(extract.stored_trips(), extract.sent_trips())


BACKFILL_EFFECTS_SQL = f"""
    WITH sent AS {sql.deduplicated()}, held AS {sql.deduplicated("fact_trips")}
    SELECT {sql.month("pickup_date")} AS pickup_month,
        count(*) FILTER (kind = 'stored') AS rows_before,
        count(*) FILTER (kind = 'withdrawn') AS withdrawn,
        rows_before - withdrawn - count(*) FILTER (kind = 'both') AS extra_copies,
        count(*) FILTER (kind = 'sent') - count(*) FILTER (kind = 'both') AS missing,
        count(*) FILTER (kind = 'differs') - missing AS stale,
        count(*) FILTER (kind = 'sent') AS rows_after
    FROM (
        SELECT *, 'stored' AS kind FROM fact_trips
        UNION ALL SELECT *, 'sent' FROM sent
        UNION ALL SELECT *, 'withdrawn' FROM fact_trips s ANTI JOIN sent i ON {sql.TRIP_KEY_MATCH}
        UNION ALL SELECT *, 'both' FROM sent i SEMI JOIN held s ON {sql.TRIP_KEY_MATCH}
        UNION ALL SELECT *, 'differs' FROM (FROM sent EXCEPT FROM held))
    WHERE pickup_date IS NOT NULL GROUP BY 1"""


def duplicate_trip_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicate trip keys, their row counts per feed, and whether the rows conflict."""
    return merge_audit.find_duplicate_trips(Extract(spark, sf_dir).trip_feeds())


DUPLICATE_TRIPS_SQL = f"""
    SELECT {sql.KEY},
        count(*) FILTER (feed = 'yellow_trips') AS yellow_rows,
        count(*) FILTER (feed = 'green_trips') AS green_rows,
        count(DISTINCT struct_pack({", ".join(MEASURES)})) AS variants,
        min(total_amount) AS min_amount, max(total_amount) AS max_amount,
        min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
    FROM {sql.LABELLED_FEED_TRIPS} GROUP BY ALL HAVING count(*) > 1"""


def near_duplicate_trip_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group trip keys that are transitively linked by timestamps at most five seconds apart."""
    return merge_audit.find_near_duplicate_trips(Extract(spark, sf_dir).sent_trips())


_IDS_SQL = ", ".join(name for name in TRIP_KEY if name.endswith("_id"))
NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE trips AS (
        SELECT *, row_number() OVER (ORDER BY pickup_date, dropoff_date, {_IDS_SQL}) AS id
        FROM (SELECT DISTINCT {sql.KEY} FROM {sql.FEED_TRIPS} WHERE {sql.KEY_NOT_NULL})),
    links AS (
        SELECT a.id AS here, b.id AS there FROM trips a JOIN trips b USING ({_IDS_SQL})
        WHERE abs(epoch_us(a.pickup_date) - epoch_us(b.pickup_date)) <= 5000000
          AND abs(epoch_us(a.dropoff_date) - epoch_us(b.dropoff_date)) <= 5000000
          AND a.id <> b.id),
    reached AS (
        SELECT here AS id, there AS other FROM links
        UNION SELECT id, there FROM reached JOIN links ON other = here),
    members AS (SELECT id, min(other) AS least_id, count(*) AS group_size FROM reached GROUP BY id)
    SELECT {sql.format_each("trips.{0}", TRIP_KEY)},
        earliest.pickup_date AS group_pickup, earliest.dropoff_date AS group_dropoff, group_size
    FROM members JOIN trips USING (id) JOIN trips earliest ON earliest.id = least_id"""
