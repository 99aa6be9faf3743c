"""Fact table refresh variants: incremental, or with a quarantine, change feed or summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from starkeep.functions.clock import day_of, timestamp_ntz_literal
from starkeep.functions.columns import sum_money
from starkeep.model import DIM_ZONE, FACT_TRIPS
from starkeep.operators.merge import UPDATE_BEFORE
from starkeep.operators.union import union_by_name
from starkeep.parallel import run_concurrently
from starkeep.plans.refresh import find_changes, merge_into, read_feeds, apply_changes
from starkeep.quality.rules import with_rejection_reason
from starkeep.sources.scratch import materialize
from starkeep.sources.tables import Table
from starkeep.sources.warehouse import UNSET, Warehouse

CHANGES_TABLE = "trip_changes"
QUARANTINE_TABLE = "trip_quarantine"
SUMMARY_TABLE = "daily_trip_summary"


def refresh_incrementally(
    warehouse: Warehouse, repo: str = UNSET, branch: str = UNSET
) -> Table:
    """Upsert only the feed rows loaded after the high watermark, plus those with a null load time.

    The filter is pushed down to the scan, so earlier loads are skipped. The first run uses the
    table's latest load time as the watermark. The new watermark and rows are committed atomically.
    """
    target = warehouse.target(repo, branch)
    fact = target.table(FACT_TRIPS.name)
    watermark = fact.version.marks.get("loaded_until") or _get_high_watermark(
        fact.read()
    )
    incoming_df = read_feeds(warehouse, FACT_TRIPS)
    if watermark:
        incoming_df = incoming_df.filter(
            (col("loaded_at") > timestamp_ntz_literal(watermark))
            | col("loaded_at").isNull()
        )
    merged_table = merge_into(
        fact, incoming_df, FACT_TRIPS.rule, FACT_TRIPS.layout
    ).table
    return target.commit(
        merged_table.marked(loaded_until=_get_high_watermark(incoming_df) or watermark)
    )[0]


def refresh_with_quarantine(
    warehouse: Warehouse, repo: str = UNSET, branch: str = UNSET
) -> list[Table]:
    """Upsert valid feed rows and quarantine the rest; return the fact and quarantine tables.

    Every refresh reads the feeds in full, so the quarantine is overwritten, not appended to. A zone
    is valid if it is in the dimension or its feed, so the table refresh order doesn't matter.
    """
    target = warehouse.target(repo, branch)
    fact, zones = target.tables([FACT_TRIPS.name, DIM_ZONE.name]).values()
    known_zones_df = union_by_name([zones.read(), read_feeds(warehouse, DIM_ZONE)])
    checked_df = with_rejection_reason(
        read_feeds(warehouse, FACT_TRIPS), known_zones_df
    )
    valid_df = checked_df.filter("reason IS NULL").drop("reason")
    quarantine = target.table_or_empty(QUARANTINE_TABLE, checked_df.schema)
    staged_tables = run_concurrently(
        warehouse.spark,
        lambda: merge_into(fact, valid_df, FACT_TRIPS.rule, FACT_TRIPS.layout).table,
        lambda: quarantine.replace(checked_df.filter("reason IS NOT NULL")),
    )
    return target.commit(*staged_tables)


def refresh_with_change_feed(
    warehouse: Warehouse, repo: str = UNSET, branch: str = UNSET
) -> list[Table]:
    """Refresh the fact table and append the changes to its change data feed; return both tables.

    Each change is tagged with its `refresh_no`, so consumers can resume where they left off.
    """
    target = warehouse.target(repo, branch)
    fact = target.table(FACT_TRIPS.name)
    changes_df = find_changes(fact, read_feeds(warehouse, FACT_TRIPS), FACT_TRIPS.rule)
    schema = changes_df.withColumn("refresh_no", lit(0)).schema
    change_feed = target.table_or_empty(
        CHANGES_TABLE, schema, fact.version.partitioning
    )
    refresh_no = change_feed.version.marks.get("refresh_no", 0) + 1
    staged_changes = change_feed.write(
        changes_df.withColumn("refresh_no", lit(refresh_no))
    )
    return target.commit(
        apply_changes(fact, staged_changes.read(warehouse.spark), FACT_TRIPS.rule),
        change_feed.append(staged_changes).marked(refresh_no=refresh_no),
    )


def build_summary(
    warehouse: Warehouse, repo: str = UNSET, branch: str = UNSET
) -> Table:
    """Rebuild the summary of trips and revenue per pickup day and zone from the full fact table."""
    target = warehouse.target(repo, branch)
    fact = target.table(FACT_TRIPS.name)
    summary_df = _aggregate_summary(
        _build_summary_deltas(fact.read(), lit(1), touched=False)
    )
    summary = target.table_or_empty(SUMMARY_TABLE, summary_df.schema)
    return target.commit(
        summary.replace(summary_df).marked(fact_version=fact.version.id)
    )[0]


def refresh_with_summary(
    warehouse: Warehouse, repo: str = UNSET, branch: str = UNSET
) -> list[Table]:
    """Refresh the fact table and incrementally update its summary; return both tables.

    Both are committed atomically. The summary is rebuilt first if it is missing, or stale
    because another job has modified the fact table.
    """
    target = warehouse.target(repo, branch)
    fact = target.table(FACT_TRIPS.name)
    changes_df = find_changes(fact, read_feeds(warehouse, FACT_TRIPS), FACT_TRIPS.rule)
    changes_df = materialize(changes_df, "changes")
    sign = when(col("change_type") == UPDATE_BEFORE, -1).otherwise(1)
    deltas_df = _build_summary_deltas(changes_df, sign, touched=True)

    summary = target.table_or_empty(SUMMARY_TABLE, _aggregate_summary(deltas_df).schema)
    if summary.version.marks.get("fact_version") != fact.version.id:
        summary = build_summary(warehouse, repo, branch)
    updated_summary_df = _aggregate_summary(
        summary.read().withColumn("touched", lit(False)).unionByName(deltas_df)
    )
    new_fact, new_summary = run_concurrently(
        warehouse.spark,
        lambda: apply_changes(fact, changes_df, FACT_TRIPS.rule),
        lambda: summary.replace(updated_summary_df),
    )
    return target.commit(new_fact, new_summary.marked(fact_version=new_fact.version.id))


def _get_high_watermark(trips_df: DataFrame) -> str | None:
    return trips_df.selectExpr("string(max(loaded_at))").first()[0]


def _build_summary_deltas(
    trips_df: DataFrame, sign: Column, touched: bool
) -> DataFrame:
    return trips_df.select(
        day_of("pickup_date").alias("pickup_day"),
        "pickup_location_id",
        sign.alias("trips"),
        (sign * col("total_amount")).alias("amount"),
        lit(touched).alias("touched"),
    )


def _aggregate_summary(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy("pickup_day", "pickup_location_id").agg(
        F.sum("trips").alias("trips"),
        sum_money("amount").alias("amount"),
        bool_or("touched").alias("touched"),
    )
