"""Close pickup days after the allowed lateness and route late rows to a backfill table.

Spark's built-in watermark is unsuitable: it silently drops late rows, and a single meter with a
clock years ahead would close every day at once. Instead, the watermark here follows the load times
of the slowest feed, and every row is written to one of two tables. State is limited to one row per
open day and a few load times per feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, when

from starkeep.functions.clock import epoch_days, day_of
from starkeep.functions.columns import sum_money
from starkeep.model import FACT_TRIPS, TRIP_COLUMNS, partition_by_pickup
from starkeep.operators.union import union_with_source
from starkeep.parallel import run_concurrently
from starkeep.sources.namespace import DERIVED, Namespace
from starkeep.sources.tables import Table, Unit
from starkeep.streaming.runner import StreamJob

ON_TIME_TABLE = "on_time_trips"
BACKFILL_TABLE = "backfill_trips"
OPEN_DAYS_TABLE = "open_pickup_days"
CLOSED_DAYS_TABLE = "closed_pickup_days"

# Loads confirm an earlier load only if they follow it within this many hours.
_CONFIRMING_HOURS = 72

# Maximum number of unconfirmed load times stored per feed. The earliest are retained.
_MAX_UNCONFIRMED = 256

# Sentinel epoch day that precedes every valid date.
_NO_DAY_SENTINEL = -(2**31)


@dataclass(frozen=True)
class RouteLateRows(StreamJob):
    """Accept rows loaded at most `lateness_days` after their pickup day, if that day is open.

    Accepted rows count towards the daily totals, which are final once the day is closed.
    All other rows go to the backfill table with a `reason`.

    A feed's watermark advances to a load hour once `confirming_loads` later loads have closely
    followed it. An outlier load time therefore can't advance it, regardless of row count or batch
    size. Days stay open until every feed has caught up, including feeds with no data yet, but the
    overall watermark never lags the fastest feed by more than `idle_days`.
    """

    unit: Unit = "day"
    lateness_days: int = 3
    confirming_loads: int = 3
    idle_days: int = 30

    table_name = BACKFILL_TABLE
    columns = ("feed", *TRIP_COLUMNS)

    def apply(self, batch: DataFrame, target: Namespace) -> list[Table]:
        open_days = target.table_or_empty(
            OPEN_DAYS_TABLE, _aggregate_daily_totals(batch).schema
        )
        first_open_day = open_days.version.marks.get("first_open_day", _NO_DAY_SENTINEL)
        watermarks = open_days.version.marks.get("clocks", {})
        classified_df = batch.withColumn("reason", self._reason(first_open_day))
        on_time = target.table_or_empty(
            ON_TIME_TABLE, batch.schema, partition_by_pickup(self.unit)
        )
        backfill = target.table_or_empty(
            BACKFILL_TABLE, classified_df.schema, partition_by_pickup(self.unit)
        )

        accepted, rejected, load_hours = run_concurrently(
            target.spark,
            lambda: on_time.write(
                classified_df.filter("reason IS NULL").drop("reason")
            ),
            lambda: backfill.write(classified_df.filter("reason IS NOT NULL")),
            lambda: _collect_load_hours(batch),
        )
        watermarks = {
            f: self._advance(watermarks.get(f, {}), load_hours.get(f, []))
            for f in FACT_TRIPS.feeds
        }
        watermark_days = [watermark["day"] for watermark in watermarks.values()]
        global_watermark = max(
            min(watermark_days), max(watermark_days) - self.idle_days
        )
        first_open_day = max(first_open_day, global_watermark - self.lateness_days)
        open_days = open_days.marked(first_open_day=first_open_day, clocks=watermarks)
        daily_tables = _close_days(
            target, open_days, accepted.read(target.spark), first_open_day
        )
        return [on_time.append(accepted), backfill.append(rejected), *daily_tables]

    def _advance(self, watermark: dict, new_hours: list[int]) -> dict:
        """Return a feed's updated watermark: its `day` and remaining `unconfirmed` load hours."""
        day = watermark.get("day", _NO_DAY_SENTINEL)
        hours = sorted({*watermark.get("unconfirmed", []), *new_hours})
        for hour, confirming_hour in zip(
            hours, hours[self.confirming_loads :], strict=False
        ):
            if confirming_hour - hour <= _CONFIRMING_HOURS:
                day = max(day, hour // 24)
        return {
            "day": day,
            "unconfirmed": [h for h in hours if h // 24 > day][:_MAX_UNCONFIRMED],
        }

    def _reason(self, first_open_day: int) -> Column:
        pickup_day = epoch_days("pickup_date")
        load_day = epoch_days("loaded_at")
        return (
            when(pickup_day.isNull() | load_day.isNull(), "undated")
            .when(pickup_day > load_day + 1, "ahead_of_load")
            .when(
                (load_day > pickup_day + self.lateness_days)
                | (pickup_day < first_open_day),
                "late",
            )
        )


def routing_report(target: Namespace) -> DataFrame:
    """Return row counts and amounts by pickup day and `route`.

    `route` is 'open', 'closed' or a backfill reason. Every streamed row is counted exactly once.
    """
    state = target.state()
    open_days, closed_days, backfill = (
        target.table(name, DERIVED, state).read()
        for name in (OPEN_DAYS_TABLE, CLOSED_DAYS_TABLE, BACKFILL_TABLE)
    )
    accepted_df = union_with_source({"open": open_days, "closed": closed_days}, "route")
    return _aggregate_daily_totals(backfill, col("reason").alias("route")).unionByName(
        accepted_df
    )


def _close_days(
    target: Namespace, open_days: Table, accepted_df: DataFrame, first_open_day: int
) -> list[Table]:
    """Add accepted rows to the daily totals and close the days before `first_open_day`."""
    closed_days = target.table_or_empty(CLOSED_DAYS_TABLE, open_days.version.schema)
    daily_totals = (
        open_days.read()
        .union(_aggregate_daily_totals(accepted_df))
        .groupBy("pickup_day")
        .agg(F.sum("row_count").alias("row_count"), sum_money("amount").alias("amount"))
    )
    is_open = epoch_days("pickup_day") >= first_open_day
    return run_concurrently(
        target.spark,
        lambda: open_days.replace(daily_totals.filter(is_open)),
        lambda: closed_days.append(daily_totals.filter(~is_open)),
    )


def _aggregate_daily_totals(trips: DataFrame, *extra_keys: Column) -> DataFrame:
    return trips.groupBy(day_of("pickup_date").alias("pickup_day"), *extra_keys).agg(
        count("*").alias("row_count"), sum_money("total_amount").alias("amount")
    )


def _collect_load_hours(batch: DataFrame) -> dict[str, list[int]]:
    """Collect each feed's distinct load times as epoch hours. The date range bounds their count."""
    hour = epoch_days("loaded_at").cast("bigint") * 24 + F.hour("loaded_at")
    return dict(batch.groupBy("feed").agg(collect_set(hour)).collect())
