"""Streaming jobs that incrementally update tables from the trip feeds.

Results are independent of batch boundaries and arrival order.
`unit` sets the partition granularity of the tables a job creates: use days for hourly loads
and months for replaying history in a few large batches.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, expr, struct, when

from starkeep.functions.clock import truncate_to_hour
from starkeep.functions.columns import all_not_null, sum_money, total
from starkeep.model import (
    FACT_TRIPS,
    GREEN,
    TRIP_COLUMNS,
    TRIP_KEY,
    TRIP_SORT_KEY,
    TRIP_VERSION_ORDER,
    YELLOW,
    partition_by_pickup,
)
from starkeep.operators.dedupe import deduplicate_by_key
from starkeep.operators.joins import split_by_keys
from starkeep.operators.supersede import upsert_greatest, upsert_greatest_small
from starkeep.operators.union import union_with_source
from starkeep.sources.namespace import Namespace
from starkeep.sources.tables import Partitioning, Table, Unit
from starkeep.streaming.ledger import (
    IS_NEW,
    append_changes,
    split_partitions_by_density,
)
from starkeep.streaming.runner import StreamJob

# Tie-breakers after `total_amount` can't affect a trip's latest amount, so they are omitted.
_VERSION_ORDER_THROUGH_AMOUNT = TRIP_VERSION_ORDER[
    : TRIP_VERSION_ORDER.index("total_amount") + 1
]


class UpsertFact(StreamJob):
    """Upsert the latest version of each streamed trip into the fact table.

    Key matching is null-safe, so replaying a batch is idempotent. Only affected partitions are
    read. For partitions receiving few rows, only existing rows with matching keys are shuffled.
    If there are no matches, the partition is appended to instead of rewritten.
    """

    table_name = FACT_TRIPS.name
    columns = tuple(TRIP_COLUMNS)

    def apply(self, batch: DataFrame, target: Namespace) -> list[Table]:
        fact = target.table(self.table_name).laid_out(FACT_TRIPS.layout)
        partitioning = fact.version.partitioning
        sparse, dense = split_partitions_by_density(batch, partitioning)
        sparse_df, dense_df = (
            batch.filter(partitioning.label().isin(labels))
            for labels in (sparse, dense)
        )
        matched_df, _ = split_by_keys(fact.read(TRIP_KEY, sparse), TRIP_KEY, sparse_df)
        matched_partitions = partitioning.partitions_of(matched_df)
        merged_df = upsert_greatest_small(
            fact.read(partitions=matched_partitions), sparse_df, TRIP_SORT_KEY
        )
        if dense:
            merged_df = merged_df.union(
                upsert_greatest(fact.read(partitions=dense), dense_df, TRIP_SORT_KEY)
            )
        return [
            fact.replace(
                fact.write(merged_df, clustered=True), {*matched_partitions, *dense}
            )
        ]


@dataclass(frozen=True)
class DeduplicateTripVersions(StreamJob):
    """Append unseen trip versions, deduplicating on all trip columns except the load time."""

    unit: Unit = "day"

    table_name = "trip_versions"
    columns = tuple(name for name in TRIP_COLUMNS if name != "loaded_at")

    def apply(self, batch: DataFrame, target: Namespace) -> list[Table]:
        versions = target.table_or_empty(
            self.table_name, batch.schema, partition_by_pickup(self.unit)
        )
        return [append_changes(versions, batch, TRIP_KEY, self._news).ledger]

    def _news(self, history: DataFrame) -> DataFrame:
        versions = history.groupBy(*self.columns).agg(bool_and(IS_NEW).alias("unseen"))
        return versions.filter("unseen").drop("unseen")


@dataclass(frozen=True)
class AggregateZoneHours(StreamJob):
    """Aggregate trips and revenue by pickup hour and zone. Corrections replace a trip's amount."""

    unit: Unit = "day"

    table_name = "zone_hourly_totals"
    columns = (*TRIP_KEY, *_VERSION_ORDER_THROUGH_AMOUNT)

    def apply(self, batch: DataFrame, target: Namespace) -> list[Table]:
        entries = batch.filter("pickup_date IS NOT NULL")
        ledger = target.table_or_empty(
            "counted_trips", entries.schema, partition_by_pickup(self.unit)
        )
        ledger, changes, changed_partitions = append_changes(
            ledger, entries, TRIP_KEY, self._news
        )
        hour = truncate_to_hour("pickup_date").alias("pickup_hour")
        deltas = changes.select(hour, "pickup_location_id", "trips", "amount")
        totals = _get_result_table(
            ledger, target, self.table_name, self._added(deltas), "pickup_hour"
        )
        updated_df = self._added(
            totals.read(partitions=changed_partitions).union(deltas)
        )
        return [ledger, totals.replace(updated_df, changed_partitions)]

    @staticmethod
    def _news(history: DataFrame) -> DataFrame:
        """Return the latest version of each new or updated trip, with count and amount deltas."""
        version = struct(*_VERSION_ORDER_THROUGH_AMOUNT)
        return (
            history.groupBy(*TRIP_SORT_KEY)
            .agg(
                F.max(version).alias("now"),
                F.max(when(~col(IS_NEW), version)).alias("was"),
            )
            .filter("now IS DISTINCT FROM was")
            .selectExpr(
                *TRIP_KEY,
                "now.*",
                "if(was IS NULL, 1L, 0L) AS trips",
                "zeroifnull(now.total_amount) - zeroifnull(was.total_amount) AS amount",
            )
        )

    @staticmethod
    def _added(df: DataFrame) -> DataFrame:
        return df.groupBy("pickup_hour", "pickup_location_id").agg(
            F.sum("trips").alias("trips"), sum_money("amount").alias("amount")
        )


@dataclass(frozen=True)
class CheckLoads(StreamJob):
    """Track counts of total, incomplete-key and duplicate-key rows per feed and load hour."""

    unit: Unit = "day"

    table_name = "load_checks"
    columns = ("feed", "loaded_at", *TRIP_KEY)
    _key = ("feed", "load_hour", *TRIP_KEY)
    _counts = ("row_count", "incomplete_rows", "unexpected_count")

    def apply(self, batch: DataFrame, target: Namespace) -> list[Table]:
        hourly_df = batch.withColumn("load_hour", truncate_to_hour("loaded_at"))
        entries = hourly_df.selectExpr(*self._key, "1L AS row_count")
        partitioning = Partitioning(f"load_{self.unit}", "load_hour", self.unit)
        ledger = target.table_or_empty("loaded_trip_keys", entries.schema, partitioning)
        ledger, changes, changed_partitions = append_changes(
            ledger, entries, self._key, self._news
        )
        deltas = changes.drop(*TRIP_KEY)
        checks = _get_result_table(
            ledger, target, self.table_name, self._added(deltas), "load_hour"
        )
        updated_df = self._added(
            checks.read(deltas.columns, changed_partitions).union(deltas)
        )
        return [ledger, checks.replace(updated_df, changed_partitions)]

    def _news(self, history: DataFrame) -> DataFrame:
        """Return the count deltas for each feed, load hour and trip key with new rows."""
        previous_count = when(~col(IS_NEW), col("row_count"))
        return (
            history.groupBy(*self._key)
            .agg(total("row_count").alias("now"), total(previous_count).alias("was"))
            .filter("now > was")
            .withColumn("complete", all_not_null(TRIP_KEY))
            .selectExpr(
                *self._key,
                "now - was AS row_count",
                "if(complete, 0, now - was) AS incomplete_rows",
                "if(complete, if(now > 1, now, 0) - if(was > 1, was, 0), 0) AS unexpected_count",
            )
        )

    def _added(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("feed", "load_hour")
            .agg(*[F.sum(name).alias(name) for name in self._counts])
            .withColumn("success", expr("incomplete_rows = 0 AND unexpected_count = 0"))
        )


@dataclass(frozen=True)
class MatchFeeds(StreamJob):
    """Reconcile trips present in both feeds, comparing the latest amount from each."""

    unit: Unit = "day"

    table_name = "cross_feed_matches"
    columns = ("feed", *TRIP_KEY, "loaded_at", "total_amount")

    def apply(self, batch: DataFrame, target: Namespace) -> list[Table]:
        version = struct("loaded_at", "total_amount")
        feed_columns = [
            when(col("feed") == feed, version).alias(feed) for feed in (YELLOW, GREEN)
        ]
        entries = batch.filter(all_not_null(TRIP_KEY)).select(*TRIP_KEY, *feed_columns)
        ledger = target.table_or_empty(
            "reported_trips", entries.schema, partition_by_pickup(self.unit)
        )
        ledger, changes, changed_partitions = append_changes(
            ledger, entries, TRIP_KEY, self._news
        )
        matched_df = changes.filter(all_not_null([YELLOW, GREEN])).selectExpr(
            *TRIP_KEY,
            f"{YELLOW}.total_amount AS yellow_amount",
            f"{GREEN}.total_amount AS green_amount",
            f"{YELLOW}.total_amount <=> {GREEN}.total_amount AS agree",
        )
        matches = _get_result_table(
            ledger, target, self.table_name, matched_df, "pickup_date"
        )
        combined_df = union_with_source(
            {True: matched_df, False: matches.read(partitions=changed_partitions)},
            IS_NEW,
        )
        updated_df = deduplicate_by_key(
            combined_df, TRIP_SORT_KEY, order=[IS_NEW]
        ).drop(IS_NEW)
        return [ledger, matches.replace(updated_df, changed_partitions)]

    @staticmethod
    def _news(history: DataFrame) -> DataFrame:
        """Return each trip in the batch, with one column per feed holding its latest version."""
        latest_versions = [F.max(feed).alias(feed) for feed in (YELLOW, GREEN)]
        trips = history.groupBy(*TRIP_SORT_KEY).agg(
            *latest_versions, bool_or(IS_NEW).alias("in_batch")
        )
        return trips.filter("in_batch").drop("in_batch")


def _get_result_table(
    ledger: Table,
    target: Namespace,
    name: str,
    template_df: DataFrame,
    time_column: str,
) -> Table:
    """Return a job's result table, with partitions aligned to those of its ledger."""
    partitioning = replace(ledger.version.partitioning, column=time_column)
    return target.table_or_empty(name, template_df.schema, partitioning)
