"""Replay stored feeds through a streaming job to test it on historical data."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit, percentile

from starkeep.functions.clock import epoch_days
from starkeep.model import FACT_TRIPS
from starkeep.operators.union import union_by_name
from starkeep.parallel import parallel_map
from starkeep.sources.warehouse import Warehouse
from starkeep.streaming.runner import StreamJob, start_stream


def replay_feeds(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    job: StreamJob,
    deliveries: int = 3,
) -> None:
    """Replay all feed rows, unchanged, into a warehouse in roughly equal chunks by load day.

    The job starts after each chunk is written and stops once caught up, as in a scheduled run.
    Every chunk after the first is therefore processed by a stream resumed from its checkpoint.
    """
    for period_filter in _build_load_period_filters(
        union_by_name(feeds.values()), deliveries
    ):
        _append_to_feeds(
            warehouse, {feed: df.filter(period_filter) for feed, df in feeds.items()}
        )
        start_stream(warehouse, job).awaitTermination()


def _append_to_feeds(warehouse: Warehouse, feeds: Mapping[str, DataFrame]) -> None:
    def append(feed: str) -> None:
        feeds[feed].write.mode("append").parquet(
            warehouse.standardized.path(feed, FACT_TRIPS.kind)
        )

    parallel_map(warehouse.spark, append, feeds)


def _build_load_period_filters(trips: DataFrame, num_periods: int) -> list[Column]:
    """Build disjoint filters that cover all rows. Null load times fall in the first period.

    Computing the period boundaries requires one count per load day.
    """
    quantiles = [i / num_periods for i in range(1, num_periods + 1)]
    last_days = (
        trips.agg(percentile(epoch_days("loaded_at"), quantiles)).first()[0] or []
    )
    boundaries = [date_from_unix_date(lit(int(day) + 1)) for day in last_days[:-1]]
    loaded_at = col("loaded_at")
    boundary_filters = [
        loaded_at.isNotNull() & (loaded_at >= boundary.cast("timestamp_ntz"))
        for boundary in boundaries
    ]
    return [
        start & ~end
        for start, end in pairwise([lit(True), *boundary_filters, lit(False)])
    ]
