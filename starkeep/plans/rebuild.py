"""Rebuild the fact table from scratch by replaying the feeds' loads month by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    element_at,
    explode,
    expr,
    lit,
    nullif,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from starkeep.functions.clock import epoch_days, truncate_to_month
from starkeep.functions.columns import MONEY_TYPE, sum_money
from starkeep.model import FACT_TRIPS, TRIP_SCHEMA
from starkeep.operators.merge import INSERT, UPDATE
from starkeep.operators.replay import replay_batches
from starkeep.plans.refresh import read_feeds
from starkeep.plans.run import COMMITTED, ProgressCallback, log_progress
from starkeep.sources.tables import Table, TableVersion, write_partitions
from starkeep.sources.warehouse import UNSET, Warehouse

REBUILT_TABLE = "fact_trips_rebuilt"
REPLAY_LOG_TABLE = "replayed_loads"

_LOG_SCHEMA = f"load_month date, inserted long, updated long, rows_after long, amount_after {MONEY_TYPE}"

# Sentinel for null load times. Sorts before all months, which use the epoch day they start on.
_NO_MONTH = -(2**31)


def replay_loads(
    warehouse: Warehouse,
    repo: str = UNSET,
    branch: str = UNSET,
    months_per_commit: int = 12,
    progress: ProgressCallback = log_progress,
) -> list[Table]:
    """Merge the load months in chronological order and return the rebuilt table and replay log.

    The log records each month's insert and update counts and the table's resulting totals.
    The table, log and a checkpoint of the last applied month are committed atomically, so an
    interrupted rebuild resumes at the next month. After a completed rebuild, it starts from scratch.
    The result is written to a separate table and does not overwrite the fact table.
    """
    target = warehouse.target(repo, branch)
    trip_schema = StructType.fromDDL(TRIP_SCHEMA)
    rebuilt = target.table_or_empty(REBUILT_TABLE, trip_schema, kind=FACT_TRIPS.kind)
    log = target.table_or_empty(REPLAY_LOG_TABLE, StructType.fromDDL(_LOG_SCHEMA))
    checkpoint_month = rebuilt.version.marks.get("stopped_after")
    if checkpoint_month is None:
        rebuilt, log, checkpoint_month = (
            rebuilt.emptied(None),
            log.emptied(None),
            _NO_MONTH - 1,
        )

    feeds_df = read_feeds(warehouse, FACT_TRIPS)
    month = coalesce(epoch_days(truncate_to_month("loaded_at")), lit(_NO_MONTH))
    pending_months = sorted(
        m
        for (m,) in feeds_df.select(month).distinct().collect()
        if m > checkpoint_month
    )

    for offset in range(0, len(pending_months), months_per_commit):
        months = pending_months[offset : offset + months_per_commit]
        batch_no = array_position(lit(months), month).cast("int")
        batches_df = feeds_df.withColumn("batch_no", batch_no).filter("batch_no > 0")
        versions_df = replay_batches(
            rebuilt.read(), batches_df, len(months), FACT_TRIPS.rule
        )
        current, history = _write_versions(versions_df, rebuilt.new_folder())
        rebuilt, log = target.commit(
            rebuilt.replace(current).marked(stopped_after=months[-1]),
            log.append(_build_log_entries(history.read(warehouse.spark), months)),
        )
        progress(COMMITTED, REBUILT_TABLE)
    return target.commit(rebuilt.marked(stopped_after=None), log)


def _write_versions(
    versions_df: DataFrame, folder: str
) -> tuple[TableVersion, TableVersion]:
    """Write row versions in one pass and return the current snapshot and the full history."""
    status = when(col("replaced_in").isNull(), "current").otherwise("replaced")
    folders = write_partitions(
        versions_df.withColumn("status", status), "status", folder
    )
    current = (folders["current"],) if "current" in folders else ()
    return TableVersion(versions_df.schema, current), TableVersion(
        versions_df.schema, tuple(folders.values())
    )


def _build_log_entries(history_df: DataFrame, months: Sequence[int]) -> DataFrame:
    """Compute monthly merge counts and running totals, counting each row version until replaced."""
    additions_df = history_df.selectExpr(
        "batch_no", "action", "1 AS row_count", "total_amount"
    )
    retractions_df = history_df.filter("replaced_in IS NOT NULL").selectExpr(
        "replaced_in", "NULL", "-1", "-total_amount"
    )
    batch_deltas_df = (
        additions_df.union(retractions_df)
        .groupBy("batch_no")
        .agg(
            count_if(col("action") == INSERT).alias("inserted"),
            count_if(col("action") == UPDATE).alias("updated"),
            F.sum("row_count").alias("row_count"),
            sum_money("total_amount").alias("amount"),
        )
    )
    month = nullif(element_at(lit(list(months)), col("after")), lit(_NO_MONTH))
    return (
        batch_deltas_df.withColumn(
            "after", explode(sequence("batch_no", lit(len(months))))
        )
        .filter("after > 0")
        .groupBy(date_from_unix_date(month).alias("load_month"))
        .agg(
            expr("sum(if(batch_no = after, inserted, 0)) AS inserted"),
            expr("sum(if(batch_no = after, updated, 0)) AS updated"),
            F.sum("row_count").alias("rows_after"),
            sum_money("amount").alias("amount_after"),
        )
    )
