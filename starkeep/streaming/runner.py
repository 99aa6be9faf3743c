"""Run a job on each micro-batch of new feed files with exactly-once semantics.

Spark's checkpoint tracks the files in each batch and replays the last batch after a restart. All
table changes are committed atomically with the batch ID, so replayed batches are skipped and
interrupted batches leave no partial results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from concurrent.futures import Future
from dataclasses import replace
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starkeep.model import FACT_TRIPS, TRIP_SCHEMA
from starkeep.operators.union import union_with_source
from starkeep.sources.files import Folder
from starkeep.sources.namespace import Namespace
from starkeep.sources.scratch import temporary_scratch
from starkeep.sources.tables import Table
from starkeep.sources.warehouse import UNSET, Warehouse

_UNLIMITED_FILE_AGE_DAYS = 36_500


class StreamJob(ABC):
    """Base class for jobs that process a stream in micro-batches.

    table_name: the job's main table, also used to name its checkpoint.
    columns: the required input columns, from `feed` and the trip columns. Spark prunes columns
        only before `foreachBatch`, so these are selected up front to avoid reading the rest.
    """

    table_name: ClassVar[str]
    columns: ClassVar[Sequence[str]]

    @abstractmethod
    def apply(self, batch: DataFrame, target: Namespace) -> list[Table]:
        """Write the batch's changes and return the tables to commit atomically."""


def read_trip_stream(
    warehouse: Warehouse,
    files_per_batch: int | None = None,
    max_file_days: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from the trip feed folders, adding a `feed` column.

    A running stream tracks the name of every file it has read. With `max_file_days`, it evicts
    entries more than that many days older than the newest file and skips new files of that age.
    """

    def read_feed_stream(feed: str) -> DataFrame:
        # By default Spark skips files that are a week older than the newest one it has seen.
        options = {
            "maxFileAge": f"{max_file_days or _UNLIMITED_FILE_AGE_DAYS}d",
            "recursiveFileLookup": True,
        }
        if files_per_batch:
            options["maxFilesPerTrigger"] = files_per_batch
        folder = Folder(
            warehouse.spark, warehouse.standardized.path(feed, FACT_TRIPS.kind)
        )
        folder.make()
        reader = warehouse.spark.readStream.schema(TRIP_SCHEMA).options(**options)
        return reader.parquet(folder.path)

    return union_with_source(
        {feed: read_feed_stream(feed) for feed in FACT_TRIPS.feeds}, "feed"
    )


def start_stream(
    warehouse: Warehouse,
    job: StreamJob,
    repo: str = UNSET,
    branch: str = UNSET,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
    max_file_days: int | None = None,
) -> StreamingQuery:
    """Start a streaming job, or resume it from its checkpoint.

    `every` is the trigger interval, such as '5 minutes'. Without it, the job processes available
    files and stops. Rows loaded into the feeds, rather than delivered as files, are applied first.
    """
    target = warehouse.target(repo, branch)
    _process_loaded_folders(warehouse, job, target)
    # Batch IDs and the query ID are both scoped to a checkpoint, so track progress by query ID.
    query_id: Future[str] = Future()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        progress_key = f"stream/{query_id.result()}"
        if batch_id > target.state().marks.get(progress_key, -1):
            with temporary_scratch(warehouse.spark):
                target.commit(*job.apply(batch, target), marks={progress_key: batch_id})

    query = (
        read_trip_stream(warehouse, files_per_batch, max_file_days)
        .selectExpr(*job.columns)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{target.root}/_streams/{job.table_name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    query_id.set_result(query.id)
    return query


def _process_loaded_folders(
    warehouse: Warehouse, job: StreamJob, target: Namespace
) -> None:
    """Run the job on all loaded feed folders it has not yet processed, as a single batch."""
    progress_key = f"stream-loads/{job.table_name}"
    processed = target.state().marks.get(progress_key, [])
    pending = {}
    for feed in FACT_TRIPS.feeds:
        loaded = warehouse.standardized.loaded(feed, FACT_TRIPS.kind)
        if loaded and (
            folders := tuple(f for f in loaded.folders if f not in processed)
        ):
            pending[feed] = replace(loaded, folders=folders)
    if not pending:
        return
    batch = union_with_source(
        {feed: pending[feed].read(warehouse.spark) for feed in pending}, "feed"
    )
    processed = [
        *processed,
        *(folder for version in pending.values() for folder in version.folders),
    ]
    with temporary_scratch(warehouse.spark):
        target.commit(
            *job.apply(batch.selectExpr(*job.columns), target),
            marks={progress_key: processed},
        )
