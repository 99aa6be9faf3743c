"""The check log: one row per quality run and table. Runs only ever append to it."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when
from pyspark.sql.types import StructType

from starkeep.errors import ConcurrentModification
from starkeep.functions.clock import timestamp_ntz_literal
from starkeep.operators.joins import join_many_to_one
from starkeep.operators.sizing import materialize_if_expensive
from starkeep.sources.catalog import Schema
from starkeep.sources.tables import Table, TableVersion, write_partitions
from starkeep.sources.warehouse import QUALITY, Warehouse

CHECK_LOG = "check_log"
SERVED_LOG = "default.data_quality_results"

# Partition column that gives each log entry (one per run and table) its own folder.
ENTRY = "entry"

LOG_SCHEMA = """
    job_id string, checked_at timestamp_ntz, repo string, branch string, table_name string,
    expectation_success string, expectation_result string"""


class CheckLog:
    """A log table shared by runs on all branches, created on the first append."""

    def __init__(self, warehouse: Warehouse, name: str = CHECK_LOG) -> None:
        self._warehouse = warehouse
        self._zone = warehouse.zone(QUALITY)
        self._name = name
        self._schema = StructType.fromDDL(LOG_SCHEMA)

    def table(self) -> Table:
        """Return the current snapshot of the log table."""
        return self._zone.table_or_empty(self._name, self._schema)

    def archive_table(self) -> Table:
        """Return the table of checks that `archive` has moved out of the log."""
        return self._zone.table_or_empty(f"{self._name}_archive", self._schema)

    def of_run(
        self, job_id: str, checked_at: datetime, repo: str, branch: str
    ) -> DataFrame:
        """Return the rows logged by the given run."""
        log_df = self.table().read()
        return log_df.filter(
            (col("job_id") == job_id)
            & (col("checked_at") == timestamp_ntz_literal(checked_at.isoformat()))
            & (col("repo") == repo)
            & (col("branch") == branch)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows atomically. Values are not interpolated into SQL, so they need no escaping."""
        staged_version = self.table().write(df)
        self._change(lambda log: [log.append(staged_version)])

    def write_entries(self, df: DataFrame) -> dict[str, TableVersion]:
        """Stage rows partitioned by `ENTRY` so that each entry can be appended separately."""
        folders = write_partitions(df, ENTRY, self.table().new_folder())
        return {
            entry_key: TableVersion(self._schema, (folder,))
            for entry_key, folder in folders.items()
        }

    def append_entry(self, entry_key: str, staged_version: TableVersion) -> None:
        """Append an entry idempotently. Commit conflict detection prevents concurrent duplicates."""

        def append_if_absent(log: Table) -> list[Table]:
            exists = any(
                folder.endswith(f"/{ENTRY}={entry_key}")
                for folder in log.version.folders
            )
            return [] if exists else [log.append(staged_version)]

        self._change(append_if_absent)

    def serve(self, name: str = SERVED_LOG) -> None:
        """Publish the log as `schema.table` now and after every change, creating it if missing."""
        # Publish first so that an unusable name fails here rather than in every later run.
        self._publish(self.table(), name)
        self._change(lambda log: [log.marked(served_as=name)])

    def archive(self, cutoff: datetime) -> None:
        """Move checks older than `cutoff` to the archive table and compact the rest.

        The latest check of each table on each branch is retained regardless of age. Both tables
        are updated in one commit, which preserves concurrent appends.
        """
        log = self.table()
        series_key = ["repo", "branch", "table_name"]
        latest_df = (
            log.read().groupBy(*series_key).agg(F.max("checked_at").alias("latest"))
        )
        should_archive = col("checked_at") < least(
            "latest", timestamp_ntz_literal(cutoff.isoformat())
        )
        classified_df = (
            join_many_to_one(
                log.read(),
                materialize_if_expensive(latest_df, "latest-checks"),
                series_key,
                null_safe=True,
            )
            .select(
                *self._schema.names,
                when(should_archive, "old").otherwise("kept").alias("age"),
            )
            .hint("rebalance")
        )
        folders = write_partitions(classified_df, "age", log.new_folder())
        retained, archived = (
            TableVersion(self._schema, (folders[age],) if age in folders else ())
            for age in ("kept", "old")
        )
        self._change(
            lambda current_log: [
                log.replace(retained).rebased(current_log),
                self.archive_table().append(archived),
            ]
        )

    def _change(self, build_updates: Callable[[Table], list[Table]]) -> None:
        # Runs on other branches may append concurrently. Appends are independent, so retrying is safe.
        while True:
            updated_tables = build_updates(self.table())
            with suppress(ConcurrentModification):
                self._zone.commit(*updated_tables)
                break
        # Publishing can race too: a writer that published a stale version detects it and republishes.
        published_version = None
        while (
            log := self.table()
        ).version != published_version and "served_as" in log.version.marks:
            self._publish(log, log.version.marks["served_as"])
            published_version = log.version

    def _publish(self, log: Table, full_name: str) -> None:
        schema, _, name = full_name.rpartition(".")
        Schema(self._warehouse, schema or "default").publish(log, name)


def log_results(
    warehouse: Warehouse, results_df: DataFrame, log_table: str | None
) -> DataFrame:
    """Append the results to `log_table`, if given, and return them unchanged."""
    if log_table:
        CheckLog(warehouse, log_table).append(results_df)
    return results_df
