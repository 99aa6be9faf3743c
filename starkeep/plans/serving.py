"""Expose the curated tables to SQL users and external tools under stable names and paths."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql.functions import lit, map_from_arrays

from starkeep.model import STAR
from starkeep.parallel import parallel_map
from starkeep.sources.catalog import Schema
from starkeep.sources.files import Folder
from starkeep.sources.tables import Table, require_format, write_partitions
from starkeep.sources.warehouse import CURATED, Warehouse


class ServedTable(NamedTuple):
    """A served table's catalog name and the path to its plain Parquet files."""

    name: str
    path: str


def serve_tables(
    warehouse: Warehouse,
    table_names: Sequence[str] = tuple(STAR),
    schema: str = CURATED,
    take_over: bool = False,
) -> dict[str, ServedTable]:
    """Publish a snapshot of the curated tables that can be read without this library.

    Catalog names switch to the new version atomically, without copying data. Changed partitions
    are copied to each path, which is unavailable during the swap but never exposes mixed versions.
    Raises `UnsupportedFormat`, and serves nothing, if a table or path uses a format such as Delta.

    Refreshes and streams may run concurrently, but only one job can serve at a time. Use
    `take_over` to break a stale lock left by a killed job.
    """
    with warehouse.zone("serving").locked(take_over):
        tables = warehouse.curated.tables(table_names)
        paths = {
            n: warehouse.served_path(CURATED, table.kind, n)
            for n, table in tables.items()
        }
        for name, table in tables.items():
            table.version.require_plain_files()
            require_format(Folder(warehouse.spark, paths[name]), "parquet")
        parallel_map(
            warehouse.spark, lambda name: _sync_files(tables[name], paths[name]), tables
        )
        catalog = Schema(warehouse, schema)
        return {
            name: ServedTable(catalog.publish(table), paths[name])
            for name, table in tables.items()
        }


def _sync_files(table: Table, path: str) -> None:
    """Sync the files at `path` with the table. Each file name is prefixed with its partition ID.

    Stale files are moved to a sibling `_retired` folder; nothing is deleted.
    """
    parent, _, live_dir = path.rpartition("/")
    folder = Folder(table.spark, parent)
    attempt_id = f"{live_dir}-{uuid4().hex}"
    staging_dir, swap_dir, retired_dir = (
        f"_{step}/{attempt_id}" for step in ("staged", "swapping", "retired")
    )
    partition_ids = table.version.partition_ids()
    existing_files = {file: file.partition("-")[0] for file in folder.names(live_dir)}
    unchanged_ids = set(existing_files.values()) & set(partition_ids.values())
    missing_ids = {
        label: partition_id
        for label, partition_id in partition_ids.items()
        if partition_id not in unchanged_ids
    }
    new_files = _export_partitions(
        table,
        missing_ids,
        Folder(table.spark, f"{parent}/{staging_dir}"),
        bool(unchanged_ids),
    )

    if folder.exists(live_dir):
        folder.move(live_dir, swap_dir)
    for file, partition_id in existing_files.items():
        if partition_id not in unchanged_ids:
            folder.move(f"{swap_dir}/{file}", f"{retired_dir}/{file}")
    for file, name in new_files.items():
        folder.move(f"{staging_dir}/{file}", f"{swap_dir}/{name}")
    folder.move(swap_dir, live_dir)


def _export_partitions(
    table: Table,
    partition_ids: dict[str, str],
    staging_folder: Folder,
    has_unchanged_partitions: bool,
) -> dict[str, str]:
    """Stage the given partitions and return a mapping of staged files to their served names."""
    partitioning = table.version.partitioning
    df = table.read(partitions=partition_ids)
    written_ids = []
    if partition_ids:
        id_by_label = map_from_arrays(
            lit(list(partition_ids)), lit(list(partition_ids.values()))
        )
        with_id_df = df.withColumn(
            "_id", id_by_label[partitioning.label() if partitioning else lit("")]
        )
        written_ids = list(write_partitions(with_id_df, "_id", staging_folder.path))
    if not written_ids and not has_unchanged_partitions:
        # Readers of an empty table still need one file to infer the schema.
        written_ids = ["empty"]
        df.limit(0).write.parquet(f"{staging_folder.path}/_id=empty")
    return {
        f"_id={partition_id}/{file}": f"{partition_id}-{file}"
        for partition_id in written_ids
        for file in staging_folder.names(f"_id={partition_id}")
        if file.endswith(".parquet")
    }
