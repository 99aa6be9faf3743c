"""Versioned tables backed by immutable Parquet folders.

A job writes new folders alongside the existing ones and receives a new `Table`. Changes become
visible only after `Namespace.commit`, so a failed write exposes no partial data and readers of
older versions are unaffected.
"""

from __future__ import annotations

import dataclasses
import hashlib
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, spark_partition_id
from pyspark.sql.types import StructType

from starkeep.errors import ConcurrentModification, SchemaMismatch, UnsupportedFormat
from starkeep.functions.clock import day_of, truncate_to_month
from starkeep.functions.columns import quote_identifiers, string_literal
from starkeep.operators.union import validate_schema
from starkeep.sources.files import Folder
from starkeep.sources.literal import create_literal_df

Unit = Literal["month", "day"]

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Plain file formats, and the metadata folders that identify transactional table formats.
_FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet")
_FORMAT_BY_LOG = {"_delta_log": "delta", ".hoodie": "hudi", "metadata": "iceberg"}

_VERSIONS_FOLDER = "_versions"

# Salt buckets per partition on write. Spark further splits large buckets by size.
_SPLITS_PER_PARTITION = 4

# At this average row count, files are large enough that merging them isn't worth a shuffle.
_TARGET_ROWS_PER_FILE = 50_000


def digest(*parts: str) -> str:
    """Return the first 16 hex digits of the SHA-256 hash of the given strings."""
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def write_partitions(df: DataFrame, column: str, folder: str) -> dict[str, str]:
    """Write `df` partitioned by `column` in one job and return the paths by partition value."""
    df.write.partitionBy(column).parquet(folder)
    names = [name for name in Folder(df.sparkSession, folder).names() if "=" in name]
    return {name.partition("=")[2]: f"{folder}/{name}" for name in names}


def require_format(folder: Folder, format: str) -> None:
    """Raise if another table format manages the folder, as its files can't be read directly."""
    for log_folder, table_format in _FORMAT_BY_LOG.items():
        if table_format != format and folder.exists(log_folder):
            raise UnsupportedFormat(
                f"{folder.path} is a table in {table_format} format, not {format}"
            )


@dataclass(frozen=True)
class Partitioning:
    """Time partition spec: one `name=<first day>` folder per month or day, plus one for nulls."""

    name: str
    column: str
    unit: Unit = "month"

    def value(self) -> Column:
        """Return an expression for each row's partition value."""
        return {"month": truncate_to_month, "day": day_of}[self.unit](self.column)

    def label(self) -> Column:
        """Return an expression for each row's partition label, as used in folder names."""
        return coalesce(self.value().cast("string"), lit(NULL_PARTITION))

    def row_counts(self, df: DataFrame) -> dict[str, int]:
        """Collect row counts by partition. The result size is bounded by the date range."""
        counts = (
            df.groupBy(self.value().alias("day"))
            .count()
            .selectExpr("string(day)", "count")
        )
        return {label or NULL_PARTITION: count for label, count in counts.collect()}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition labels in `df`."""
        return set(self.row_counts(df))


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot, defined by a schema and its data folders."""

    schema: StructType
    folders: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    format: str = "parquet"
    # Job metadata for this version, such as a feed's merge progress.
    marks: Mapping[str, Any] = field(default_factory=dict)
    # File names in the externally managed folder, if any, at the time it was opened.
    files: tuple[str, ...] = ()

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, format: str = "parquet"
    ) -> TableVersion:
        """Snapshot the data currently at `path` and infer its schema. No data is copied."""
        df = spark.read.format(format).load(path)
        files = df.inputFiles() if format in _FILE_FORMATS else []
        names = sorted({file.rpartition("/")[2] for file in files})
        return cls(df.schema, (path,), format=format, files=tuple(names))

    @property
    def id(self) -> str:
        """A short fingerprint that two versions share only if they contain the same rows."""
        return digest(self.schema.simpleString(), *self.folders, *self.files)

    @property
    def file_condition(self) -> str:
        """A SQL predicate that excludes files added externally after the snapshot."""
        if not self.files:
            return "true"
        is_managed = f"contains(_metadata.file_path, '/{_VERSIONS_FOLDER}/')"
        return f"({is_managed} OR _metadata.file_name IN ({', '.join(map(string_literal, self.files))}))"

    def is_file(self, folder: str) -> bool:
        """Return whether a `folders` entry is a single file, as can happen with extract tables."""
        return self.files == (folder.rpartition("/")[2],)

    def require_plain_files(self) -> None:
        """Raise for non-file formats, whose native readers would keep seeing stale data."""
        if self.format not in _FILE_FORMATS:
            raise UnsupportedFormat(
                f"A table in {self.format} format can be read, but no more"
            )

    @property
    def partitions(self) -> set[str]:
        """The labels of the partitions that contain data."""
        return {self.partition_of(folder) for folder in self.folders}

    def partition_of(self, folder: str) -> str:
        """Return a folder's partition label, or an empty string if the table is unpartitioned."""
        return folder.rpartition("=")[2] if self.partitioning else ""

    def partition_ids(self) -> dict[str, str]:
        """Return a fingerprint per partition that changes whenever its data may have changed."""
        ids = {}
        empty_id = dataclasses.replace(self, folders=()).id
        for folder in self.folders:
            label = self.partition_of(folder)
            ids[label] = digest(ids.get(label, empty_id), folder)
        return ids

    def read(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read this version, optionally pruning to `partitions` before listing files."""
        selected = self.partitions if partitions is None else partitions
        folders = [
            folder for folder in self.folders if self.partition_of(folder) in selected
        ]
        if not folders:
            return create_literal_df(spark, [], self.schema)
        df = spark.read.schema(self.schema).format(self.format).load(folders)
        needs_file_filter = self.files and not any(map(self.is_file, folders))
        return df.filter(self.file_condition) if needs_file_filter else df

    def to_json(self) -> dict[str, Any]:
        """Serialize this version to a JSON-compatible dict for a commit file."""
        partitioning = self.partitioning and dataclasses.asdict(self.partitioning)
        return {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "partitioning": partitioning,
        }

    @classmethod
    def from_json(cls, entry: Mapping[str, Any]) -> TableVersion:
        """Deserialize a version produced by `to_json`."""
        return cls(
            StructType.fromJson(entry["schema"]),
            tuple(entry["folders"]),
            entry["partitioning"] and Partitioning(**entry["partitioning"]),
            entry["format"],
            entry["marks"],
            tuple(entry.get("files", ())),
        )


@dataclass(frozen=True)
class Table:
    """A table pinned to one version. Modifications return a new `Table` to commit."""

    spark: SparkSession
    kind: str
    name: str
    path: str
    version: TableVersion
    # The committed version this instance is based on, or None for a new table.
    base: TableVersion | None

    def read(
        self,
        columns: str | Sequence[str] | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read one column, a list of columns, or all columns (the default, or `*`)."""
        df = self.version.read(self.spark, partitions)
        names = [columns] if isinstance(columns, str) else list(columns or ["*"])
        if names == ["*"]:
            return df
        missing = [name for name in names if name not in self.version.schema.names]
        if missing:
            raise SchemaMismatch(
                f"Table {self.name} has no column {', '.join(missing)}"
            )
        return df.selectExpr(*quote_identifiers(names))

    def write(self, df: DataFrame, clustered: bool = False) -> TableVersion:
        """Stage `df` in a new folder with this table's partitioning, leaving the table unchanged.

        Set `clustered` to skip the `cluster` shuffle if `df` is already clustered by partition.
        """
        partitioning = self.version.partitioning
        if partitioning is None:
            folder = self.new_folder()
            df.write.parquet(folder)
            return TableVersion(df.schema, (folder,))
        clustered_df = df if clustered else self.cluster(df)
        output_df = clustered_df.withColumn(partitioning.name, partitioning.value())
        folders = write_partitions(output_df, partitioning.name, self.new_folder())
        return TableVersion(df.schema, tuple(folders.values()), partitioning)

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition value to avoid writing many small files.

        Salting spreads each partition across tasks, even if most of its rows are duplicates.
        """
        partitioning = self.version.partitioning
        if partitioning is None:
            return df
        salt = spark_partition_id() % _SPLITS_PER_PARTITION
        shuffle_keys = {"_partition": partitioning.value(), "_salt": salt}
        return (
            df.withColumns(shuffle_keys)
            .hint("rebalance", *shuffle_keys)
            .drop(*shuffle_keys)
        )

    def cluster_if_scattered(self, df: DataFrame) -> DataFrame:
        """Apply `cluster` unless `df` is already spread across tasks and would yield large files.

        The check costs an extra scan of one column, so use this for file-backed DataFrames.
        """
        partitioning = self.version.partitioning
        if partitioning is None:
            return df
        assignments = df.select(
            spark_partition_id().alias("task"), partitioning.value().alias("to")
        )
        file_stats = assignments.groupBy("task", "to").count()
        task_stats = file_stats.groupBy("task").agg(
            expr("count(*) AS files"), expr("sum(count) AS size")
        )
        has_large_files = f"sum(size) >= {_TARGET_ROWS_PER_FILE} * sum(files)"
        is_balanced = f"sum(size) >= {_SPLITS_PER_PARTITION} * max(size)"
        (skip_shuffle,) = task_stats.selectExpr(
            f"{has_large_files} AND {is_balanced}"
        ).first()
        return df if skip_shuffle else self.cluster(df)

    def new_folder(self) -> str:
        """Return a unique path for a new data folder of this table."""
        self.version.require_plain_files()
        return f"{self.path}/{_VERSIONS_FOLDER}/{uuid4().hex}"

    def replace(
        self, data: DataFrame | TableVersion, partitions: Collection[str] | None = None
    ) -> Table:
        """Return the table with all rows, or only those in `partitions`, overwritten by `data`.

        Extra columns in `data` are allowed, but the table doesn't expose them.
        """
        current = self.version
        existing_folders = [] if partitions is None else current.folders
        return self._with(
            [f for f in existing_folders if current.partition_of(f) not in partitions],
            data,
        )

    def append(self, data: DataFrame | TableVersion) -> Table:
        """Return the table with `data` appended, without rewriting existing Parquet files."""
        table = self.in_parquet()
        return table._with(table.version.folders, data)

    def in_parquet(self) -> Table:
        """Return the table, converting it to Parquet if it is in another format."""
        return self if self.version.format == "parquet" else self.replace(self.read())

    def laid_out(self, partitioning: Partitioning | None) -> Table:
        """Return the table rewritten with `partitioning`, unless it is already partitioned."""
        if self.version.partitioning or not partitioning:
            return self
        empty = self.emptied(partitioning)
        return empty.replace(
            empty.write(empty.cluster_if_scattered(self.read()), clustered=True)
        )

    def compacted(self, max_folders: int = 1) -> Table:
        """Compact each partition with more than `max_folders` folders into a single folder."""
        folder_counts = Counter(map(self.version.partition_of, self.version.folders))
        fragmented = {
            label for label, count in folder_counts.items() if count > max_folders
        }
        if not fragmented:
            return self
        df = self.read(partitions=fragmented)
        return self.replace(
            df if self.version.partitioning else df.hint("rebalance"), fragmented
        )

    def rebased(self, current: Table) -> Table:
        """Rebase this change onto `current`, preserving rows appended since the base version."""
        base_folders = set(self.base.folders if self.base else ())
        if not base_folders <= set(current.version.folders):
            raise ConcurrentModification(
                f"{self.path} was rewritten since it was read; run again"
            )
        appended = [
            folder for folder in current.version.folders if folder not in base_folders
        ]
        folders = (*self.version.folders, *appended)
        marks = current.version.marks
        return current.at(
            dataclasses.replace(self.version, folders=folders, marks=marks)
        )

    def marked(self, **marks: Any) -> Table:
        """Return the table with added metadata, to be committed atomically with its data."""
        return self.at(
            dataclasses.replace(self.version, marks={**self.version.marks, **marks})
        )

    def emptied(self, partitioning: Partitioning | None) -> Table:
        """Return an empty copy of the table with the given partitioning."""
        return self.at(
            dataclasses.replace(self.version, folders=(), partitioning=partitioning)
        )

    def at(self, version: TableVersion) -> Table:
        """Return the table pinned to `version`, which may come from another zone or branch."""
        return dataclasses.replace(self, version=version)

    def _with(self, folders: Sequence[str], data: DataFrame | TableVersion) -> Table:
        validate_schema(
            data.schema, self.version.schema, f"Data for {self.name}", extras=True
        )
        staged = data if isinstance(data, TableVersion) else self.write(data)
        changes = {
            "folders": (*folders, *staged.folders),
            "format": staged.format,
            "files": self.version.files if folders else (),
        }
        return self.at(dataclasses.replace(self.version, **changes))
