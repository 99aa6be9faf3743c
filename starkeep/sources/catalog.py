"""Publish table snapshots to the catalog so they can be queried by name.

A table's folders are registered as partitions of an external table, and the published name is a
view over the partitions of one version. No data is copied, later merges write to new folders, and
replacing the view atomically switches all readers to the next snapshot.
"""

from __future__ import annotations

import re
from posixpath import dirname

from pyspark.sql import DataFrame

from starkeep.functions.columns import (
    quote_identifiers,
    quote_identifier,
    string_literal,
)
from starkeep.sources.tables import Table, digest
from starkeep.sources.warehouse import Warehouse

_SCHEMA_PREFIX = "data_quality"


def schema_name(repo: str, branch: str) -> str:
    """Return a unique catalog schema name for a branch.

    Catalog names are case-insensitive and have a limited character set. If normalization is lossy,
    as for 'dev-a', 'dev_a' and 'Dev-a', a digest of the original names prevents collisions.
    """
    name = re.sub(r"[^a-z0-9]", "_", f"{_SCHEMA_PREFIX}_{repo}_{branch}".lower())
    return (
        name
        if re.fullmatch(r"[a-z0-9]+", repo + branch)
        else f"{name}_{digest(repo, branch)}"
    )


class Schema:
    """A catalog schema of published snapshots, created if it doesn't exist."""

    def __init__(self, warehouse: Warehouse, schema: str) -> None:
        self.spark = warehouse.spark
        self.schema = schema
        self._versions_schema = f"{schema}__versions"
        for name in (schema, self._versions_schema):
            location = string_literal(f"{warehouse.root}/catalog/{name}")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(name)} LOCATION {location}"
            )

    def publish(self, table: Table, name: str | None = None) -> str:
        """Publish this table version as a view and return the view's qualified name.

        `name` defaults to the table name.
        """
        table.version.require_plain_files()
        view = self._published_name(name or table.name)
        columns = ", ".join(quote_identifiers(table.version.schema.names))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} {self._register(table)}"
        )
        return view

    def read(self, table_name: str) -> DataFrame:
        """Return a DataFrame pinned to the currently published snapshot."""
        return self.spark.table(self._published_name(table_name))

    def _published_name(self, table_name: str) -> str:
        return f"{self.schema}.{quote_identifier(table_name)}"

    def _register(self, table: Table) -> str:
        """Register the version's folders if needed and return FROM/WHERE clauses for its rows."""
        version = table.version
        columns_ddl = version.schema.toNullable().toDDL()
        if len(version.folders) == 1:
            name = self._external_name(table, version.id)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING {version.format} "
                f"LOCATION {string_literal(version.folders[0])}"
            )
            return f"FROM {name} WHERE {version.file_condition}"
        name = self._external_name(table, digest(table.path, columns_ddl))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}, _folder STRING) USING parquet "
            f"PARTITIONED BY (_folder) LOCATION {string_literal(f'{table.path}/_snapshots')}"
        )
        if not version.folders:
            return f"FROM {name} WHERE false"
        # A partition location must be a folder, so single files are selected by a file name filter.
        locations = {
            f"'{digest(path)}'": string_literal(
                dirname(path) if version.is_file(path) else path
            )
            for path in version.folders
        }
        partitions = (
            f"PARTITION (_folder = {key}) LOCATION {path}"
            for key, path in locations.items()
        )
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}")
        return f"FROM {name} WHERE _folder IN ({', '.join(locations)}) AND {version.file_condition}"

    def _external_name(self, table: Table, suffix: str) -> str:
        return f"{self._versions_schema}.{quote_identifier(f'{table.name}_{suffix}')}"


class Catalog(Schema):
    """The published snapshots of one branch."""

    def __init__(self, warehouse: Warehouse, repo: str, branch: str) -> None:
        super().__init__(warehouse, schema_name(repo, branch))
