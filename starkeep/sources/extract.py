"""Read an extract: a flat folder with one Parquet file or folder per table, `<name>.parquet`.

yellow_trips, green_trips     the trip feeds
zone_feed, mode_feed, payment_type_feed, rate_code_feed, trip_type_feed
fact_trips, dim_zone          stored tables
dim_codes                     the four small code dimensions, identified by `dim_name`
check_suites                  the suite files as rows: `branch`, `file_name` and `body`
check_log                     results of previous data quality runs
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starkeep.model import CODE_DIMENSIONS, FACT_TRIPS
from starkeep.operators.union import union_by_name
from starkeep.parallel import parallel_map, run_concurrently
from starkeep.sources.files import Folder
from starkeep.sources.tables import TableVersion, write_partitions

CODES_FILE = "dim_codes"
SUITES_FILE = "check_suites"

_CODE_COLUMNS = {
    table.name: (*table.rule.key, *table.rule.compared) for table in CODE_DIMENSIONS
}


class Extract:
    """Reads the tables of an extract using their stored schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, str(folder)).absolute_path()

    def version(self, name: str) -> TableVersion:
        """Return a table version that lets a warehouse use the extract file in place."""
        return TableVersion.at(self.spark, self._path(name))

    def versions(
        self, names: Iterable[str], output_dir: str
    ) -> dict[str, TableVersion]:
        """Return a version for each table, first splitting code dimensions into `output_dir`."""
        names = list(names)
        code_names = [name for name in names if name in _CODE_COLUMNS]
        other_names = [name for name in names if name not in code_names]
        tasks = [partial(self.version, name) for name in other_names]
        code_versions, *other_versions = run_concurrently(
            self.spark, partial(self._split_codes, code_names, output_dir), *tasks
        )
        return {**code_versions, **dict(zip(other_names, other_versions))}

    def read(self, name: str) -> DataFrame:
        """Read one extract file by name."""
        return self.spark.read.parquet(self._path(name))

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read tables by name, restricting each code dimension to its own rows and columns."""
        file_by_table = {
            name: CODES_FILE if name in _CODE_COLUMNS else name for name in names
        }
        files = list(dict.fromkeys(file_by_table.values()))
        df_by_file = dict(zip(files, parallel_map(self.spark, self.read, files)))

        def select_table(name: str) -> DataFrame:
            if name not in _CODE_COLUMNS:
                return df_by_file[name]
            dimension_rows = df_by_file[CODES_FILE].filter(col("dim_name") == name)
            return dimension_rows.select(*_CODE_COLUMNS[name])

        return {name: select_table(name) for name in file_by_table}

    def trip_feeds(self) -> dict[str, DataFrame]:
        """Return the trip feeds, keyed by name."""
        return self.read_all(FACT_TRIPS.feeds)

    def trip_tables(self) -> dict[str, DataFrame]:
        """Return the trip feeds and the fact table, keyed by name."""
        return self.read_all([*FACT_TRIPS.feeds, FACT_TRIPS.name])

    def sent_trips(self) -> DataFrame:
        """Return the union of all trip feeds."""
        return union_by_name(self.trip_feeds().values())

    def stored_trips(self) -> DataFrame:
        """Read the fact table."""
        return self.read(FACT_TRIPS.name)

    def _split_codes(
        self, names: list[str], output_dir: str
    ) -> dict[str, TableVersion]:
        if not names:
            return {}
        codes = self.read(CODES_FILE)
        partition_dirs = write_partitions(
            codes.filter(col("dim_name").isin(names)), "dim_name", output_dir
        )
        return {
            name: TableVersion(
                StructType([codes.schema[column] for column in _CODE_COLUMNS[name]]),
                (partition_dirs[name],) if name in partition_dirs else (),
            )
            for name in names
        }

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"
