"""Compare a DataFrame with expected rows, or with a DuckDB query over the same extract."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id


def run_sql(extract_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query, loading the tables it references from the extract."""
    with duckdb.connect() as connection:
        for file in Path(extract_dir).glob("*.parquet"):
            if file.stem in query:
                connection.execute(
                    f"CREATE TABLE {file.stem} AS FROM read_parquet('{file}')"
                )
        return pa.table(connection.sql(query))


def read_rows(extract_dir: str, *table_names: str) -> list[dict]:
    """Read all rows of the given extract tables as dicts, for checks in pure Python."""
    tables = [pq.read_table(f"{extract_dir}/{name}.parquet") for name in table_names]
    return [row for table in tables for row in table.to_pylist()]


def collect_sorted(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, normalising NaNs so they compare equal."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows) -> list[tuple]:
    """Normalise NaNs and return the rows as tuples in the same order as `collect_sorted`."""
    normalised_rows = [
        tuple("NaN" if _is_nan(value) else value for value in row) for row in rows
    ]
    return sorted(
        normalised_rows,
        key=lambda row: [(_sort_key(value), value or 0) for value in row],
    )


def assert_rows(df: DataFrame, expected: Iterable[dict | tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Extra dict keys are ignored."""
    expected_rows = [
        [row[c] for c in df.columns] if isinstance(row, dict) else row
        for row in expected
    ]
    assert collect_sorted(df) == sort_rows(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial (pre-execution) physical plan as a string."""
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


def assert_broadcasts_are_aggregated(df: DataFrame) -> None:
    """Assert that the plan has at least one broadcast, each with an aggregate above its scan."""
    _, *broadcasts = get_physical_plan(df).split("BroadcastExchange")
    assert broadcasts and all(
        "Aggregate" in re.split("Scan|Range", b)[0] for b in broadcasts
    )


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest partition of the final stage."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def shuffled_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the local session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def assert_matches_sql(df: DataFrame, extract_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the query result, within float tolerance."""
    actual = df.toArrow()
    expected = run_sql(extract_dir, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def _is_nan(value) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _sort_key(value) -> tuple:
    return value is not None, isinstance(value, str), bool(value)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-6) if isinstance(value, float) else value
    )
