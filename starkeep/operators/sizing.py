"""Size checks for deciding whether a DataFrame can be broadcast or processed in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.sources.scratch import materialize

SMALL_BYTES_SETTING = "spark.starkeep.smallInputBytes"
SMALL_ROWS_SETTING = "spark.starkeep.smallInputRows"
_DEFAULT_SMALL_BYTES = 8 * 1024 * 1024
_DEFAULT_SMALL_ROWS = 500_000

# Filtering a table by broadcast keys is only worthwhile if most of the table avoids the shuffle.
_LARGE_TABLE_FACTOR = 8


def get_small_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast or process in a single task."""
    return int(spark.conf.get(SMALL_ROWS_SETTING, str(_DEFAULT_SMALL_ROWS)))


def is_small(df: DataFrame, row_count: int | None = None) -> bool:
    """Return whether `df` is within both the byte and row count thresholds.

    Byte size alone isn't enough, since millions of duplicate rows compress to almost nothing.
    Inputs that pass the size check are therefore counted, unless `row_count` is provided.
    """
    if not _is_cheap_to_read(df):
        return False
    return (df.count() if row_count is None else row_count) <= get_small_row_limit(
        df.sparkSession
    )


def is_small_relative_to(df: DataFrame, other: DataFrame) -> bool:
    """Return whether `df` is small and `other` is both much larger and over the byte threshold."""
    if _is_cheap_to_read(other) or _estimate_size_bytes(
        other
    ) < _LARGE_TABLE_FACTOR * _estimate_size_bytes(df):
        return False
    return is_small(df)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores ahead of compute-heavy work.

    Spark reads a small input in a single task, but highly compressed text can hold many rows.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if _is_cheap_to_read(df) else df


def materialize_if_expensive(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` to avoid recomputation and get accurate size stats, unless it is cheap.

    Intended for aggregates of large tables that are reused downstream or may turn out small.
    """
    return df if _is_cheap_to_read(df) else materialize(df, purpose)


def _is_cheap_to_read(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the byte threshold.

    The estimate is based on file sizes and ignores filter selectivity.
    """
    max_bytes = int(
        df.sparkSession.conf.get(SMALL_BYTES_SETTING, str(_DEFAULT_SMALL_BYTES))
    )
    return _estimate_size_bytes(df) <= max_bytes


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
