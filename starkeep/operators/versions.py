"""Build an SCD Type 2 history, with validity intervals, from all records received for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct

from starkeep.functions.columns import quote_identifiers, quote_identifier
from starkeep.operators.joins import split_by_keys
from starkeep.operators.running import with_preceding_max, with_preceding_sum
from starkeep.operators.sizing import materialize_if_expensive
from starkeep.operators.skew import find_hot_keys


def build_version_history(
    df: DataFrame, key: Sequence[str], time_column: str
) -> DataFrame:
    """Return one row per version: key, values, `version_no`, `valid_from` and exclusive `valid_to`.

    Rows are deduplicated by key and time (null-safe), keeping the greatest values. Null times sort
    first. A new version starts only when the values change, so redelivered records are ignored.
    """
    value_columns_sql = ", ".join(
        quote_identifiers(c for c in df.columns if c not in (*key, time_column))
    )
    quoted_key = quote_identifiers(key)
    records_df = df.selectExpr(
        *quoted_key,
        f"{quote_identifier(time_column)} AS valid_from",
        f"struct({value_columns_sql}) AS _values",
    )
    if (hot_keys := find_hot_keys(records_df, key)) is None:
        history_df = _build_history_single_shuffle(records_df, quoted_key)
    else:
        hot_df, remaining_df = split_by_keys(records_df, key, hot_keys)
        history_df = _build_history_single_shuffle(
            remaining_df, quoted_key
        ).unionByName(_build_history_range_partitioned(hot_df, key))
    return history_df.select(
        *quoted_key, "_values.*", "version_no", "valid_from", "valid_to"
    )


def _deduplicate_by_key_and_time(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*key, "valid_from").agg(F.max("_values").alias("_values"))


def _build_history_single_shuffle(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build the history for keys whose rows fit in a single task."""
    window = Window.partitionBy(*key).orderBy("valid_from")
    return (
        _deduplicate_by_key_and_time(df.repartition(*key), key)
        .withColumn("_before", lag("_values").over(window))
        .filter("_before IS DISTINCT FROM _values")
        .withColumn("version_no", row_number().over(window))
        .withColumn("valid_to", lead("valid_from").over(window))
        .drop("_before")
    )


def _build_history_range_partitioned(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build the history for hot keys, range-partitioning their rows to avoid skew."""
    deduplicated_df = materialize_if_expensive(
        _deduplicate_by_key_and_time(df, key), "hot-histories"
    )
    record_struct = struct("valid_from", "_values")
    lagged_df = with_preceding_max(
        deduplicated_df, key, ["valid_from"], record_struct, "_before"
    )
    changes_df = lagged_df.filter("_before._values IS DISTINCT FROM _values").drop(
        "_before"
    )
    numbered_df = with_preceding_sum(
        changes_df, key, ["valid_from"], lit(1), "_earlier"
    )
    reverse_numbered_df = numbered_df.withColumn("_back", -col("_earlier"))
    return (
        with_preceding_max(
            reverse_numbered_df, key, ["_back"], struct("_back", "valid_from"), "_next"
        )
        .withColumn("version_no", (col("_earlier") + 1).cast("int"))
        .withColumn("valid_to", col("_next.valid_from"))
        .drop("_earlier", "_back", "_next")
    )
