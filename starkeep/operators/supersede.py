"""Upsert for out-of-order data: keep the greatest row for each key present in the source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, desc, row_number

from starkeep.functions.columns import quote_identifiers
from starkeep.operators.dedupe import deduplicate_by_key
from starkeep.operators.joins import split_by_keys
from starkeep.operators.sizing import is_small_relative_to
from starkeep.operators.skew import find_hot_keys
from starkeep.operators.union import union_by_name, union_with_source


def upsert_greatest(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the greatest row across target and source for each source key, matching null-safely.

    Target rows with other keys are retained, including duplicates. Nearly all rows stay in file
    order or are range-partitioned by key, so they can be written without another shuffle.
    """
    if is_small_relative_to(source, target):
        return upsert_greatest_small(target, source, key)
    hot_keys = find_hot_keys(union_by_name([target, source]), key)
    if hot_keys is None:
        return _upsert_by_sorting(target, source, key)
    hot_target, target = split_by_keys(target, key, hot_keys)
    hot_source, source = split_by_keys(source, key, hot_keys)
    return _upsert_by_sorting(target, source, key).union(
        upsert_greatest_small(hot_target, hot_source, key)
    )


def upsert_greatest_small(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert like `upsert_greatest`, for a source with few keys and any number of rows per key.

    Only rows with those keys are shuffled.
    """
    matched, unmatched = split_by_keys(target, key, source)
    return unmatched.union(deduplicate_by_key(union_by_name([matched, source]), key))


def _upsert_by_sorting(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert using a sorted window. Handles any number of keys, provided none is hot."""
    order_cols = [
        desc(name)
        for name in quote_identifiers(c for c in target.columns if c not in key)
    ]
    rank_window = Window.partitionBy(*quote_identifiers(key)).orderBy(*order_cols)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    should_keep = (row_number().over(rank_window) == 1) | ~bool_or("_sent").over(
        full_window
    )
    return (
        union_with_source({False: target, True: source}, "_sent")
        .repartitionByRange(*quote_identifiers(key))
        .withColumn("_stays", should_keep)
        .filter("_stays")
        .drop("_sent", "_stays")
    )
