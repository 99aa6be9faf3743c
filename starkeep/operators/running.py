"""Running totals and lookbacks that distribute large groups across tasks.

A standard window sorts each group in a single task. Here, large inputs are range-partitioned
evenly, regardless of group boundaries. The window is evaluated within each range and then combined
with the aggregate of the same group's preceding ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    greatest,
    lit,
    spark_partition_id,
    zeroifnull,
)

from starkeep.operators.joins import join_on
from starkeep.operators.sizing import is_small
from starkeep.sources.scratch import materialize


def with_preceding_sum(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column `name` with the sum of `value` over the group's preceding rows, or 0 if none.

    `order` must be unique within a group.
    """
    partials = _aggregate_preceding(rows, groups, order, value, F.sum)
    total = zeroifnull("_in_range") + zeroifnull("_carried")
    return partials.withColumn(name, total).drop("_in_range", "_carried")


def with_preceding_max(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column `name` with the max non-null `value` in the group's preceding rows, or null.

    If `value` is a struct that starts with a timestamp, this acts as a lag or an as-of lookup.
    `order` must be unique within a group.
    """
    partials = _aggregate_preceding(rows, groups, order, value, F.max)
    return partials.withColumn(name, greatest("_in_range", "_carried")).drop(
        "_in_range", "_carried"
    )


def _aggregate_preceding(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    value: Column,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Aggregate preceding rows in the current range (`_in_range`) and earlier ones (`_carried`)."""

    def preceding_agg(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return agg_func("_value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    with_value = rows.withColumn("_value", value)
    if is_small(rows):
        partials = with_value.withColumns(
            {"_in_range": preceding_agg(groups, order), "_carried": lit(None)}
        )
        return partials.drop("_value")

    # Range bounds are sampled, so materialize to give both downstream steps the same ranges.
    partitioned = with_value.repartitionByRange(*groups, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    range_key = [*groups, "_range"]
    # Only a range's first group can start in an earlier range, so this has at most one row per range.
    carryover = (
        partitioned.groupBy(*range_key)
        .agg(agg_func("_value").alias("_value"))
        .select(*range_key, preceding_agg(groups, ["_range"]).alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    partials = partitioned.withColumn("_in_range", preceding_agg(range_key, order))
    joined = join_on(partials, broadcast(carryover), range_key, "left", null_safe=True)
    return joined.drop("_value", "_range")
