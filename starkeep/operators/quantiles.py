"""Exact quantiles per group, without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, shiftright, when

from starkeep.operators.joins import join_many_to_one
from starkeep.operators.running import with_preceding_sum
from starkeep.operators.sizing import materialize_if_expensive

# Maps a group's value count to a 1-based position in its sorted values.
Rank = Callable[[Column], Column]


def percentile_position(percent: int) -> Rank:
    """Return a `Rank` for the smallest value with at least `percent` % of values at or below it."""
    return lambda count: call_function("div", count * percent + 99, lit(100))


def upper_median_position(count: Column) -> Column:
    """Return the position of the median, using the upper middle value for even counts."""
    return shiftright(count, 1) + 1


def values_at_ranks(
    histogram: DataFrame, groups: Sequence[str], ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return one row per group, with `value_count` and a column for the value at each of `ranks`.

    `histogram` must have one row per group and non-null `value`, with its frequency in `count`.
    """
    histogram = materialize_if_expensive(histogram, "histogram")
    group_sizes = materialize_if_expensive(
        histogram.groupBy(*groups).agg(F.sum("count").alias("value_count")), "sizes"
    )
    cumulative = with_preceding_sum(
        histogram, groups, ["value"], col("count"), "_below"
    )

    def value_at(rank: Rank) -> Column:
        return F.max(when(col("_below") < rank(col("value_count")), col("value")))

    return (
        join_many_to_one(cumulative, group_sizes, groups, null_safe=True)
        .groupBy(*groups, "value_count")
        .agg(*[value_at(rank).alias(name) for name, rank in ranks.items()])
    )
