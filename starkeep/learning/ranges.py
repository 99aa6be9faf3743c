"""Fit expected ranges per measure and rate code, and count out-of-range values in a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starkeep.functions.columns import finite_or_null
from starkeep.model import MEASURES
from starkeep.operators.joins import join_many_to_one
from starkeep.operators.quantiles import percentile_position, values_at_ranks

_RANGE_KEY = ["rate_code_id", "measure"]


def fit_ranges(trips: DataFrame, min_values: int = 100) -> DataFrame:
    """Compute exact 1st (`low`) and 99th (`high`) percentiles for groups meeting `min_values`."""
    histogram = _unpivot_measures(trips).groupBy(*_RANGE_KEY, "value").count()
    return (
        values_at_ranks(
            histogram,
            _RANGE_KEY,
            {"low": percentile_position(1), "high": percentile_position(99)},
        )
        .withColumnRenamed("value_count", "trained_on")
        .filter(col("trained_on") >= min_values)
    )


def check_ranges(trips: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each range with counts of the values `checked` and those `below` and `above` it."""
    counts = (
        join_many_to_one(_unpivot_measures(trips), ranges, _RANGE_KEY, "inner")
        .groupBy(*_RANGE_KEY)
        .agg(
            expr("count(*) AS checked"),
            expr("count_if(value < low) AS below"),
            expr("count_if(value > high) AS above"),
        )
    )
    return ranges.join(counts, _RANGE_KEY, "left").fillna(
        0, ["checked", "below", "above"]
    )


def _unpivot_measures(trips: DataFrame) -> DataFrame:
    """Unpivot measures to one row per finite value, skipping trips with a null rate code."""
    measures = [finite_or_null(name).alias(name) for name in MEASURES]
    eligible_trips = trips.filter("rate_code_id IS NOT NULL")
    return eligible_trips.unpivot("rate_code_id", measures, "measure", "value").filter(
        "value IS NOT NULL"
    )
