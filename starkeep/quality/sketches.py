"""Low-cost approximate metrics for feed monitoring. Input rows are scanned but never shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from starkeep.functions.clock import truncate_to_month
from starkeep.functions.columns import hash_key, finite_or_null, total
from starkeep.model import MEASURES, TRIP_KEY, ZONE_COLUMNS
from starkeep.operators.skew import find_frequent_keys

# 2^14 buckets give a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000


def estimate_distinct_trips(trips: DataFrame) -> DataFrame:
    """Estimate distinct trip keys and routes per load month (`scope` 'month') and overall ('all').

    The overall estimates come from merging the monthly HyperLogLog sketches.
    """
    sketch_keys = {"trip_keys": TRIP_KEY, "routes": ZONE_COLUMNS}
    sketches = trips.groupBy(truncate_to_month("loaded_at").alias("load_month")).agg(
        count("*").alias("row_count"),
        *[
            hll_sketch_agg(hash_key(key), _SKETCH_BITS).alias(name)
            for name, key in sketch_keys.items()
        ],
    )
    merged = sketches.agg(
        lit(None).cast("date").alias("load_month"),
        total("row_count").alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in sketch_keys],
    )
    all_sketches = sketches.selectExpr("'month' AS scope", "*").union(
        merged.selectExpr("'all'", "*")
    )
    return all_sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_keys}
    )


def estimate_quantiles(
    trips: DataFrame, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Return a percentile `estimate` per measure and `pct`, over `value_count` finite values."""
    fractions = [percent / 100 for percent in percents]
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(finite_or_null(name)).alias("value_count"),
            percentile_approx(
                finite_or_null(name), fractions, _QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for name in MEASURES
    ]
    return (
        trips.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("*", posexplode(lit(list(percents))).alias("place", "pct"))
        .selectExpr(
            "measure", "pct", "value_count", "get(estimates, place) AS estimate"
        )
    )


def find_heavy_hitters(
    df: DataFrame, key: Sequence[str], share: float = 0.002
) -> DataFrame:
    """Return keys covering at least `share` of all rows, with per-key and total row counts.

    Key comparison is null-safe. Sampling selects at most about 2 / share candidate keys, and a
    second pass counts only those.
    """
    row_count = df.count()
    candidates = find_frequent_keys(df, key, share, row_count).select(
        hash_key(key).alias("_hash")
    )
    return (
        df.join(broadcast(candidates), hash_key(key) == col("_hash"), "semi")
        .groupBy(*key)
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") / max(row_count, 1) >= share)
        .withColumn("total_rows", lit(row_count).cast("bigint"))
    )
