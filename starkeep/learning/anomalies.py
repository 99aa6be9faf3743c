"""Detect anomalous trips by scoring them against peer group baselines.

Static rules accept a fare of 80 for a 1 km trip because that fare is valid for other trips. Here
each trip is compared with historical trips of similar distance and the same rate code. Baselines
use the median and interquartile range (IQR), which are robust to bad historical records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, rint, when

from starkeep.operators.joins import join_many_to_one
from starkeep.operators.quantiles import percentile_position, values_at_ranks

# Signals are compared on a signed log scale, which supports zero and negative values.
SIGNALS = {
    "fare": "total_amount - nvl(tip_amount, 0)",
    "duration": "trip_time_mn",
    "clock": "double(bigint(dropoff_date - pickup_date)) / 60",
    "distance": "trip_distance",
    "tip": "nullif(tip_amount, 0)",
}

# Peer groups are keyed by both columns. Groups that are too small fall back to the first column,
# then to all trips.
_PEER_COLUMNS = ("distance_band", "rate_code_id")

# Each band is about 28% wider than the previous one. The last is unbounded, and the two below 0
# are reserved for negative and unknown distances.
_DISTANCE_BANDS_PER_LOG_UNIT = 4
_UNKNOWN_BAND = -2
_NEGATIVE_BAND = -1
_LAST_BAND = 40

# Signals are binned in 1% steps, which keeps exact quartiles cheap at any data volume.
_STEP = 0.01

# IQR of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Flat fares and whole minutes can have zero IQR. Floor the spread so a 10% difference is normal.
_MIN_SPREAD = 0.1


def fit_peer_baselines(trips: DataFrame, min_peers: int = 30) -> DataFrame:
    """Compute each signal's `centre` and `spread` per peer group with at least `min_peers` values.

    `depth` is the number of peer columns in the grouping key.
    """
    bin_counts = (
        _with_signals(trips)
        .unpivot(list(_PEER_COLUMNS), list(SIGNALS), "signal", "value")
        .filter("value IS NOT NULL")
        .groupBy("signal", *_PEER_COLUMNS, rint(col("value") / _STEP).alias("value"))
        .count()
    )
    group_columns = ["depth", *_PEER_COLUMNS, "signal"]
    histogram = (
        bin_counts.withColumn("depth", explode(lit([0, 1, 2])))
        .withColumns(
            {
                name: when(col("depth") > i, col(name))
                for i, name in enumerate(_PEER_COLUMNS)
            }
        )
        .groupBy(*group_columns, "value")
        .agg(F.sum("count").alias("count"))
    )
    quartiles = {f"q{i}": percentile_position(25 * i) for i in (1, 2, 3)}
    return (
        values_at_ranks(histogram, group_columns, quartiles)
        .filter(col("value_count") >= min_peers)
        .selectExpr(
            *group_columns,
            "value_count AS peers",
            f"q2 * {_STEP} AS centre",
            f"greatest((q3 - q1) * {_STEP / _NORMAL_IQR}, {_MIN_SPREAD}) AS spread",
        )
    )


def score_trips(
    trips: DataFrame, baselines: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Add an anomaly `score`, the `signal` that produced it, and an `anomalous` flag.

    The score is the largest absolute robust z-score of any signal against its peer baseline.
    It is null if none of the trip's signals can be compared.
    """
    all_bands = f"sequence({_UNKNOWN_BAND}, {_LAST_BAND})"
    fallback_baselines = baselines.filter("depth < 2").withColumn(
        "distance_band",
        F.expr(f"explode(if(depth = 0, {all_bands}, array(distance_band)))"),
    )
    scored = _with_peer_baselines(
        _with_signals(trips), baselines.filter("depth = 2"), _PEER_COLUMNS, "close"
    )
    scored = _with_peer_baselines(scored, fallback_baselines, _PEER_COLUMNS[:1], "wide")

    def build_z_score_expr(name: str) -> str:
        z_scores = [
            f"abs({name} - {p}_{name}_centre) / {p}_{name}_spread"
            for p in ("close", "wide")
        ]
        return f"coalesce({', '.join(z_scores)}) AS {name}"

    when_clauses = " ".join(f"WHEN {name} THEN '{name}'" for name in SIGNALS)
    return (
        scored.selectExpr(
            *trips.columns, *[build_z_score_expr(name) for name in SIGNALS]
        )
        .withColumn("score", greatest(*SIGNALS))
        .select(
            *trips.columns,
            "score",
            F.expr(f"CASE score {when_clauses} END AS signal"),
            (col("score") > threshold).eqNullSafe(True).alias("anomalous"),
        )
    )


def _with_peer_baselines(
    trips: DataFrame, baselines: DataFrame, key: Sequence[str], prefix: str
) -> DataFrame:
    """Join each signal's centre and spread from the most specific baseline matching on `key`."""
    agg_exprs = [
        F.expr(f"max_by({stat}, depth) FILTER (WHERE signal = '{name}')").alias(
            f"{prefix}_{name}_{stat}"
        )
        for name in SIGNALS
        for stat in ("centre", "spread")
    ]
    return join_many_to_one(trips, baselines.groupBy(*key).agg(*agg_exprs), key)


def _with_signals(trips: DataFrame) -> DataFrame:
    # Treat NaN and infinity as extreme values rather than missing data.
    def signed_log(name: str) -> Column:
        return F.expr(f"signum(nanvl({name}, 1d)) * log1p(least(abs({name}), 1e300))")

    band_expr = f"""
        CASE WHEN distance IS NULL THEN {_UNKNOWN_BAND}
             WHEN distance < 0 THEN {_NEGATIVE_BAND}
             ELSE least(int(distance * {_DISTANCE_BANDS_PER_LOG_UNIT}), {_LAST_BAND}) END"""
    return (
        trips.withColumns(
            {name: F.expr(f"double({expr})") for name, expr in SIGNALS.items()}
        )
        .withColumns({name: signed_log(name) for name in SIGNALS})
        .withColumn("distance_band", F.expr(band_expr))
    )
