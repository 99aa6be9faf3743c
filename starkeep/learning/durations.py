"""Predict trip duration from distance and time of day.

Traffic has a multiplicative effect and longer trips have higher speeds, so the model predicts
log duration: a quadratic in log distance, plus an intercept for each weekday and weekend hour.
The log scale also limits the influence of outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    covar_pop,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    log1p,
    when,
)

from starkeep.model import TRIP_KEY

_MIN_MINUTES, _MAX_MINUTES = 1, 300
_ELIGIBLE_FILTER = (
    "pickup_date IS NOT NULL AND trip_distance > 0 AND trip_distance <= 200"
)

# Hold out whole days so duplicate trips cannot leak across the train/test split.
_ROLE_EXPR = f"""
    CASE WHEN trip_time_mn IS NULL THEN 'fill'
         WHEN trip_time_mn NOT BETWEEN {_MIN_MINUTES} AND {_MAX_MINUTES} THEN NULL
         WHEN day(pickup_date) % 5 = 0 THEN 'test'
         ELSE 'train' END"""

_NUM_TIME_SLOTS = 48
_TIME_SLOT_EXPR = "hour(pickup_date) + if(weekday(pickup_date) >= 5, 24, 0)"

# Number of pseudo-observations used to shrink each slot's intercept towards the global one.
_PRIOR_TRIPS = 2

# Keeps the coefficients finite and near 0 when distance has very low variance.
_RIDGE_PENALTY = 1e-6


def with_split_roles(trips: DataFrame) -> DataFrame:
    """Filter to eligible trips and assign each a `role`: 'train', 'test' or 'fill'."""
    return (
        trips.filter(_ELIGIBLE_FILTER)
        .withColumn("role", expr(_ROLE_EXPR))
        .filter("role IS NOT NULL")
    )


def fit_duration_model(training_trips: DataFrame) -> DataFrame:
    """Fit an `offset` per time `slot` and shared `linear` and `quadratic` coefficients.

    Returns one row per slot. A single aggregation computes per-slot moments, and the coefficients
    come from the within-slot covariances. All parameters are null if the training set is empty.
    """
    # x = log distance, q = x squared, y = log duration in minutes.
    observations = training_trips.select(
        expr(_TIME_SLOT_EXPR).alias("slot"),
        _log_distance().alias("x"),
        (_log_distance() * _log_distance()).alias("q"),
        ln("trip_time_mn").alias("y"),
    )
    covariance_pairs = ("xx", "xq", "qq", "xy", "qy")
    slot_moments = observations.groupBy("slot").agg(
        expr("struct(count(*) AS n, sum(x) AS x, sum(q) AS q, sum(y) AS y) AS sums"),
        *[covar_pop(a, b).alias(a + b) for a, b in covariance_pairs],
    )
    pooled_moments = slot_moments.agg(
        expr("map_from_entries(collect_list(struct(slot, sums))) AS slots"),
        *[expr(f"sum(sums.{name}) / sum(sums.n) AS mean_{name}") for name in "xqy"],
        *[
            expr(f"sum(sums.n * {pair}) / sum(sums.n) AS {pair}")
            for pair in covariance_pairs
        ],
    )
    slot_residual_sum = "zeroifnull(own.y - linear * own.x - quadratic * own.q)"
    global_intercept = "(mean_y - linear * mean_x - quadratic * mean_q)"
    offset = f"({slot_residual_sum} + {_PRIOR_TRIPS} * {global_intercept}) / (zeroifnull(own.n) + {_PRIOR_TRIPS})"
    return (
        pooled_moments.withColumns(
            {name: col(name) + _RIDGE_PENALTY for name in ("xx", "qq")}
        )
        .withColumn("linear", expr("(xy * qq - qy * xq) / (xx * qq - xq * xq)"))
        .withColumn("quadratic", expr("(qy * xx - xy * xq) / (xx * qq - xq * xq)"))
        .withColumn("slot", expr(f"explode(sequence(0, {_NUM_TIME_SLOTS - 1}))"))
        .withColumn("own", expr("slots[slot]"))
        .selectExpr("slot", f"{offset} AS offset", "linear", "quadratic")
    )


def predict_minutes(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_minutes`. The model has one row per slot, so it is always broadcast."""
    log_distance = _log_distance()
    minutes = exp(
        col("offset") + log_distance * (col("linear") + log_distance * col("quadratic"))
    )
    clipped_minutes = least(greatest(minutes, lit(_MIN_MINUTES)), lit(_MAX_MINUTES))
    return trips.join(
        broadcast(model), expr(f"slot = {_TIME_SLOT_EXPR}"), "left"
    ).select(
        *trips.columns,
        when(minutes.isNotNull(), clipped_minutes).alias("predicted_minutes"),
    )


def predict_held_out_and_missing(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Predict durations for held-out trips, alongside actuals, and for trips with no duration."""
    unseen_trips = with_split_roles(trips).filter("role <> 'train'")
    return predict_minutes(
        unseen_trips.select(*TRIP_KEY, "trip_distance", "trip_time_mn", "role"), model
    )


def _log_distance() -> Column:
    return log1p("trip_distance")
