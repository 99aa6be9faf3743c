"""Fit a linear fare model for each rate code using ordinary least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, covar_pop, expr

_ELIGIBLE_FILTER = """
    rate_code_id IS NOT NULL AND trip_distance > 0 AND trip_distance <= 200
    AND trip_time_mn BETWEEN 1 AND 300 AND total_amount > 0 AND total_amount <= 1000"""

# Allow for rounding: distance and duration are collinear if their r squared is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_fare_models(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit amount = `base` + `per_km` * distance + `per_minute` * minutes per rate code, with `rmse`.

    The normal equations need only means and covariances, so one aggregation fits all rate codes
    regardless of data skew. The coefficients and RMSE are null when distance and duration are
    collinear or either is constant, since there is no unique solution.
    """
    # k = distance in kilometres, m = duration in minutes, y = total amount.
    observations = trips.filter(_ELIGIBLE_FILTER).selectExpr(
        "rate_code_id",
        "trip_distance AS k",
        "double(trip_time_mn) AS m",
        "double(total_amount) AS y",
    )
    moments = observations.groupBy("rate_code_id").agg(
        count("*").alias("trips"),
        expr("min(k) < max(k) AND min(m) < max(m) AS both_vary"),
        *[expr(f"avg({a}) AS mean_{a}") for a in "kmy"],
        *[
            covar_pop(a, b).alias(a + b)
            for a, b in ("kk", "km", "mm", "ky", "my", "yy")
        ],
    )
    has_unique_solution = (
        f"both_vary AND kk * mm - km * km > {_COLLINEARITY_TOLERANCE} * kk * mm"
    )
    return (
        moments.filter(col("trips") >= min_trips)
        .selectExpr(
            "*", f"if({has_unique_solution}, kk * mm - km * km, NULL) AS determinant"
        )
        .selectExpr(
            "*",
            "(ky * mm - my * km) / determinant AS per_km",
            "(my * kk - ky * km) / determinant AS per_minute",
        )
        .selectExpr(
            "rate_code_id",
            "trips",
            "mean_y - per_km * mean_k - per_minute * mean_m AS base",
            "per_km",
            "per_minute",
            "sqrt(abs(yy - per_km * ky - per_minute * my)) AS rmse",
        )
    )
