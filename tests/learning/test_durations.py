from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from starkeep.learning.durations import fit_duration_model, predict_minutes
from starkeep.queries.models import predict_trip_minutes
from tests.building import make_trip, make_trips_df
from tests.comparing import read_rows


def role_of(row):
    minutes = row["trip_time_mn"]
    if not (row["pickup_date"] and 0 < (row["trip_distance"] or 0) <= 200):
        return None
    if minutes is None:
        return "fill"
    if 1 <= minutes <= 300:
        return "train" if row["pickup_date"].day % 5 else "test"
    return None


def distances_and_minutes(rows):
    return np.array([(row["trip_distance"], row["trip_time_mn"]) for row in rows]).T


def test_outperforms_linear_baseline_on_held_out_days(spark, larger_extract):
    train_rows = [
        row
        for row in read_rows(larger_extract, "fact_trips")
        if role_of(row) == "train"
    ]
    baseline_coeffs = np.polyfit(*distances_and_minutes(train_rows), deg=1)
    test_rows = (
        predict_trip_minutes(spark, larger_extract).filter("role = 'test'").collect()
    )
    distances, minutes = distances_and_minutes(test_rows)
    mae = np.abs(minutes - [row.predicted_minutes for row in test_rows]).mean()
    assert mae <= 0.9 * np.abs(minutes - np.polyval(baseline_coeffs, distances)).mean()


@pytest.mark.parametrize("extract", ["odd_extract", "empty_extract"])
def test_predicts_all_held_out_and_missing_durations_within_range(
    spark, request, extract
):
    extract_dir = request.getfixturevalue(extract)
    roles = [role_of(row) for row in read_rows(extract_dir, "fact_trips")]
    predictions = predict_trip_minutes(spark, extract_dir).collect()
    assert Counter(row.role for row in predictions) == Counter(
        r for r in roles if r in ("test", "fill")
    )
    assert all(1 <= row.predicted_minutes <= 300 for row in predictions)


@pytest.mark.parametrize(
    "training, minutes", [([], None), ([make_trip()], pytest.approx(12))]
)
def test_does_not_extrapolate_from_zero_or_one_training_rows(spark, training, minutes):
    model = fit_duration_model(make_trips_df(spark, training))
    (row,) = predict_minutes(
        make_trips_df(spark, [make_trip(600, trip_distance=90.0)]), model
    ).collect()
    assert row.predicted_minutes == minutes
