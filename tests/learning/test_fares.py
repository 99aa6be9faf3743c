from __future__ import annotations

from decimal import Decimal

import pytest

from starkeep.learning.fares import fit_fare_models
from tests.building import make_trip, make_trips_df


def make_fare_trip(rate_code, km, minutes):
    amount = Decimal(3 + 2 * km) + Decimal(minutes) / 2
    return make_trip(
        rate_code_id=rate_code,
        trip_distance=km,
        trip_time_mn=minutes,
        total_amount=amount,
    )


def test_fit_requires_enough_trips_and_non_collinear_features(spark):
    trips = [make_fare_trip(1, 1 + n % 7, 5 + n % 11) for n in range(30)] + [
        make_fare_trip(1, 201, 5)
    ]
    trips += [make_fare_trip(2, n, 3 * n) for n in range(1, 31)]
    trips += [make_fare_trip(3, 1 + n % 7, 5 + n % 11) for n in range(29)]
    fare_models = {
        row[0]: row[1:]
        for row in fit_fare_models(make_trips_df(spark, trips)).collect()
    }
    assert fare_models == {
        1: pytest.approx((30, 3, 2, 0.5, 0), abs=1e-6),
        2: (30, *[None] * 4),
    }
