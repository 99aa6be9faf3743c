from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import expr

from starkeep.learning.anomalies import fit_peer_baselines, score_trips
from starkeep.model import TRIP_COLUMNS
from starkeep.queries.models import trip_anomaly_scores
from starkeep.sources.extract import Extract
from starkeep.sources.scratch import materialize
from tests.building import make_trip, make_trips_df
from tests.comparing import assert_rows, get_physical_plan, read_rows


@pytest.fixture(scope="module")
def peers(spark, larger_extract):
    return materialize(
        fit_peer_baselines(Extract(spark, larger_extract).stored_trips()), "peers"
    )


@pytest.fixture
def held_out(spark, larger_extract):
    """Return trips with no missing measures from a month not yet loaded into the fact table."""
    june_df = (
        Extract(spark, larger_extract).sent_trips().filter("month(pickup_date) = 6")
    )
    return june_df.dropna(
        subset=["total_amount", "trip_time_mn", "trip_distance", "dropoff_date"]
    )


def fraction_matching(df, condition):
    return df.selectExpr(f"count_if({condition}) / count(*)").first()[0]


def test_anomaly_rate_is_low_on_held_out_trips(held_out, peers):
    assert fraction_matching(score_trips(held_out, peers), "anomalous") < 0.05


@pytest.mark.parametrize(
    "column, fault, signal",
    [
        ("total_amount", "total_amount * 10", "fare"),
        ("trip_time_mn", "trip_time_mn * 60", "duration"),
        ("dropoff_date", "dropoff_date + INTERVAL 12 HOURS", "clock"),
    ],
)
def test_flags_injected_faults_that_pass_validation_rules(
    held_out, peers, column, fault, signal
):
    scored_df = score_trips(held_out.withColumn(column, expr(fault)), peers)
    assert fraction_matching(scored_df, f"anomalous AND signal = '{signal}'") > 0.9


def test_handles_nulls_nan_and_unknown_rate_codes(spark, peers):
    rows = [
        {**dict.fromkeys(TRIP_COLUMNS), "remark": "nothing known"},
        make_trip(trip_distance=math.nan, remark="not a number"),
        make_trip(rate_code_id=12345, remark="unknown rate code"),
    ]
    select_exprs = ("remark", "isnull(score)", "anomalous")
    scored_df = score_trips(make_trips_df(spark, rows), peers).selectExpr(*select_exprs)
    expected = [("nothing known", True, False), ("not a number", False, True)]
    assert_rows(scored_df, [*expected, ("unknown rate code", False, False)])


@pytest.mark.parametrize("extract", ["odd_extract", "empty_extract"])
def test_every_feed_row_is_scored_exactly_once(spark, request, extract, any_size):
    extract_dir = request.getfixturevalue(extract)
    scored_df = trip_anomaly_scores(spark, extract_dir)
    assert_rows(
        scored_df.select(*TRIP_COLUMNS),
        read_rows(extract_dir, "yellow_trips", "green_trips"),
    )
    assert "NestedLoop" not in get_physical_plan(scored_df)
