from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from starkeep.model import TRIP_KEY, ZONE_COLUMNS
from starkeep.quality.sketches import find_heavy_hitters
from starkeep.queries.monitoring import approx_distinct_trips, approx_measure_quantiles
from tests.comparing import assert_rows, read_rows


@pytest.fixture(params=["larger_extract", "odd_extract", "empty_extract"])
def extract(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, extract):
    feed_rows = read_rows(extract, "yellow_trips", "green_trips")
    groups = {("all", None): feed_rows}
    for row in feed_rows:
        month = row["loaded_at"] and row["loaded_at"].date().replace(day=1)
        groups.setdefault(("month", month), []).append(row)

    estimates = approx_distinct_trips(spark, extract).collect()
    assert len(estimates) == len(groups)
    for estimate in estimates:
        rows = groups[estimate.scope, estimate.load_month]
        assert estimate.row_count == len(rows)
        for name, key_columns in (("trip_keys", TRIP_KEY), ("routes", ZONE_COLUMNS)):
            exact_count = len(
                {tuple(row[column] for column in key_columns) for row in rows}
            )
            assert estimate[name] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_thousandth(spark, extract):
    feeds = {name: read_rows(extract, name) for name in ("yellow_trips", "green_trips")}
    quantiles = approx_measure_quantiles(spark, extract).collect()
    assert (
        len({(row.feed, row.measure, row.pct) for row in quantiles})
        == len(quantiles)
        == 40
    )
    for feed, measure, pct, value_count, estimate in quantiles:
        non_null_values = [
            float(row[measure]) for row in feeds[feed] if row[measure] is not None
        ]
        values = sorted(filter(math.isfinite, non_null_values))
        assert value_count == len(values)
        assert (estimate in values) if values else (estimate is None)
        target_rank = len(values) * pct / 100
        tolerance = len(values) / 1000 + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_heavy_hitter_at_threshold_is_detected_by_sampling_and_counted_exactly(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN NULL WHEN id % 101 = 0 THEN -1 ELSE id END AS key"
    )
    df = spark.range(1_000_000).selectExpr(key_expr)
    assert_rows(
        find_heavy_hitters(df, ["key"], share=0.01), [(None, 10_000, 1_000_000)]
    )
