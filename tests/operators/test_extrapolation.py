from __future__ import annotations

import pytest

from starkeep.operators.extrapolation import extrapolate
from starkeep.sources.literal import create_literal_df


@pytest.mark.parametrize(
    "rates", [(0.99, -0.8), (0.0, 0.0)], ids=["slow", "at the end already"]
)
def test_extrapolates_geometric_series_limits_from_few_iterations(spark, rates):
    limits = (3.0, 7.0)
    series = [
        [limit + rate**step for step in range(1, 5)]
        for limit, rate in zip(limits, rates)
    ]
    iterates_df = create_literal_df(
        spark, series, "a double, b double, c double, d double"
    )
    estimate, residual = extrapolate(iterates_df, iterates_df.columns)
    assert sorted(
        value for (value,) in iterates_df.select(estimate).collect()
    ) == pytest.approx(limits)
    assert residual < 1e-8
