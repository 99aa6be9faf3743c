from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from starkeep.operators.running import with_preceding_max, with_preceding_sum
from starkeep.sources.literal import create_literal_df
from tests.comparing import assert_rows


@pytest.mark.parametrize(
    "operator, fold",
    [
        (with_preceding_sum, sum),
        (with_preceding_max, lambda values: max(values, default=None)),
    ],
)
def test_running_aggregate_spans_range_partitions(
    spark, any_size, configure, operator, fold
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "a", None]),
            time,
            rng.choice([None, time % 17 - 5]),
        )
        for time in range(200)
    ]
    expected = [
        (
            group,
            time,
            value,
            fold([v for g, t, v in rows[:time] if g == group and v is not None]),
        )
        for group, time, value in rows
    ]
    df = create_literal_df(spark, rows, "name string, time int, value int")
    assert_rows(operator(df, ["name"], ["time"], col("value"), "before"), expected)
