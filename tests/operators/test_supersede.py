from __future__ import annotations

import random

import pytest

from starkeep.operators.sizing import SMALL_BYTES_SETTING
from starkeep.operators.supersede import upsert_greatest
from starkeep.sources.literal import create_literal_df
from tests import by_hand
from tests.comparing import assert_rows, largest_task_share, get_physical_plan


def random_rows(seed, keys):
    rng = random.Random(seed)
    choices = {"version": [None, 1, 2, 3], "note": [None, "a", "b"]}
    return [
        {"id": key, **{name: rng.choice(values) for name, values in choices.items()}}
        for key in keys
    ]


@pytest.mark.parametrize(
    "small_bytes",
    [10**6, 2000, -1],
    ids=["both small", "only the batch small", "both large"],
)
def test_only_incoming_keys_are_deduplicated_to_greatest_row(
    spark, configure, small_bytes
):
    configure(SMALL_BYTES_SETTING, small_bytes)
    matched_hot_key, unmatched_hot_key = 100, 101
    stored = random_rows(
        1,
        [
            *range(20),
            *range(20),
            None,
            None,
            *[matched_hot_key, unmatched_hot_key] * 100,
        ],
    )
    incoming = random_rows(2, [*range(10, 30), 10, 29, None, matched_hot_key])

    incoming_keys = {row["id"] for row in incoming}
    expected = [row for row in stored if row["id"] not in incoming_keys]
    expected += by_hand.get_latest_records(
        [row for row in stored + incoming if row["id"] in incoming_keys], ["id"]
    )
    target_df, source_df = (
        create_literal_df(
            spark, [row.values() for row in rows], "id int, version int, note string"
        )
        for rows in (stored, incoming)
    )
    assert_rows(upsert_greatest(target_df, source_df, ["id"]), expected)


def test_small_batch_does_not_sort_large_table(spark):
    target_df, source_df = (
        spark.range(size).selectExpr("id", "1 AS version") for size in (10**9, 10)
    )
    assert "rangepartitioning" not in get_physical_plan(
        upsert_greatest(target_df, source_df, ["id"])
    )


def test_hot_key_does_not_cause_task_skew(spark, as_if_large, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    target_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    assert (
        largest_task_share(
            upsert_greatest(target_df, target_df.filter("key > 0"), ["key"])
        )
        < 0.15
    )
