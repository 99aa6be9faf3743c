from __future__ import annotations

import random
from itertools import groupby

from starkeep.operators.versions import build_version_history
from starkeep.sources.literal import create_literal_df
from tests import by_hand
from tests.comparing import assert_rows, largest_task_share, get_physical_plan


def reference_history(rows):
    versions = []
    for key in {row["id"] for row in rows}:
        loads = by_hand.get_latest_records(
            [row for row in rows if row["id"] == key], ["id", "time"]
        )
        changes = [
            next(group) for _, group in groupby(loads, key=lambda row: row["value"])
        ]
        end_times = [*(row["time"] for row in changes[1:]), None]
        versions += [
            (key, change["value"], i + 1, change["time"], end_times[i])
            for i, change in enumerate(changes)
        ]
    return versions


def test_version_history_matches_reference(spark, any_size):
    rng = random.Random(1)
    choices = {
        "id": [*[None] * 9, *range(20)],
        "time": [None, *range(40)],
        "value": [None, 1, 2],
    }
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(300)
    ]
    source_df = create_literal_df(
        spark, [row.values() for row in rows], "id int, time int, value int"
    )
    assert_rows(
        build_version_history(source_df, ["id"], "time"), reference_history(rows)
    )


def test_unskewed_keys_are_shuffled_once(spark):
    source_df = spark.range(100).selectExpr(
        "id % 7 AS key", "id AS time", "id % 2 AS value"
    )
    assert (
        get_physical_plan(build_version_history(source_df, ["key"], "time")).count(
            "Exchange"
        )
        == 1
    )


def test_hot_key_does_not_cause_task_skew(spark, as_if_large, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    source_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS time", "id"
    )
    assert largest_task_share(build_version_history(source_df, ["key"], "time")) < 0.2
