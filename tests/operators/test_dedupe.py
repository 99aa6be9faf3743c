from __future__ import annotations

from starkeep.operators.dedupe import deduplicate_by_key
from starkeep.sources.literal import create_literal_df
from tests.comparing import assert_rows, get_physical_plan

SCHEMA = "id int, version int, note string"
ROWS = [
    (1, 2, None),
    (1, 1, "z"),
    (1, None, "z"),
    (None, 5, "a"),
    (None, 5, "b"),
    (2, None, None),
]


def test_keeps_one_whole_row_per_key_regardless_of_input_order(spark):
    for rows in (ROWS, ROWS[::-1]):
        deduplicated_df = deduplicate_by_key(
            create_literal_df(spark, rows, SCHEMA), ["id"], copies="copies"
        )
        assert_rows(
            deduplicated_df, [(1, 2, None, 3), (None, 5, "b", 2), (2, None, None, 1)]
        )


def test_order_columns_take_precedence_over_other_columns(spark):
    deduplicated_df = deduplicate_by_key(
        create_literal_df(spark, ROWS, SCHEMA), ["id"], order=["note"]
    )
    assert_rows(deduplicated_df, [(1, 1, "z"), (None, 5, "b"), (2, None, None)])


def test_uses_partial_aggregation_before_shuffle(spark):
    plan = get_physical_plan(
        deduplicate_by_key(create_literal_df(spark, ROWS, SCHEMA), ["id"])
    )
    assert "partial_max" in plan.split("Exchange")[1]
