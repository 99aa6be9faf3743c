from __future__ import annotations

from starkeep.operators.multiset import diff_row_counts, except_all
from starkeep.sources.literal import create_literal_df
from tests.comparing import assert_rows

SCHEMA = "id int, label string"
LEFT = [(1, "a"), (1, "a"), (1, "a"), (None, None), (2, "b")]
RIGHT = [(1, "a"), (None, None), (2, "B")]


def test_diff_counts_duplicates_and_treats_nulls_as_equal(spark):
    result_df = diff_row_counts(
        create_literal_df(spark, LEFT, SCHEMA), create_literal_df(spark, RIGHT, SCHEMA)
    )
    assert_rows(result_df, [(1, "a", 3, 1), (2, "b", 1, 0), (2, "B", 0, 1)])


def test_except_all_preserves_remaining_duplicates(spark):
    result_df = except_all(
        create_literal_df(spark, LEFT, SCHEMA), create_literal_df(spark, RIGHT, SCHEMA)
    )
    assert_rows(result_df, [(1, "a"), (1, "a"), (2, "b")])


def test_except_all_handles_large_duplicate_counts(spark):
    duplicates_df = spark.range(250_001).selectExpr("1 AS id")
    assert except_all(duplicates_df, duplicates_df.limit(1)).count() == 250_000
