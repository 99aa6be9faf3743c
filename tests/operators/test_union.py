from __future__ import annotations

import pytest

from starkeep.errors import SchemaMismatch
from starkeep.operators.union import union_by_name
from starkeep.sources.literal import create_literal_df
from tests.comparing import assert_rows


def test_unions_multiple_feeds_by_name_and_preserves_duplicates(spark):
    first_df = create_literal_df(spark, [(1, 2), (None, None)], "a int, b int")
    reordered_df = create_literal_df(spark, [(2, 1)], "b int, a int")
    combined_df = union_by_name([first_df, reordered_df, reordered_df])
    assert combined_df.columns == ["a", "b"]
    assert_rows(combined_df, [(1, 2), (1, 2), (1, 2), (None, None)])


@pytest.mark.parametrize(
    "schema, fault",
    [
        ("a int", "lacks column b"),
        ("a int, B int", "lacks column b"),
        ("a int, b int, c int", "has extra column c"),
        ("a int, b bigint", "has column b as bigint instead of int"),
    ],
)
def test_schema_mismatch_error_identifies_feed_and_column(spark, schema, fault):
    feeds = [
        create_literal_df(spark, [], "a int, b int"),
        create_literal_df(spark, [], schema),
    ]
    with pytest.raises(SchemaMismatch, match=f"Feed 2 {fault}"):
        union_by_name(feeds)


def test_requires_at_least_one_feed():
    with pytest.raises(ValueError):
        union_by_name([])
