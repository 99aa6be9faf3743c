from __future__ import annotations

from starkeep.operators.value_counts import row_counts, cast_value, value_counts
from starkeep.sources.literal import create_literal_df
from tests.comparing import assert_rows


def test_counts_values_per_column_using_original_types(spark):
    double_precision_limit = 2**53
    rows = [
        (double_precision_limit, "a"),
        (double_precision_limit + 1, "a"),
        (None, "A"),
    ]
    counts_df = value_counts(
        {"t": create_literal_df(spark, rows, "id long, `la.bel` string")}
    )
    result_df = counts_df.filter("count > 0").select(
        "column_name", cast_value(counts_df, "string"), "count"
    )
    expected = [
        *[
            ("id", str(double_precision_limit), 1),
            ("id", str(double_precision_limit + 1), 1),
            ("id", None, 1),
        ],
        *[("la.bel", "a", 2), ("la.bel", "A", 1)],
    ]
    assert_rows(result_df, expected)


def test_row_counts_include_empty_tables_and_null_rows(spark):
    tables = {"empty": [], "nulls": [(None,), (None,)]}
    dfs = {
        name: create_literal_df(spark, rows, "id int") for name, rows in tables.items()
    }
    assert_rows(row_counts(dfs), [("empty", 0), ("nulls", 2)])
