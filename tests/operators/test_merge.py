from __future__ import annotations

from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from starkeep.errors import AmbiguousMerge, SchemaMismatch
from starkeep.operators.merge import (
    MergeRule,
    build_change_feed,
    classify_changes,
    upsert,
)
from starkeep.operators.sizing import SMALL_BYTES_SETTING, SMALL_ROWS_SETTING
from starkeep.sources.literal import create_literal_df
from starkeep.sources.scratch import materialize
from tests import by_hand
from tests.comparing import (
    assert_broadcasts_are_aggregated,
    assert_rows,
    largest_task_share,
    get_physical_plan,
    collect_sorted,
)

SCHEMA = "id int, label string, size int, note string"
RULE = MergeRule(key=("id",), compared=("label", "size"))

tables = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3, 4, None]),
        st.sampled_from(["a", "A", "", None]),
        st.sampled_from([1, 2, None]),
        st.sampled_from(["x", "y", None]),
    ),
    min_size=3,
    max_size=12,
)


def make_dfs(spark, *row_lists):
    return [create_literal_df(spark, rows, SCHEMA) for rows in row_lists]


def reference_merge(stored, incoming, rule):
    columns = ("id", "label", "size", "note")
    target_rows, source_rows = (
        [dict(zip(columns, row)) for row in rows] for rows in (stored, incoming)
    )
    return [
        (*row.values(), action)
        for row, action in by_hand.merge(target_rows, source_rows, rule)
    ]


@pytest.mark.parametrize("null_safe", [False, True])
@given(stored=tables, incoming=tables)
def test_classify_changes_matches_reference_merge(spark, null_safe, stored, incoming):
    rule = replace(RULE, dedupe=True, null_safe=null_safe)
    result_df = classify_changes(*make_dfs(spark, stored, incoming), rule)
    assert_rows(result_df, reference_merge(stored, incoming, rule))


def test_null_difference_is_ignored_unless_another_column_differs(spark):
    stored = [
        (1, None, 1, "old"),
        (2, "a", 1, "old"),
        (3, "a", 1, "old"),
        (4, "a", 1, "old"),
    ]
    incoming = [
        (1, "a", 1, "new"),
        (2, None, 1, "new"),
        (3, None, 2, None),
        (4, "a", 1, "new"),
    ]
    expected = [*stored[:2], incoming[2], stored[3]]
    assert_rows(upsert(*make_dfs(spark, stored, incoming), RULE), expected)


def test_inserts_all_null_keys_and_duplicate_new_keys(spark, any_size):
    stored = [(None, "a", 1, "x")]
    incoming = [
        (None, "a", 1, "x"),
        (None, "a", 1, "x"),
        (7, "a", 1, "x"),
        (7, "b", 1, "x"),
    ]
    assert_rows(upsert(*make_dfs(spark, stored, incoming), RULE), stored + incoming)


@pytest.mark.parametrize("key, null_safe", [(1, False), (None, True)])
def test_duplicate_source_matches_raise_ambiguous_merge(spark, key, null_safe):
    row = (key, "a", 1, "x")
    with pytest.raises(
        AmbiguousMerge, match=f"2 feed rows match the stored key id={key}"
    ):
        upsert(*make_dfs(spark, [row], [row, row]), replace(RULE, null_safe=null_safe))


def test_source_columns_are_matched_by_name_and_validated(spark):
    target_df, source_df = make_dfs(spark, [(1, "a", 1, "x")], [(1, "b", 2, "y")])
    assert_rows(
        upsert(target_df, source_df.select(source_df.columns[::-1]), RULE),
        [(1, "b", 2, "y")],
    )
    with pytest.raises(SchemaMismatch, match="lacks column note"):
        upsert(target_df, source_df.drop("note"), RULE)


def test_supports_special_characters_in_column_names(spark, any_size):
    columns = ["the.id", "la`bel", "size (m)", "action"]
    target_df, source_df = (
        df.toDF(*columns)
        for df in make_dfs(spark, [(1, "a", 1, "x")] * 2, [(1, "b", 1, "y")])
    )
    merged_df = upsert(
        target_df, source_df, MergeRule(("the.id",), ("la`bel",), dedupe=True)
    )
    assert merged_df.columns == columns
    assert_rows(merged_df, [(1, "b", 1, "y")] * 2)


def test_merge_rule_requires_key_and_non_key_comparison_columns():
    for key_cols, compare_cols in (((), ("a",)), (("a",), ()), (("a",), ("a",))):
        with pytest.raises(ValueError):
            MergeRule(key_cols, compare_cols)


@given(stored=tables, incoming=tables)
def test_replaying_change_feed_matches_upsert(spark, stored, incoming):
    rule = replace(RULE, dedupe=True)
    target_df, source_df = make_dfs(spark, stored, incoming)
    replayed = list(stored)
    for *row, change_type in collect_sorted(
        build_change_feed(target_df, source_df, rule)
    ):
        (replayed.remove if change_type == "update_before" else replayed.append)(
            tuple(row)
        )
    assert_rows(upsert(target_df, source_df, rule), replayed)


def test_each_side_is_shuffled_once(spark):
    input_dfs = make_dfs(spark, [(1, "a", 1, "x")], [(1, "b", 1, "x")])
    target_df, source_df = (materialize(df, "side") for df in input_dfs)
    assert (
        get_physical_plan(
            upsert(target_df, source_df, replace(RULE, dedupe=True))
        ).count("Exchange hash")
        == 2
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_small_source_does_not_shuffle_unmatched_rows_of_large_target(
    spark, configure, null_safe
):
    configure(SMALL_BYTES_SETTING, 1000)
    rule = replace(RULE, dedupe=True, null_safe=null_safe)
    stored = [(key, "a", 1, "x") for key in (*range(60), *[0] * 30, 5, None)]
    incoming = [(key, "b", 1, "y") for key in (0, 5, 5, 99, None)] + [(6, "a", 1, "y")]
    merged_df = classify_changes(*make_dfs(spark, stored, incoming), rule)
    assert_rows(merged_df, reference_merge(stored, incoming, rule))
    unmatched_plan = (
        get_physical_plan(merged_df).split("\n   +- ")[-1].split("BroadcastExchange")[0]
    )
    assert "LeftAnti" in unmatched_plan and "Exchange hash" not in unmatched_plan


def test_source_is_deduplicated_before_every_broadcast(spark, configure):
    configure(SMALL_BYTES_SETTING, 1000)
    stored = [(key, "a", 1, "x") for key in range(200)]
    incoming = [(5, "b", 1, "y")] * 3
    merged_df = upsert(*make_dfs(spark, stored, incoming), replace(RULE, dedupe=True))
    assert_broadcasts_are_aggregated(merged_df)


def test_source_under_byte_limit_but_over_row_limit_is_not_broadcast(spark, configure):
    configure(SMALL_BYTES_SETTING, 100_000)
    configure(SMALL_ROWS_SETTING, 10_000)
    value_exprs = "'a' AS label", "hash(id) AS size"
    target_df = materialize(
        spark.range(100_000).selectExpr("id", *value_exprs), "stored"
    )
    duplicates_df = (
        spark.range(50_000, numPartitions=1)
        .selectExpr("7L AS id")
        .selectExpr("id", *value_exprs)
    )
    rule = replace(RULE, dedupe=True)
    plans = [
        get_physical_plan(upsert(target_df, materialize(source_df, "feed"), rule))
        for source_df in (duplicates_df.limit(10_000), duplicates_df)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_dry_run_on_large_skewed_tables_writes_nothing(spark, as_if_large, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "parquet")
    stored = [(0, "a", 1, "x")] * 50 + [(1, "a", 1, "x")]
    incoming = [(0, "b", 1, "y")] * 50
    rule = replace(RULE, dedupe=True)
    result_df = classify_changes(*make_dfs(spark, stored, incoming), rule)
    assert_rows(result_df, reference_merge(stored, incoming, rule))


@pytest.mark.parametrize("hot_id", ["0", "NULL"])
def test_hot_key_does_not_cause_task_skew(spark, as_if_large, configure, hot_id):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(30_000, numPartitions=8)
    key_expr = f"int(if(id % 3 = 0, {hot_id}, id)) AS id"
    target_df = df.selectExpr(key_expr, "'a' AS label", "1 AS size")
    source_df = target_df.selectExpr("id", "'b' AS label", "size")
    merged_df = upsert(target_df, source_df, replace(RULE, dedupe=True, null_safe=True))
    assert largest_task_share(merged_df) < 0.15
    assert_rows(merged_df.groupBy("label").count(), [("b", 30_000)])
