"""Tests that jobs do not shuffle unchanged rows."""

from __future__ import annotations

import pytest

from starkeep.operators.merge import UPDATE_AFTER, MergeRule
from starkeep.operators.three_way import with_origin
from starkeep.plans.refresh import apply_changes
from starkeep.sources.scratch import materialize
from starkeep.sources.tables import Partitioning
from tests.comparing import assert_rows, shuffled_bytes

ROWS = 500_000
MONTHLY = Partitioning("month", "time")

# Each `note` value holds 32 random bytes, so a full-table shuffle must exceed this threshold.
HALF_TABLE_BYTES = 16 * ROWS


@pytest.fixture
def table(spark, warehouse, configure, as_if_large):
    configure("spark.sql.files.minPartitionNum", 8)
    columns = (
        "id",
        "TIMESTAMP_NTZ '2024-03-05' AS time",
        "sha2(string(id), 256) AS note",
    )
    df = spark.range(ROWS, numPartitions=8).selectExpr(*columns)
    return warehouse.curated.table_or_empty("trips", df.schema).replace(df)


def test_partitioning_large_files_avoids_full_shuffle(spark, table):
    baseline_bytes = shuffled_bytes(spark)
    partitioned_table = table.laid_out(MONTHLY)
    assert shuffled_bytes(spark) - baseline_bytes < HALF_TABLE_BYTES
    assert partitioned_table.read(partitions={"2024-03-01"}).count() == ROWS


def test_updates_too_large_to_broadcast_shuffle_only_changed_rows(spark, table):
    partitioned_table = table.laid_out(MONTHLY)
    columns = "id", "time", "'new' AS note", f"'{UPDATE_AFTER}' AS change_type"
    changes_df = table.read().filter("id % 100 = 0").selectExpr(*columns)
    baseline_bytes = shuffled_bytes(spark)
    updated_df = apply_changes(
        partitioned_table, changes_df, MergeRule(("id", "time"), ("note",))
    ).read()
    assert 0 < shuffled_bytes(spark) - baseline_bytes < HALF_TABLE_BYTES
    counts_df = updated_df.groupBy(
        updated_df["id"] % 100 == 0, updated_df["note"] == "new"
    ).count()
    assert_rows(counts_df, [(True, True, 5000), (False, False, ROWS - 5000)])


def test_with_origin_does_not_shuffle_unchanged_keys(spark, table):
    changed_keys_df = spark.range(0, ROWS, 100).selectExpr("id", "'branch' AS origin")
    baseline_bytes = shuffled_bytes(spark)
    result_df = materialize(
        with_origin(table.read(), changed_keys_df, ["id"]), "traced"
    )
    assert 0 < shuffled_bytes(spark) - baseline_bytes < HALF_TABLE_BYTES
    counts_df = result_df.groupBy(result_df["id"] % 100 == 0, "origin").count()
    assert_rows(counts_df, [(True, "branch", 5000), (False, "base", ROWS - 5000)])
