from __future__ import annotations

import pytest

from starkeep.operators.joins import join_many_to_one, prefilter_by_keys
from starkeep.operators.sizing import SMALL_BYTES_SETTING, SMALL_ROWS_SETTING, is_small
from starkeep.operators.skew import find_hot_keys
from starkeep.sources.literal import create_literal_df
from tests.comparing import assert_rows, largest_task_share, get_physical_plan

SKEWED_ROWS = (
    [(1, n) for n in range(20)] + [(None, n) for n in range(10)] + [(2, 0), (3, 0)]
)
LABELS = {1: "hot", 2: "plain", 9: "unused", None: "null"}


@pytest.fixture
def skewed(spark):
    return spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_does_not_lose_or_duplicate_rows(spark, any_size, how, null_safe):
    labels = {
        key: label for key, label in LABELS.items() if null_safe or key is not None
    }
    expected = {
        "inner": [(key, n, labels[key]) for key, n in SKEWED_ROWS if key in labels],
        "left": [(key, n, labels.get(key)) for key, n in SKEWED_ROWS],
        "semi": [(key, n) for key, n in SKEWED_ROWS if key in labels],
        "anti": [(key, n) for key, n in SKEWED_ROWS if key not in labels],
    }
    fact_df = create_literal_df(spark, SKEWED_ROWS, "key int, n int")
    lookup_df = create_literal_df(spark, LABELS.items(), "key int, label string")
    assert_rows(
        join_many_to_one(fact_df, lookup_df, ["key"], how, null_safe), expected[how]
    )


def test_hot_key_is_distributed_across_tasks(spark, skewed, as_if_large, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS label")
    assert largest_task_share(join_many_to_one(skewed, lookup_df, ["key"])) < 0.15


def test_broadcasts_lookup_only_within_size_limit(spark, as_if_large, configure):
    configure(SMALL_BYTES_SETTING, 1000)
    fact_df = spark.range(10_000)
    assert "Broadcast" in get_physical_plan(
        join_many_to_one(fact_df, spark.range(10), ["id"])
    )
    assert "Broadcast" not in get_physical_plan(
        join_many_to_one(fact_df, spark.range(10_000), ["id"])
    )


def test_data_of_unknown_size_is_not_small(spark):
    assert not is_small(spark.createDataFrame([(1,)], "id int"))


def test_only_high_frequency_keys_are_hot(skewed, as_if_large):
    assert_rows(find_hot_keys(skewed, ["key"]).select("key"), [(0,)])
    assert find_hot_keys(skewed, ["id"]) is None


def test_exceeding_row_limit_triggers_hot_key_detection_despite_small_byte_size(
    skewed, configure
):
    assert is_small(skewed) and find_hot_keys(skewed, ["key"]) is None
    configure(SMALL_ROWS_SETTING, 10_000)
    assert not is_small(skewed)
    assert_rows(find_hot_keys(skewed, ["key"]).select("key"), [(0,)])


@pytest.mark.parametrize("words", [1, 1000])
def test_prefilter_has_no_false_negatives_even_when_saturated(spark, configure, words):
    configure(SMALL_ROWS_SETTING, words)
    df = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS key")
    keys_df = spark.range(100).selectExpr("int(nullif(id, 0)) AS key")
    candidates_df, unmatched_df = prefilter_by_keys(df, ["key"], keys_df)
    assert_rows(candidates_df.union(unmatched_df), df.collect())
    assert unmatched_df.filter("key IS NULL OR key < 100").isEmpty()
