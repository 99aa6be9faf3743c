from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pytest

from starkeep.llm.sharding import HashRing, assign_shards, write_shards
from tests.comparing import assert_rows, largest_task_share
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, with_conflicting_columns


def reference_shard_assignment(
    positions: dict[int, int], ring: HashRing
) -> list[tuple]:
    """Assign shards by moving each key one node clockwise per round until a shard has capacity."""
    node_positions, shards = (array.tolist() for array in ring.nodes())
    capacities = ring.capacities(len(positions))
    loads = Counter()
    assignments = {}
    for steps in range(len(node_positions)):
        for key in sorted(positions.keys() - assignments.keys(), key=positions.get):
            shard = shards[
                (bisect_left(node_positions, positions[key]) + steps)
                % len(node_positions)
            ]
            if loads[shard] < capacities[shard]:
                assignments[key] = key, shard, loads[shard]
                loads[shard] += 1
    return list(assignments.values())


def assert_balanced_and_contiguous(sharded_df, num_shards):
    assignments = sorted(sharded_df.select("shard", "slot").collect())
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


@pytest.mark.parametrize(
    "ring", [HashRing(8), HashRing(5, virtual_nodes=1), HashRing(3, 2, slack=0.1)]
)
def test_matches_reference_shard_assignment(spark, configure, ring):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(2003)
    positions = dict(df.selectExpr("id", "xxhash64(id)").collect())
    assert_rows(
        assign_shards(df, "id", ring), reference_shard_assignment(positions, ring)
    )


def test_adding_a_shard_or_a_few_rows_reassigns_few_keys(spark):
    def get_assignments(num_rows, num_shards):
        return dict(
            assign_shards(spark.range(num_rows), "id", HashRing(num_shards))
            .drop("slot")
            .collect()
        )

    def reassigned_fraction(after):
        return sum(after[key] != shard for key, shard in before.items()) / len(before)

    before = get_assignments(20_000, 8)
    assert reassigned_fraction(get_assignments(20_000, 9)) < 1.5 / 9
    assert reassigned_fraction(get_assignments(20_200, 8)) < 0.02


def test_hot_key_does_not_skew_tasks_or_shards(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS id"
    )
    sharded_df = assign_shards(skewed_df, "id", HashRing(8))
    assert largest_task_share(sharded_df) < 0.3
    assert_balanced_and_contiguous(sharded_df, 8)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (1, None), (None, ""), (2, "x" * 2_000_000)]]
)
def test_preserves_columns_of_edge_case_rows(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, rows), "Shard")
    sharded_df = assign_shards(docs_df, "doc_id", HashRing(8))
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "shard",
        "slot",
    ]
    assert_rows(
        sharded_df.drop("shard", "slot"), [(*row, *CONFLICTING_COLUMNS) for row in rows]
    )
    assert_balanced_and_contiguous(sharded_df, 8)


def test_written_shards_contain_every_row_exactly_once(spark, tmp_path):
    write_shards(spark.range(100), "id", HashRing(4), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.select("id"), [(number,) for number in range(100)])
    assert_balanced_and_contiguous(written_df, 4)
