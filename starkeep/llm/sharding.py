"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A key maps to the next node clockwise from its
hash. If that node's shard is full, the key overflows clockwise to the first with spare capacity.
No shard exceeds its capacity, and adding a shard or a few rows reassigns only a few keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from starkeep.llm.carrying import ROW_COLUMN, wrap_rows, unwrap_rows
from starkeep.llm.tasks import ship_package
from starkeep.llm.words import GOLDEN_GAMMA, mix64
from starkeep.sources.scratch import materialize

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring, defined by its shard count and load-balancing settings.

    virtual_nodes: ring positions per shard. Higher values reduce overflow.
    slack: fraction by which a shard may exceed the mean row count. At zero, counts differ by at
        most one; a positive value reassigns fewer keys when rows or shards are added.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs shards, virtual nodes and a slack of zero or more"
            )

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted node positions and their shards. Positions are stable as the ring grows."""
        shard, replica = np.divmod(
            np.arange(self.shards * self.virtual_nodes), self.virtual_nodes
        )
        positions = mix64((shard << 32 | replica).view(np.uint64) + GOLDEN_GAMMA).view(
            np.int64
        )
        order = np.argsort(positions)
        return positions[order], shard[order]

    def capacities(self, num_rows: int) -> list[int]:
        """Return each shard's row capacity, given `num_rows` rows in total."""
        if self.slack:
            return [math.ceil((1 + self.slack) * num_rows / self.shards)] * self.shards
        return [
            num_rows // self.shards + (shard < num_rows % self.shards)
            for shard in range(self.shards)
        ]


def assign_shards(df: DataFrame, key: str, ring: HashRing) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based index within the shard, to each row.

    Rows are sorted once by ring position and numbered. Only row counts between adjacent nodes
    are collected to the driver, where overflow is resolved for whole runs of rows.

    Null is treated as a regular key. Rows that share a key, including duplicates, each get a slot
    in arbitrary order and can overflow like any other row. Existing output columns are overwritten.
    """
    ship_package(df.sparkSession)
    node_positions, _ = ring.nodes()

    @arrow_udf("long")
    def find_next_node(positions: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(node_positions, positions.to_numpy()))

    numbered_df = _number_by_ring_position(df, key)
    runs_df = (
        numbered_df.groupBy(
            find_next_node("position").alias("node"), shiftright("number", _ROW_BITS)
        )
        .agg(F.min("number").alias("first"), count("*").alias("rows"))
        .select("first", "rows", "node")
    )
    run_starts, shards, start_slots = _assign_runs_to_shards(
        sorted(map(tuple, runs_df.collect())), ring
    ).T

    @arrow_udf("shard int, slot long")
    def get_assignment(row_numbers: pa.Array) -> pa.Array:
        run = np.searchsorted(run_starts, row_numbers.to_numpy(), side="right") - 1
        slot = start_slots[run] + row_numbers.to_numpy() - run_starts[run]
        return pa.StructArray.from_arrays(
            [shards[run].astype(np.int32), slot], ["shard", "slot"]
        )

    assigned_df = numbered_df.select(
        ROW_COLUMN, get_assignment("number").alias("place")
    ).select(ROW_COLUMN, "place.*")
    return unwrap_rows(assigned_df, "shard", "slot")


def write_shards(df: DataFrame, key: str, ring: HashRing, path: str) -> None:
    """Write the rows as Parquet to a new directory, partitioned by shard and sorted by slot."""
    sharded_df = assign_shards(df, key, ring).repartitionByRange("shard", "slot")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _number_by_ring_position(df: DataFrame, key: str) -> DataFrame:
    """Compute each row's `position` and its `number` in ring order, contiguous per partition."""
    # Including the input partition ID in the range key lets a hot key span multiple partitions.
    partitioned_df = wrap_rows(
        df, position=xxhash64(key), key=col(key), source=spark_partition_id()
    ).repartitionByRange("position", "source")
    numbered_df = partitioned_df.sortWithinPartitions("position", "key").select(
        ROW_COLUMN, "position", monotonically_increasing_id().alias("number")
    )
    return materialize(numbered_df, "ring-order")


def _assign_runs_to_shards(
    runs: Iterable[tuple[int, int, int]], ring: HashRing
) -> np.ndarray:
    """Map (start row, row count, node) runs to sorted (start row, shard, start slot) assignments.

    Every row tries its own node before any row tries the next, so overflow never displaces a row.
    """
    node_shards = ring.nodes()[1].tolist()
    pending = list(runs)
    capacities = ring.capacities(sum(num_rows for _, num_rows, _ in pending))
    loads = [0] * ring.shards
    assignments = []
    while pending:
        overflow = []
        for start, num_rows, node in pending:
            shard = node_shards[node % len(node_shards)]
            if num_assigned := min(num_rows, capacities[shard] - loads[shard]):
                assignments.append((start, shard, loads[shard]))
                loads[shard] += num_assigned
            if num_assigned < num_rows:
                overflow.append(
                    (start + num_assigned, num_rows - num_assigned, node + 1)
                )
        pending = overflow
    return np.array(sorted(assignments), np.int64).reshape(-1, 3)
