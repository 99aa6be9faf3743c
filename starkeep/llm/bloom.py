"""A blocked Bloom filter stored as a DataFrame (Putze, Sanders and Singler, 2007).

A key sets one bit in each of the eight 64-bit lanes of a single block. Each block is one row, so
building the filter takes one aggregation and a probe takes one lookup.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from starkeep.sources.scratch import materialize

_LANES = [f"_lane_{number}" for number in range(8)]
_BLOCK_BYTES = 8 * len(_LANES)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter with `size` blocks, of which only the non-empty ones are stored."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, bits_per_key: int, max_bytes: int
    ) -> BlockedBloomFilter:
        """Build a filter on the `key` column. At 16 bits per key, the false positive rate is 0.1%.

        The size is capped at `max_bytes` so the filter can always be broadcast. Exceeding its
        capacity only increases the false positive rate.
        """
        target_bytes = min(df.count() * bits_per_key / 8, max_bytes)
        num_blocks = max(1, math.floor(target_bytes / _BLOCK_BYTES))
        lanes = (bit_or(mask).alias(lane) for lane, mask in _lane_masks(key).items())
        return cls(
            materialize(
                df.groupBy(_block(key, num_blocks)).agg(*lanes), "bloom-filter"
            ),
            num_blocks,
        )

    def probe(self, df: DataFrame, key: str, output_column: str) -> DataFrame:
        """Add `output_column`, which is false only if the key is absent. Requires no shuffle."""
        bit_checks = (
            mask.bitwiseAND(col(lane)) != 0 for lane, mask in _lane_masks(key).items()
        )
        return (
            df.select("*", _block(key, self.size))
            .join(broadcast(self.blocks), "_block", "left")
            .withColumn(output_column, coalesce(reduce(and_, bit_checks), lit(False)))
            .drop("_block", *_LANES)
        )


def _block(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks)).alias("_block")


def _lane_masks(key: str) -> dict[str, Column]:
    """Return the key's single-bit mask for each lane, derived from six bits of a second hash."""
    return {
        lane: expr(
            f"shiftleft(1L, int(shiftright(xxhash64(1, `{key}`), {6 * i}) & 63))"
        )
        for i, lane in enumerate(_LANES)
    }
