"""Non-expiring streaming state, stored in a table instead of Spark's state store.

Duplicates and corrections can arrive arbitrarily late, so these jobs must retain every key. A state
store would hold the full history on the executors and reload it after executor loss. A ledger is a
table, partitioned by a time column in the key, to which each batch appends at most one entry per
key. Each batch writes only its own entries and reads only the affected partitions.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starkeep.functions.columns import hash_key
from starkeep.operators.joins import broadcast_keys
from starkeep.operators.sizing import get_small_row_limit
from starkeep.operators.union import union_with_source
from starkeep.sources.tables import Partitioning, Table

IS_NEW = "is_new"


class LedgerUpdate(NamedTuple):
    """The ledger to commit, the appended rows as written (`news`), and their partitions."""

    ledger: Table
    news: DataFrame
    partitions: set[str]


def append_changes(
    ledger: Table,
    entries: DataFrame,
    key: Sequence[str],
    compute_changes: Callable[[DataFrame], DataFrame],
) -> LedgerUpdate:
    """Compute the changes from a batch's entries and append them to the ledger.

    `compute_changes` takes the output of `with_history` and returns the rows to append. It may add
    job-specific columns, which the ledger doesn't expose.
    """
    staged = ledger.write(compute_changes(with_history(entries, ledger, key)))
    return LedgerUpdate(
        ledger.append(staged), staged.read(ledger.spark), staged.partitions
    )


def with_history(new_df: DataFrame, ledger: Table, key: Sequence[str]) -> DataFrame:
    """Union new rows with all ledger rows that share their keys, distinguished by `IS_NEW`.

    Ledger rows with other keys may be included, but rarely from sparse partitions. Days that
    receive only a few late rows therefore add very little to the downstream shuffle.
    """
    partitioning = ledger.version.partitioning
    sparse, dense = (
        split_partitions_by_density(new_df, partitioning)
        if ledger.version.folders
        else ([], [])
    )
    key_hashes = new_df.filter(partitioning.label().isin(sparse)).select(
        hash_key(key).alias("_wanted")
    )
    matched_df = ledger.read(partitions=sparse).join(
        broadcast_keys(key_hashes, ["_wanted"]), hash_key(key) == col("_wanted"), "semi"
    )
    existing_df = matched_df.union(ledger.read(partitions=dense))
    return union_with_source({False: existing_df, True: new_df}, IS_NEW)


def split_partitions_by_density(
    batch: DataFrame, partitioning: Partitioning
) -> tuple[list[str], list[str]]:
    """Split a batch's partition labels into `(sparse, dense)`.

    Sparse partitions are those with the fewest incoming rows that together fit the broadcast limit.
    """
    counts = partitioning.row_counts(batch)
    labels = sorted(counts, key=lambda label: (counts[label], label))
    cumulative_counts = list(accumulate(counts[label] for label in labels))
    num_sparse = bisect_right(
        cumulative_counts, get_small_row_limit(batch.sparkSession)
    )
    return labels[:num_sparse], labels[num_sparse:]
