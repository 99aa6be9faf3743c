"""Merge a branch's changes into a curated table that has diverged from their common base."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starkeep.errors import StarkeepError
from starkeep.model import FACT_TRIPS, StarTable
from starkeep.operators.sizing import materialize_if_expensive
from starkeep.operators.three_way import (
    BASE,
    BRANCH,
    CONFLICT,
    CURATED,
    find_changed_keys,
    with_origin,
)
from starkeep.operators.union import union_by_name, union_with_source
from starkeep.parallel import run_concurrently
from starkeep.plans.branches import get_base_versions
from starkeep.plans.refresh import find_affected_partitions
from starkeep.sources.scratch import materialize
from starkeep.sources.tables import Table, TableVersion
from starkeep.sources.warehouse import Warehouse


@dataclass(frozen=True)
class BranchComparison:
    """The branch table, the curated table and their merge base at the time of comparison.

    `changed` holds the changed keys within `partitions`, the partitions the branch has written.
    If `partitions` is None, the whole table was compared.
    """

    key: tuple[str, ...]
    base: TableVersion
    branch: Table
    curated: Table
    partitions: set[str] | None
    changed: DataFrame


def compare_branch(
    warehouse: Warehouse, repo: str, branch: str, spec: StarTable = FACT_TRIPS
) -> BranchComparison:
    """Determine which side changed each key in the partitions the branch has modified."""
    source = warehouse.branch(repo, branch)
    key = spec.rule.key
    base = get_base_versions(source).get(spec.name)
    if base is None:
        raise StarkeepError(
            f"Branch {branch} didn't start from the curated {spec.name}"
        )
    curated_table = warehouse.curated.table(spec.name)
    branch_table = source.table(spec.name)
    versions = base, branch_table.version, curated_table.version
    partitions = _find_branch_changed_partitions(*versions, spec)
    version_dfs = (version.read(warehouse.spark, partitions) for version in versions)
    changed_keys_df = materialize(find_changed_keys(*version_dfs, key), "changed-keys")
    return BranchComparison(
        key, base, branch_table, curated_table, partitions, changed_keys_df
    )


def merge_back(
    warehouse: Warehouse,
    repo: str,
    branch: str,
    spec: StarTable = FACT_TRIPS,
    compared: BranchComparison | None = None,
) -> list[Table]:
    """Merge a branch's table into the curated table; return the merged and conflicts tables.

    Keys changed only on the branch take the branch's rows. For conflicting keys, the curated rows
    are kept, and both sides' rows are written to `<table>_conflicts`, tagged with their `side`.
    Only partitions that the branch has written are compared, and the branch is not modified.

    Pass `compared` to reuse an earlier `compare_branch` result. Raises `ConcurrentModification`
    if the curated table has changed since that comparison.
    """
    compared = compared or compare_branch(warehouse, repo, branch, spec)
    target = warehouse.curated
    table = compared.curated
    key = compared.key
    branch_df, curated_df = (
        side.read(partitions=compared.partitions) for side in (compared.branch, table)
    )
    changed_keys_df = materialize_if_expensive(
        compared.changed.filter(col("origin").isin(BRANCH, CONFLICT)), "branch-keys"
    )

    branch_predicate = f"origin = '{BRANCH}'"
    affected_partitions = find_affected_partitions(
        table, changed_keys_df.filter(branch_predicate), spec.rule
    )
    existing_df = with_origin(
        table.read(partitions=affected_partitions), changed_keys_df, key
    )
    branch_changes_df = with_origin(branch_df, changed_keys_df, key).filter(
        branch_predicate
    )
    merged_df = existing_df.filter(f"NOT {branch_predicate}").unionByName(
        branch_changes_df
    )
    combined_df = union_with_source({BRANCH: branch_df, CURATED: curated_df}, "side")
    conflicts_df = (
        with_origin(combined_df, changed_keys_df, key)
        .filter(f"origin = '{CONFLICT}'")
        .drop("origin")
    )
    staged_tables = run_concurrently(
        warehouse.spark,
        lambda: table.replace(merged_df.drop("origin"), affected_partitions),
        lambda: target.blank_table(
            f"{spec.name}_conflicts", conflicts_df.schema
        ).replace(conflicts_df),
    )
    return target.commit(*staged_tables)


def trace_origins(merged_table: Table, compared: BranchComparison) -> DataFrame:
    """Return all rows of the table `merge_back` built from `compared`, with each key's `origin`.

    In partitions the branch has not written, only the curated table can differ from the base.
    These are compared row by row unless they are new or still reference the base's files.
    """
    base = compared.base
    curated = compared.curated
    key = compared.key
    if compared.partitions is None:
        return with_origin(merged_table.read(), compared.changed, key)
    remaining_partitions = merged_table.version.partitions - compared.partitions
    new_partitions = remaining_partitions - base.partitions
    unchanged_partitions = remaining_partitions - _diff_partitions(
        base, curated.version
    )
    modified_partitions = remaining_partitions - new_partitions - unchanged_partitions
    base_df = base.read(merged_table.spark, modified_partitions)
    curated_df = curated.read(partitions=modified_partitions)
    curated_changes_df = materialize(
        find_changed_keys(base_df, None, curated_df, key), "revised-keys"
    )
    mixed_origin_df = merged_table.read(
        partitions=compared.partitions | modified_partitions
    )
    return union_by_name(
        [
            with_origin(
                mixed_origin_df, compared.changed.unionByName(curated_changes_df), key
            ),
            merged_table.read(partitions=new_partitions).withColumn(
                "origin", lit(CURATED)
            ),
            merged_table.read(partitions=unchanged_partitions).withColumn(
                "origin", lit(BASE)
            ),
        ]
    )


def _find_branch_changed_partitions(
    base: TableVersion, branch: TableVersion, curated: TableVersion, spec: StarTable
) -> set[str] | None:
    """Return the partitions the branch has changed, or None if partition pruning isn't possible."""
    partitioning = base.partitioning
    same_partitioning = partitioning == branch.partitioning == curated.partitioning
    if not (
        partitioning and same_partitioning and partitioning.column in spec.rule.key
    ):
        return None
    return _diff_partitions(base, branch)


def _diff_partitions(base: TableVersion, current: TableVersion) -> set[str]:
    return {
        partition
        for partition, _ in base.partition_ids().items()
        ^ current.partition_ids().items()
    }
