"""Refresh one stored table from its feeds."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from starkeep.functions.columns import quote_identifiers
from starkeep.model import StarTable
from starkeep.operators.dedupe import deduplicate_by_key
from starkeep.operators.joins import prefilter_by_keys
from starkeep.operators.merge import (
    INSERT,
    UPDATE,
    UPDATE_AFTER,
    MergeRule,
    apply_updates,
    build_change_feed,
    classify_changes,
)
from starkeep.operators.sizing import is_small, materialize_if_expensive
from starkeep.operators.union import union_by_name
from starkeep.sources.scratch import materialize
from starkeep.sources.tables import Partitioning, Table
from starkeep.sources.warehouse import UNSET, Warehouse


@dataclass(frozen=True)
class MergeResult:
    """A merged table with its inserted and updated row counts.

    `changes` holds the change feed if the merge materialized one, e.g. for a partitioned table.
    """

    table: Table
    inserted: int
    updated: int
    changes: DataFrame | None = None


def refresh_table(
    warehouse: Warehouse,
    spec: StarTable,
    repo: str = UNSET,
    branch: str = UNSET,
    null_safe: bool = False,
    compact: bool = False,
) -> MergeResult:
    """Atomically merge a table's feeds into it.

    With `compact`, insert-only partitions are also rewritten, so each stays in a single folder.

    Raises `TableNotFound` if the table doesn't exist, `SchemaMismatch` if a feed's schema is
    incompatible and `AmbiguousMerge` if the merge is refused. The table is unchanged in each case.
    """
    target = warehouse.target(repo, branch)
    rule = replace(spec.rule, null_safe=True) if null_safe else spec.rule
    table = target.table(spec.name)
    result = merge_into(table, read_feeds(warehouse, spec), rule, spec.layout, compact)
    return replace(result, table=target.commit(result.table)[0])


def read_feeds(warehouse: Warehouse, spec: StarTable) -> DataFrame:
    """Union a table's feeds, which are read from the standardized zone even for a branch."""
    zone = warehouse.standardized
    state = zone.state()
    return union_by_name(zone.feed(feed, spec.kind, state) for feed in spec.feeds)


def merge_into(
    table: Table,
    source_df: DataFrame,
    rule: MergeRule,
    partitioning: Partitioning | None = None,
    compact: bool = False,
) -> MergeResult:
    """Upsert the source rows, writing the data files but leaving the commit to the caller.

    Changes are first detected from the key and comparison columns, then applied by
    `apply_changes`. An unpartitioned table is instead joined and rewritten in a single pass if
    it is small or `partitioning` has yet to be applied to it.
    """
    if not table.version.partitioning and (partitioning or is_small(table.read())):
        return _merge_full_table(table, source_df, rule, partitioning)
    changes_df = materialize(
        find_changes(table, source_df, rule, before_images=False), "changes"
    )
    counts = dict(changes_df.groupBy("change_type").count().collect())
    merged = apply_changes(table, changes_df, rule, compact) if counts else table
    return MergeResult(
        merged, counts.get(INSERT, 0), counts.get(UPDATE_AFTER, 0), changes_df
    )


def _merge_full_table(
    table: Table,
    source_df: DataFrame,
    rule: MergeRule,
    partitioning: Partitioning | None,
) -> MergeResult:
    empty_table = table.emptied(partitioning)
    observation = Observation()
    merged_df = empty_table.cluster(
        classify_changes(table.read(), source_df, rule, "_done")
    ).observe(
        observation,
        expr(f"count_if(_done = '{INSERT}') AS inserted"),
        expr(f"count_if(_done = '{UPDATE}') AS updated"),
    )
    return MergeResult(
        empty_table.replace(empty_table.write(merged_df.drop("_done"), clustered=True)),
        **observation.get,
    )


def find_changes(
    table: Table, source_df: DataFrame, rule: MergeRule, before_images: bool = True
) -> DataFrame:
    """Build the merge's change feed, pruning partitions that no source row can match."""
    target_df = table.read(partitions=find_affected_partitions(table, source_df, rule))
    return build_change_feed(target_df, source_df, rule, before_images)


def apply_changes(
    table: Table, changes_df: DataFrame, rule: MergeRule, compact: bool = False
) -> Table:
    """Apply a change feed and return the updated table.

    Only partitions with updates are rewritten. Inserts into other partitions are appended, unless
    `compact` is set, in which case those partitions are rewritten too.
    """
    table = table.in_parquet()

    def select_changes(change_type: str) -> DataFrame:
        filtered_df = changes_df.filter(col("change_type") == change_type)
        return filtered_df.selectExpr(*quote_identifiers(table.version.schema.names))

    partitions_to_rewrite = find_affected_partitions(
        table, changes_df if compact else select_changes(UPDATE_AFTER), rule
    )
    updates_df = materialize_if_expensive(
        deduplicate_by_key(select_changes(UPDATE_AFTER), rule.key), "updates"
    )
    if not compact and partitions_to_rewrite is None and updates_df.isEmpty():
        return table.append(select_changes(INSERT))
    target_df = table.read(partitions=partitions_to_rewrite)
    if is_small(updates_df):
        # The updates are broadcast, so target rows are written back in their original file order.
        merged_df = apply_updates(target_df, updates_df, rule).union(
            table.cluster(select_changes(INSERT))
        )
    else:
        # Shuffle only the target rows that may match an update.
        candidates_df, unchanged_df = prefilter_by_keys(target_df, rule.key, updates_df)
        updated_df = table.cluster(apply_updates(candidates_df, updates_df, rule))
        merged_df = unchanged_df.union(updated_df).union(
            table.cluster_if_scattered(select_changes(INSERT))
        )
    return table.replace(table.write(merged_df, clustered=True), partitions_to_rewrite)


def find_affected_partitions(
    table: Table, df: DataFrame, rule: MergeRule
) -> set[str] | None:
    """Return the partitions that may contain the merge keys in `df`, or None for the whole table."""
    partitioning = table.version.partitioning
    if partitioning is None or partitioning.column not in rule.key:
        return None
    return partitioning.partitions_of(df)
