"""Table repair and rebuild jobs. Each writes new folders, so published snapshots stay readable."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from starkeep.functions.clock import timestamp_ntz_literal
from starkeep.model import DIM_ZONE, FACT_TRIPS, STAR, ZONE_COLUMNS, partition_by_pickup
from starkeep.operators.dedupe import deduplicate_by_key
from starkeep.operators.joins import join_many_to_one
from starkeep.operators.multiset import except_all
from starkeep.operators.union import union_by_name, union_with_missing_columns
from starkeep.parallel import run_concurrently
from starkeep.plans.refresh import find_affected_partitions, read_feeds
from starkeep.sources.scratch import materialize
from starkeep.sources.tables import Table, Unit
from starkeep.sources.warehouse import UNSET, Warehouse

REMOVED_TABLE = "removed_trip_copies"
PLACEHOLDER = "Unknown"


@dataclass(frozen=True)
class RewriteResult:
    """A committed table and its written rows, annotated with a column describing the changes."""

    table: Table
    annotated: DataFrame


def partition_fact(
    warehouse: Warehouse, repo: str = UNSET, branch: str = UNSET, unit: Unit = "month"
) -> Table:
    """Rewrite the fact table, partitioned by pickup month or day."""
    target = warehouse.target(repo, branch)
    fact = target.table(FACT_TRIPS.name)
    return target.commit(fact.emptied(partition_by_pickup(unit)).replace(fact.read()))[
        0
    ]


def backfill_month(
    warehouse: Warehouse, month: date, repo: str = UNSET, branch: str = UNSET
) -> Table:
    """Rebuild the pickup month containing the given date from the feeds.

    Unlike a merge, this deletes trips no longer in the feeds and applies updates to and from null.
    """
    target = warehouse.target(repo, branch)
    fact = target.table(FACT_TRIPS.name).laid_out(FACT_TRIPS.layout)
    first_day = month.replace(day=1).isoformat()
    month_start = timestamp_ntz_literal(first_day)
    pickup = col("pickup_date")
    in_month = (pickup >= month_start) & (
        pickup < month_start + expr("INTERVAL 1 MONTH")
    )

    partitions = None
    if fact.version.partitioning.column == "pickup_date":
        partitions = {
            partition
            for partition in fact.version.partitions
            if partition[:-2] == first_day[:-2]
        }
    retained_df = fact.read(partitions=partitions).filter(pickup.isNull() | ~in_month)
    source_df = read_feeds(warehouse, FACT_TRIPS)
    backfill_df = deduplicate_by_key(
        source_df.filter(in_month), FACT_TRIPS.rule.key, retained_df.columns
    )
    return target.commit(
        fact.replace(union_by_name([retained_df, backfill_df]), partitions)
    )[0]


def repair_duplicates(
    warehouse: Warehouse, repo: str = UNSET, branch: str = UNSET
) -> RewriteResult:
    """Deduplicate the fact table by trip key, moving the removed rows to an archive table.

    Only partitions with duplicate keys are rewritten. The annotation column `removed` holds the
    number of duplicates dropped for each key.
    """
    target = warehouse.target(repo, branch)
    key = FACT_TRIPS.rule.key
    fact = target.table(FACT_TRIPS.name).laid_out(FACT_TRIPS.layout)
    duplicate_keys_df = (
        fact.read(key).groupBy(*key).count().filter("count > 1").drop("count")
    )
    duplicate_keys_df = materialize(duplicate_keys_df, "repeated-keys")
    affected_partitions = find_affected_partitions(
        fact, duplicate_keys_df, FACT_TRIPS.rule
    )
    duplicates_df, unique_df = (
        join_many_to_one(
            fact.read(partitions=affected_partitions),
            duplicate_keys_df,
            key,
            how,
            null_safe=True,
        )
        for how in ("semi", "anti")
    )
    deduplicated_df = materialize(
        deduplicate_by_key(duplicates_df, key, copies="copies"), "survivors"
    )
    annotated_df = deduplicated_df.withColumn("removed", col("copies") - 1).drop(
        "copies"
    )
    archive_table = target.table_or_empty(REMOVED_TABLE, fact.version.schema)
    staged_tables = run_concurrently(
        warehouse.spark,
        lambda: fact.replace(
            union_with_missing_columns([unique_df, annotated_df]), affected_partitions
        ),
        lambda: archive_table.append(
            except_all(duplicates_df, deduplicated_df.drop("copies"))
        ),
    )
    fact, _ = target.commit(*staged_tables)
    rewritten_df = replace(fact.version, schema=annotated_df.schema).read(
        warehouse.spark, affected_partitions
    )
    unchanged_df = fact.read(
        partitions=(
            ()
            if affected_partitions is None
            else fact.version.partitions - affected_partitions
        )
    )
    return RewriteResult(
        fact,
        union_with_missing_columns([rewritten_df, unchanged_df]).fillna({"removed": 0}),
    )


def compact_tables(
    warehouse: Warehouse, repo: str = UNSET, branch: str = UNSET, max_folders: int = 8
) -> None:
    """Compact partitions that appends have fragmented into many folders.

    Concurrently appended rows are preserved.
    """
    target = warehouse.target(repo, branch)
    for qualified_name in target.state().versions:
        kind, name = qualified_name.split("/")
        compacted = target.table(name, kind).compacted(max_folders)
        if compacted.version != compacted.base:
            target.commit(compacted.rebased(target.table(name, kind)))


def infer_zones(
    warehouse: Warehouse, repo: str = UNSET, branch: str = UNSET
) -> RewriteResult:
    """Add a placeholder for each zone ID referenced by trips but missing from the dimension.

    A late-arriving zone record overwrites its placeholder. The annotation column is `inferred`.
    """
    target = warehouse.target(repo, branch)
    fact, zones = target.tables([FACT_TRIPS.name, DIM_ZONE.name]).values()
    trips_df = union_by_name([fact.read(), read_feeds(warehouse, FACT_TRIPS)])
    referenced_ids_df = (
        trips_df.select(explode(array(*ZONE_COLUMNS)).alias("location_id"))
        .dropna()
        .distinct()
    )
    missing_ids_df = referenced_ids_df.join(
        zones.read("location_id").distinct(), "location_id", "anti"
    )
    default_attributes = {name: lit(PLACEHOLDER) for name in DIM_ZONE.rule.compared}
    placeholders_df = missing_ids_df.withColumns(
        {**default_attributes, "inferred": lit(True)}
    )
    existing_df = zones.read().withColumn("inferred", lit(False))
    staged_zones = zones.write(
        existing_df.unionByName(placeholders_df, allowMissingColumns=True)
    )
    return RewriteResult(
        target.commit(zones.replace(staged_zones))[0],
        staged_zones.read(warehouse.spark),
    )


def roll_back(
    warehouse: Warehouse,
    commit_number: int,
    repo: str = UNSET,
    branch: str = UNSET,
    table_names: Sequence[str] = tuple(STAR),
) -> list[Table]:
    """Restore the tables to an earlier commit. Later commits stay readable."""
    target = warehouse.target(repo, branch)
    tables_at_commit = target.tables(table_names, target.state(commit_number))
    return target.point_at(
        {name: table.version for name, table in tables_at_commit.items()}
    )
