"""Stage a new warehouse from an extract for the built-in jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from starkeep.model import STAR, StarTable
from starkeep.plans.branches import create_branch
from starkeep.plans.loading import export_suites, partition_tables, load_tables
from starkeep.sources.extract import Extract
from starkeep.sources.scratch import new_folder
from starkeep.sources.warehouse import Warehouse

# Fixed run metadata for the built-in jobs.
REPO, MAIN = "rides", "main"
JOB_ID = "7001"
STARTED_AT = datetime(2024, 8, 1)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch folder."""
    return Warehouse(spark, new_folder(spark, "warehouse"))


def stage_warehouse(
    spark: SparkSession,
    extract_dir: str,
    *specs: StarTable,
    branches: Sequence[str] = (),
    lay_out: bool = False,
) -> Warehouse:
    """Create a warehouse with the given tables and their feeds, then branch from that state.

    An extract's fact table is a single file. A merge partitions it as a side effect; other jobs
    can set `lay_out` to partition it up front.
    """
    warehouse = create_empty_warehouse(spark)
    load_tables(warehouse, Extract(spark, extract_dir), specs)
    if lay_out:
        partition_tables(warehouse, specs)
    for branch in branches:
        create_branch(warehouse, REPO, branch, [spec.name for spec in specs])
    return warehouse


def stage_star(spark: SparkSession, extract_dir: str, *branches: str) -> Warehouse:
    """Create a warehouse with the full star schema, the given branches and their suites."""
    warehouse = stage_warehouse(spark, extract_dir, *STAR.values(), branches=branches)
    for branch in branches:
        export_suites(warehouse, Extract(spark, extract_dir), branch, STAR)
    return warehouse
