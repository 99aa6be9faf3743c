"""Bootstrap a warehouse from an extract, referencing its feeds and check log in place."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql.functions import col

from starkeep.model import StarTable
from starkeep.quality.check_log import CHECK_LOG
from starkeep.quality.suites import suite_file_name
from starkeep.sources.extract import SUITES_FILE, Extract
from starkeep.sources.namespace import DERIVED
from starkeep.sources.tables import Table
from starkeep.sources.warehouse import QUALITY, Warehouse


def load_tables(
    warehouse: Warehouse, extract: Extract, specs: Sequence[StarTable]
) -> None:
    """Register the given tables in the curated zone and their feeds in the standardized zone."""
    standardized = warehouse.standardized
    curated = warehouse.curated
    feed_kinds = {feed: spec.kind for spec in specs for feed in spec.feeds}
    table_kinds = {spec.name: spec.kind for spec in specs}
    versions = extract.versions(
        [*feed_kinds, *table_kinds], f"{curated.root}/_loaded/{uuid4().hex}"
    )
    for zone, kinds in ((standardized, feed_kinds), (curated, table_kinds)):
        zone.point_at({name: versions[name] for name in kinds}, kinds)


def partition_tables(warehouse: Warehouse, specs: Sequence[StarTable]) -> None:
    """Apply each curated table's partition spec, if any, so jobs rewrite only changed partitions."""
    curated = warehouse.curated
    curated.commit(*[curated.table(spec.name).laid_out(spec.layout) for spec in specs])


def load_check_log(warehouse: Warehouse, extract: Extract) -> Table:
    """Initialize the warehouse's check log from the extract."""
    versions = {CHECK_LOG: extract.version(CHECK_LOG)}
    return warehouse.zone(QUALITY).point_at(versions, {CHECK_LOG: DERIVED})[0]


def export_suites(
    warehouse: Warehouse, extract: Extract, branch: str, table_names: Iterable[str]
) -> None:
    """Write the given tables' suites to the branch's suite folder, at most one file per table."""
    is_requested = col("file_name").isin(
        [suite_file_name(name) for name in table_names]
    )
    folder = warehouse.suite_folder(branch)
    for row in (
        extract.read(SUITES_FILE)
        .filter(is_requested & (col("branch") == branch))
        .collect()
    ):
        folder.create_text(row.file_name, row.body)
