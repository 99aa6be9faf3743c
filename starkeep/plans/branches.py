"""Write-audit-publish: refresh a branch and publish only the tables that pass quality checks.

A branch references its source zone's folders until it writes its own,
so branching and promotion are zero-copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from starkeep.errors import ConcurrentModification, StarkeepError
from starkeep.functions.columns import hash_key
from starkeep.model import FACT_TRIPS, STAR, TRIP_KEY
from starkeep.operators.multiset import diff_row_counts
from starkeep.parallel import parallel_map
from starkeep.plans.quality_run import PublishMode, run_quality
from starkeep.plans.star import StarReport, merge_star
from starkeep.sources.catalog import Catalog
from starkeep.sources.namespace import Namespace
from starkeep.sources.tables import Table, TableVersion
from starkeep.sources.warehouse import Warehouse

_SAMPLE_RESOLUTION = 1 << 40


@dataclass(frozen=True)
class PromotionResult:
    """The outcome of an attempt to promote a branch."""

    report: StarReport
    promoted: bool


def create_branch(
    warehouse: Warehouse,
    repo: str,
    branch: str,
    table_names: Sequence[str] = tuple(STAR),
) -> Namespace:
    """Create a branch from the current versions of the curated tables."""
    target = warehouse.branch(repo, branch)
    if target.state().versions:
        raise StarkeepError(f"Branch {branch} of {repo} exists already")
    versions = {
        name: t.version for name, t in warehouse.curated.tables(table_names).items()
    }
    target.point_at(versions, marks=_serialize_base_versions(versions))
    return target


def get_base_versions(branch: Namespace) -> dict[str, TableVersion]:
    """Return the curated table versions as of the branch's creation or last promotion."""
    serialized_versions = branch.state().marks.get("base", {})
    return {
        name: TableVersion.from_json(entry)
        for name, entry in serialized_versions.items()
    }


def _serialize_base_versions(versions: Mapping[str, TableVersion]) -> dict[str, dict]:
    return {"base": {name: version.to_json() for name, version in versions.items()}}


def audit_branch(
    warehouse: Warehouse,
    repo: str,
    branch: str,
    job_id: str = "",
    started_at: datetime | None = None,
    publish: PublishMode = PublishMode.IF_PASSED,
) -> StarReport:
    """Refresh a branch, run quality checks on all its tables, and publish those that pass.

    A failing table stays on the branch for inspection; readers still see its last snapshot.
    """
    with warehouse.branch(repo, branch).locked() as target:
        merge_results = merge_star(warehouse, target)
        quality_report = run_quality(
            warehouse,
            repo,
            branch,
            job_id=job_id,
            started_at=started_at,
            publish=publish,
            held=target,
        )
    return StarReport(merge_results, quality_report)


def promote_branch(
    warehouse: Warehouse,
    repo: str,
    branch: str,
    job_id: str = "",
    started_at: datetime | None = None,
    overwrite: bool = False,
) -> PromotionResult:
    """Refresh and audit a branch, then promote its tables to the curated zone if all of them pass.

    The exact versions that passed are committed atomically, so readers never see a partial update.
    Promotion would discard any curated changes made since the branch was created, so in that case
    it raises `ConcurrentModification` unless `overwrite` is set. Earlier commits stay readable.
    """
    source = warehouse.branch(repo, branch)
    curated = warehouse.curated
    curated_tables = curated.tables(STAR)
    base_versions = get_base_versions(source)
    modified_tables = [
        n
        for n, t in curated_tables.items()
        if n not in base_versions or base_versions[n].id != t.version.id
    ]
    if modified_tables and not overwrite:
        raise ConcurrentModification(
            f"The curated {', '.join(modified_tables)} changed since branch {branch} began; "
            "merge the branch back, or overwrite them"
        )
    report = audit_branch(
        warehouse, repo, branch, job_id, started_at, PublishMode.NEVER
    )
    checks = report.quality.checks
    if report.refused or not all(check.passed for check in checks):
        return PromotionResult(report, False)
    validated_versions = {check.table_name: check.table.version for check in checks}
    curated.commit(
        *[
            curated_tables[name].at(version)
            for name, version in validated_versions.items()
        ]
    )
    source.commit(marks=_serialize_base_versions(validated_versions))
    return PromotionResult(report, True)


def diff_published(
    warehouse: Warehouse,
    repo: str,
    left_branch: str,
    right_branch: str,
    table_name: str,
) -> DataFrame:
    """Return the rows that differ between two branches' published snapshots of a table."""
    snapshots = [
        Catalog(warehouse, repo, branch).read(table_name)
        for branch in (left_branch, right_branch)
    ]
    return diff_row_counts(*snapshots)


def sample_trips(trips_df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample approximately `fraction` of the trip keys and return all of their rows.

    Sampling uses a hash of the key and seed, so the same trips are selected in every table.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share must be from 0 to 1")
    hash_bucket = pmod(hash_key(TRIP_KEY, seed), lit(_SAMPLE_RESOLUTION))
    return trips_df.filter(hash_bucket < int(fraction * _SAMPLE_RESOLUTION))


def fill_sample_branch(
    warehouse: Warehouse, repo: str, branch: str, fraction: float = 0.05, seed: int = 1
) -> list[Table]:
    """Write the same sample of trips from both feeds and the curated fact table to a branch."""
    target = warehouse.branch(repo, branch)
    kind = FACT_TRIPS.kind
    sources = {
        feed: warehouse.standardized.feed(feed, kind) for feed in FACT_TRIPS.feeds
    }
    fact = warehouse.curated.table(FACT_TRIPS.name)
    sources[fact.name] = fact.read()

    def write_sample(name: str) -> Table:
        partitioning = fact.version.partitioning if name == fact.name else None
        table = target.blank_table(name, sources[name].schema, partitioning, kind)
        return table.replace(sample_trips(sources[name], fraction, seed))

    return target.commit(*parallel_map(warehouse.spark, write_sample, sources))
