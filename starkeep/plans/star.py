"""End-to-end job: merge the dimensions in parallel, then the fact table, then run quality checks."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from starkeep.errors import AmbiguousMerge, RunFailed
from starkeep.model import STAR, StarTable
from starkeep.parallel import parallel_map
from starkeep.plans.quality_run import PublishMode, QualityReport, run_quality
from starkeep.plans.refresh import merge_into, read_feeds
from starkeep.plans.run import COMMITTED, WRITTEN, ProgressCallback, Run, log_progress
from starkeep.sources.namespace import REFERENCE, Namespace
from starkeep.sources.warehouse import UNSET, Warehouse, is_set

_LOG = logging.getLogger(__name__)

MERGED = "merged"
REFUSED = "refused"
SKIPPED = "skipped"


@dataclass(frozen=True)
class MergeTask:
    """The outcome of one table's merge, including the reason if it was refused."""

    table_name: str
    status: str
    inserted: int = 0
    updated: int = 0
    reason: str = ""


@dataclass(frozen=True)
class StarReport:
    """A run's merge outcomes and, if the quality stage ran, its report."""

    merges: list[MergeTask]
    quality: QualityReport | None = None

    @property
    def refused(self) -> dict[str, str]:
        """The reason for each refused merge, keyed by table name. If non-empty, the run failed."""
        return {
            task.table_name: task.reason
            for task in self.merges
            if task.status == REFUSED
        }

    def raise_if_failed(self) -> None:
        """Raise `RunFailed`, listing the affected tables, if any merge was refused."""
        if self.refused:
            reasons = "; ".join(
                f"{name}: {reason}" for name, reason in self.refused.items()
            )
            raise RunFailed(f"Merges were refused. {reasons}")


def refresh_star(
    warehouse: Warehouse,
    repo: str = UNSET,
    branch: str = UNSET,
    job_id: str = "",
    *,
    star: Mapping[str, StarTable] = STAR,
    started_at: datetime | None = None,
    publish: PublishMode = PublishMode.ALWAYS,
    resume: bool = False,
    take_over: bool = False,
    progress: ProgressCallback = log_progress,
) -> StarReport:
    """Refresh all tables in the curated zone or a branch; on a branch, also validate and publish.

    The run holds an exclusive lock on the target. If a dimension merge is refused, the fact table
    and the quality stage are skipped, but the other dimensions are still merged.

    `resume` continues the target's last run, with its job ID and start time, after an interruption,
    a crash or a feed fix. Only unfinished steps are executed. Starting a new run instead would
    duplicate the rows with null keys.

    A killed run leaves a stale lock that is indistinguishable from an active one. `take_over`
    forcibly acquires the lock; a previous owner still running can no longer commit, log or publish.
    """
    with warehouse.target(repo, branch).locked(take_over) as target:
        run_metadata = (
            _get_last_run(target)
            if resume
            else _record_run(target, Run.start(job_id, started_at))
        )
        report = StarReport(
            merge_star(warehouse, target, star, run_metadata["run_id"], progress)
        )
        if report.refused:
            _LOG.error(
                "Run %s failed; refused: %s",
                run_metadata["job_id"],
                ", ".join(report.refused),
            )
        if report.refused or not is_set(repo):
            return report
        quality_report = run_quality(
            warehouse,
            repo,
            branch,
            selection=",".join(star),
            job_id=run_metadata["job_id"],
            started_at=datetime.fromisoformat(run_metadata["started_at"]),
            publish=publish,
            resume=resume,
            held=target,
            progress=progress,
        )
        return StarReport(report.merges, quality_report)


def merge_star(
    warehouse: Warehouse,
    target: Namespace,
    star: Mapping[str, StarTable] = STAR,
    run_id: str = "",
    progress: ProgressCallback = log_progress,
) -> list[MergeTask]:
    """Merge all dimensions and, if none was refused, the fact tables.

    Idempotent per `run_id`: each table commits the run ID atomically with its data, so a merge is
    never applied without being recorded, and a retry skips tables that were already merged.
    """
    run_id = run_id or uuid4().hex

    def merge_table(spec: StarTable) -> MergeTask:
        table = target.table(spec.name)
        last_merge = table.version.marks.get("last_merge", {})
        if last_merge.get("run_id") != run_id:
            try:
                result = merge_into(
                    table, read_feeds(warehouse, spec), spec.rule, spec.layout
                )
            except AmbiguousMerge as error:
                return MergeTask(spec.name, REFUSED, reason=str(error))
            progress(WRITTEN, spec.name)
            last_merge = {
                "run_id": run_id,
                "inserted": result.inserted,
                "updated": result.updated,
            }
            target.commit(result.table.marked(last_merge=last_merge))
            progress(COMMITTED, spec.name)
        return MergeTask(
            spec.name, MERGED, last_merge["inserted"], last_merge["updated"]
        )

    dimensions = [spec for spec in star.values() if spec.kind == REFERENCE]
    facts = [spec for spec in star.values() if spec.kind != REFERENCE]
    tasks = parallel_map(warehouse.spark, merge_table, dimensions)
    if any(task.status == REFUSED for task in tasks):
        return tasks + [MergeTask(spec.name, SKIPPED) for spec in facts]
    return tasks + [merge_table(spec) for spec in facts]


def _record_run(target: Namespace, run: Run) -> dict[str, str]:
    run_metadata = {
        "run_id": uuid4().hex,
        "job_id": run.job_id,
        "started_at": run.started_at.isoformat(),
    }
    target.commit(marks={"last_run": run_metadata})
    return run_metadata


def _get_last_run(target: Namespace) -> dict[str, str]:
    run_metadata = target.state().marks.get("last_run")
    if run_metadata is None:
        raise RunFailed(f"There is no run to resume in {target.root}")
    return run_metadata
