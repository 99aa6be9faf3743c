"""Data quality stage: validate a branch's tables, log one result per table, and publish them."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from starkeep.model import STAR
from starkeep.plans.run import LOGGED, PUBLISHED, ProgressCallback, Run, log_progress
from starkeep.quality.check_log import CHECK_LOG, ENTRY, LOG_SCHEMA, CheckLog
from starkeep.quality.expectations import BAD_NAME
from starkeep.quality.profile import draft_suites
from starkeep.quality.suites import suite_file_name
from starkeep.quality.validation import CheckResult, check_tables
from starkeep.sources.catalog import Catalog
from starkeep.sources.literal import create_literal_df
from starkeep.sources.namespace import Namespace
from starkeep.sources.tables import TableVersion, digest
from starkeep.sources.warehouse import Warehouse

_LOG = logging.getLogger(__name__)

ALL_TABLES = "All"


class PublishMode(Enum):
    """Policy for publishing tables after validation."""

    ALWAYS = "always"
    IF_PASSED = "if-passed"
    NEVER = "never"

    def allows(self, check: CheckResult) -> bool:
        """Return whether a table with this check result should be published."""
        return self is PublishMode.ALWAYS or (
            self is PublishMode.IF_PASSED and check.passed
        )


@dataclass
class QualityReport:
    """Validation and publishing results of a quality run.

    results: the run's results in the check log schema, whether or not they were logged.
    published: the catalog name of each published table.
    problems: error messages for invalid table names and publish failures, keyed by name.
    """

    checks: list[CheckResult]
    results: DataFrame
    published: dict[str, str] = field(default_factory=dict)
    problems: dict[str, str] = field(default_factory=dict)


def select_tables(selection: str) -> list[str]:
    """Parse a comma-separated list into distinct names; 'All' selects every star schema table."""
    names = [name.strip() for name in selection.split(",") if name.strip()]
    return list(STAR if ALL_TABLES in names else dict.fromkeys(names))


def run_quality(
    warehouse: Warehouse,
    repo: str,
    branch: str,
    selection: str = ALL_TABLES,
    job_id: str = "",
    *,
    started_at: datetime | None = None,
    log_table: str | None = CHECK_LOG,
    publish: PublishMode = PublishMode.ALWAYS,
    resume: bool = False,
    held: Namespace | None = None,
    progress: ProgressCallback = log_progress,
) -> QualityReport:
    """Validate the selected tables, then log and publish them one at a time.

    An error for one table is reported without stopping the others. The published version is always
    the one that was validated. Without `log_table`, results are returned but not logged. With
    `resume`, tables already logged by this run are not logged again.

    A run that holds the branch lock passes its handle as `held`. Raises `RunInProgress` instead of
    logging or publishing if another run holds the lock or has taken it over.
    """
    run = Run.start(job_id, started_at)
    source = held or warehouse.branch(repo, branch)
    checks = check_tables(
        source, warehouse.suite_folder(branch), select_tables(selection)
    )
    valid_name_checks = [check for check in checks if check.outcome != BAD_NAME]
    entry_builder = _LogEntryBuilder(warehouse, run, repo, branch)
    report = QualityReport(checks, entry_builder.rows(valid_name_checks))
    report.problems = {c.table_name: c.detail for c in checks if c.outcome == BAD_NAME}

    log = CheckLog(warehouse, log_table) if log_table else None
    staged_entries = (
        entry_builder.write(log, valid_name_checks, skip_logged=resume) if log else {}
    )
    catalog = None if publish is PublishMode.NEVER else Catalog(warehouse, repo, branch)
    for check in valid_name_checks:
        if (entry_key := entry_builder.key(check.table_name)) in staged_entries:
            source.require_access()
            log.append_entry(entry_key, staged_entries[entry_key])
            progress(LOGGED, check.table_name)
        source.require_access()
        if publish.allows(check) and _try_publish(catalog, check, report):
            progress(PUBLISHED, check.table_name)
    for name, problem in report.problems.items():
        _LOG.warning("%s: %s", name, problem)
    return report


def write_missing_suites(
    warehouse: Warehouse, repo: str, branch: str, selection: str = ALL_TABLES
) -> None:
    """Write a draft expectation suite, for manual editing, for each selected table without one."""
    source = warehouse.branch(repo, branch)
    folder = warehouse.suite_folder(branch)
    existing_files = folder.names()
    names = [
        name
        for name in select_tables(selection)
        if suite_file_name(name) not in existing_files
    ]
    if names:
        tables = {name: table.read() for name, table in source.tables(names).items()}
        for file_name, suite_json in draft_suites(tables).collect():
            folder.create_text(file_name, json.dumps(json.loads(suite_json), indent=2))


def _try_publish(catalog: Catalog, check: CheckResult, report: QualityReport) -> bool:
    if check.table is None:
        report.problems[check.table_name] = "Not published: there is no such table"
        return False
    try:
        report.published[check.table_name] = catalog.publish(check.table)
    except Exception as error:
        report.problems[check.table_name] = f"Not published: {error}"
    return check.table_name in report.published


@dataclass(frozen=True)
class _LogEntryBuilder:
    """Builds the check log entries for one run on one branch."""

    warehouse: Warehouse
    run: Run
    repo: str
    branch: str

    def rows(self, checks: Sequence[CheckResult]) -> DataFrame:
        run_metadata = (self.run.job_id, self.run.checked_at, self.repo, self.branch)
        rows = [
            (*run_metadata, check.table_name, check.success_text, check.detail)
            for check in checks
        ]
        return create_literal_df(self.warehouse.spark, rows, LOG_SCHEMA)

    def key(self, table_name: str) -> str:
        """Return the idempotency key of this run's log entry for a table."""
        started_at = self.run.started_at.isoformat()
        return digest(self.run.job_id, started_at, self.repo, self.branch, table_name)

    def write(
        self, log: CheckLog, checks: Sequence[CheckResult], skip_logged: bool
    ) -> dict[str, TableVersion]:
        """Stage each table's log entry under its key so that it can be appended separately."""
        logged_tables = self._logged(log) if skip_logged else set()
        pending_checks = [
            check for check in checks if check.table_name not in logged_tables
        ]
        if not pending_checks:
            return {}
        names = [check.table_name for check in pending_checks]
        keys = map_from_arrays(lit(names), lit([self.key(name) for name in names]))
        return log.write_entries(
            self.rows(pending_checks).withColumn(ENTRY, keys[col("table_name")])
        )

    def _logged(self, log: CheckLog) -> set[str]:
        run_log_df = log.of_run(
            self.run.job_id, self.run.checked_at, self.repo, self.branch
        )
        return {
            name for (name,) in run_log_df.select("table_name").distinct().collect()
        }
