"""Validate stored tables against a branch's expectation suites.

Failures are isolated per table: a problem with a table, its name or its suite is reported as
that table's outcome and doesn't affect the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from starkeep.errors import InvalidName
from starkeep.quality.expectations import (
    BAD_NAME,
    ERROR,
    FAILED,
    NO_SUITE,
    PASSED,
    evaluate,
    summarize_outcomes,
)
from starkeep.quality.suites import (
    SUITE_FILES_SCHEMA,
    suite_file_name,
    parse_table_suites,
)
from starkeep.sources.files import Folder
from starkeep.sources.literal import create_literal_df
from starkeep.sources.namespace import Namespace, State, kind_of
from starkeep.sources.tables import Table


@dataclass(frozen=True)
class CheckResult:
    """The validation result for one table name.

    `detail` is a JSON array of per-expectation results, or an error message.
    `table` is the version that was validated, or None if the table doesn't exist.
    """

    table_name: str
    outcome: str
    detail: str
    table: Table | None = None

    @property
    def passed(self) -> bool:
        """Whether a valid suite exists and all of its expectations passed."""
        return self.outcome == PASSED

    @property
    def success_text(self) -> str:
        """The success flag written to the check log; lowercase if the suite could not be run."""
        return {PASSED: "True", FAILED: "False"}.get(self.outcome, "false")


@dataclass(frozen=True)
class _ValidationTarget:
    table: Table
    suite: str


def check_tables(
    namespace: Namespace, suite_dir: Folder, table_names: Sequence[str]
) -> list[CheckResult]:
    """Validate the named tables at the same commit, returning one result per name in input order."""
    state = namespace.state()
    file_names = set(suite_dir.names())
    loaded = {
        name: _load_target(namespace, state, suite_dir, file_names, name)
        for name in table_names
    }
    targets = [item for item in loaded.values() if isinstance(item, _ValidationTarget)]
    results = {
        result.table_name: result for result in _validate(namespace.spark, targets)
    }
    return [results.get(name, loaded[name]) for name in table_names]


def _load_target(
    namespace: Namespace,
    state: State,
    suite_dir: Folder,
    file_names: set[str],
    name: str,
) -> _ValidationTarget | CheckResult:
    """Load a table and its suite text, or return a result explaining why it can't be validated."""
    try:
        kind_of(name)
    except InvalidName as error:
        return CheckResult(name, BAD_NAME, str(error))
    table, file_name = None, suite_file_name(name)
    try:
        table = namespace.table(name, state=state)
        if file_name in file_names:
            return _ValidationTarget(table, suite_dir.read_text(file_name))
    except Exception as error:
        if file_name in file_names:
            return _build_error_result(name, error, table)
    return CheckResult(
        name, NO_SUITE, f"There is no suite '{file_name}' in {suite_dir.path}", table
    )


def _validate(
    spark: SparkSession, targets: Sequence[_ValidationTarget]
) -> list[CheckResult]:
    """Validate all tables in one query. On error, retry each separately to isolate the failure."""
    try:
        return _run_suites(spark, targets) if targets else []
    except Exception as error:
        if len(targets) == 1:
            return [_build_error_result(targets[0].table.name, error, targets[0].table)]
    return [result for target in targets for result in _validate(spark, [target])]


def _run_suites(
    spark: SparkSession, targets: Sequence[_ValidationTarget]
) -> list[CheckResult]:
    tables = {target.table.name: target.table for target in targets}
    suite_rows = {
        ("", suite_file_name(target.table.name), target.suite) for target in targets
    }
    suites = parse_table_suites(
        create_literal_df(spark, suite_rows, SUITE_FILES_SCHEMA), tables
    )
    evaluations = evaluate(
        suites, {name: table.read() for name, table in tables.items()}
    )
    results = []
    for summary in summarize_outcomes(evaluations).collect():
        name = summary.table_name
        parse_error = f"Suite '{suite_file_name(name)}' isn't a JSON object with a list of expectations"
        detail = parse_error if summary.outcome == ERROR else summary.details
        results.append(CheckResult(name, summary.outcome, detail, tables[name]))
    return results


def _build_error_result(
    name: str, error: Exception, table: Table | None
) -> CheckResult:
    return CheckResult(
        name, ERROR, f"Validation stopped with {type(error).__name__}: {error}", table
    )
