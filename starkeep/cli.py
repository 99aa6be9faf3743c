"""Run Starkeep jobs from a scheduler or a terminal. A job that fails exits with status 1."""

from __future__ import annotations

import logging
import pkgutil
import re
from argparse import ArgumentParser, ArgumentTypeError
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence
from datetime import date, datetime

from starkeep.errors import StarkeepError
from starkeep.model import STAR
from starkeep.plans import (
    branches,
    derived,
    fact_loads,
    loading,
    maintenance,
    quality_run,
)
from starkeep.plans.merge_back import merge_back
from starkeep.plans.quality_run import ALL_TABLES, PublishMode, QualityReport
from starkeep.plans.rebuild import replay_loads
from starkeep.plans.refresh import refresh_table
from starkeep.plans.serving import serve_tables
from starkeep.plans.star import StarReport, refresh_star
from starkeep.quality.check_log import SERVED_LOG, CheckLog
from starkeep.session import build_session
from starkeep.sources.extract import Extract
from starkeep.sources.scratch import temporary_scratch
from starkeep.sources.warehouse import UNSET, Warehouse
from starkeep.streaming import jobs, lateness
from starkeep.streaming.runner import start_stream

_LOG = logging.getLogger("starkeep")

# Jobs that require only a warehouse, a repo and a branch.
_TABLE_JOBS = {
    "refresh-incremental": fact_loads.refresh_incrementally,
    "refresh-with-quarantine": fact_loads.refresh_with_quarantine,
    "refresh-with-changes": fact_loads.refresh_with_change_feed,
    "refresh-with-summary": fact_loads.refresh_with_summary,
    "repair-duplicates": maintenance.repair_duplicates,
    "infer-zones": maintenance.infer_zones,
    "replay-loads": replay_loads,
    "merge-back": merge_back,
    "compact": maintenance.compact_tables,
    "history": derived.build_history,
    "flatten": derived.denormalize_star,
    "learn": derived.train_models,
    "draft-suites": quality_run.write_missing_suites,
}

_STREAM_JOBS = {
    "upsert-fact": jobs.UpsertFact,
    "drop-resends": jobs.DeduplicateTripVersions,
    "total-zone-hours": jobs.AggregateZoneHours,
    "check-loads": jobs.CheckLoads,
    "match-feeds": jobs.MatchFeeds,
    "route-late-rows": lateness.RouteLateRows,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _LOG.setLevel(logging.INFO)
    spark = build_session()
    try:
        with temporary_scratch(spark):
            if args.command == "query":
                result = args.query(spark, args.extract)
                result.write.parquet(args.output) if args.output else result.show()
            else:
                args.run(Warehouse(spark, args.warehouse, args.plain_format), args)
    except StarkeepError as error:
        _LOG.error("%s", error)
        return 1
    return 0


def _load(warehouse: Warehouse, args: Arguments) -> None:
    """Initialize a warehouse with the tables, feeds and check log from an extract."""
    extract = Extract(warehouse.spark, args.extract)
    loading.load_tables(warehouse, extract, list(STAR.values()))
    loading.partition_tables(warehouse, list(STAR.values()))
    loading.load_check_log(warehouse, extract)
    for branch in args.suites:
        loading.export_suites(warehouse, extract, branch, STAR)


def _branch(warehouse: Warehouse, args: Arguments) -> None:
    """Create a branch from the curated zone's tables."""
    branches.create_branch(warehouse, args.repo, args.branch)


def _refresh(warehouse: Warehouse, args: Arguments) -> None:
    """Refresh the whole star schema; on a branch, also validate and publish it."""
    options = {
        "publish": PublishMode(args.publish),
        "resume": args.resume,
        "take_over": args.take_over,
    }
    report = refresh_star(warehouse, args.repo, args.branch, args.job_id, **options)
    _print_run_report(report)
    report.raise_if_failed()


def _refresh_table(warehouse: Warehouse, args: Arguments) -> None:
    """Refresh one table from its feeds."""
    merge_result = refresh_table(
        warehouse, STAR[args.table], args.repo, args.branch, args.null_safe
    )
    print(
        f"{args.table}: {merge_result.inserted} inserted, {merge_result.updated} updated"
    )


def _check(warehouse: Warehouse, args: Arguments) -> None:
    """Validate a branch's tables against its suites, log the results and publish the tables."""
    report = quality_run.run_quality(
        warehouse,
        args.repo,
        args.branch,
        args.tables,
        args.job_id,
        publish=PublishMode(args.publish),
    )
    _print_checks(report)


def _promote(warehouse: Warehouse, args: Arguments) -> None:
    """Refresh and validate a branch, then promote it to the curated zone if every table passes."""
    promotion = branches.promote_branch(
        warehouse, args.repo, args.branch, args.job_id, overwrite=args.overwrite
    )
    _print_run_report(promotion.report)
    if not promotion.promoted:
        raise StarkeepError(f"Branch {args.branch} of {args.repo} was not promoted")


def _serve(warehouse: Warehouse, args: Arguments) -> None:
    """Expose the curated tables under stable catalog names and paths."""
    for name, path in serve_tables(warehouse, take_over=args.take_over).values():
        print(f"{name}: {path}")


def _serve_log(warehouse: Warehouse, args: Arguments) -> None:
    """Register the check log in the catalog; later runs appear automatically."""
    CheckLog(warehouse).serve(args.name)


def _archive_log(warehouse: Warehouse, args: Arguments) -> None:
    """Archive old check results, keeping the latest for each table, and compact the log."""
    CheckLog(warehouse).archive(args.before)


def _partition(warehouse: Warehouse, args: Arguments) -> None:
    """Partition the fact table by pickup month or day."""
    maintenance.partition_fact(warehouse, args.repo, args.branch, args.unit)


def _backfill(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild one pickup month of the fact table from the feeds."""
    maintenance.backfill_month(warehouse, args.month, args.repo, args.branch)


def _status(warehouse: Warehouse, args: Arguments) -> None:
    """Show the current commit and table versions of the curated zone or a branch."""
    state = warehouse.target(args.repo, args.branch).state()
    print(f"commit {state.number}" + (", held by a run" if state.holder else ""))
    for address, version in sorted(state.versions.items()):
        print(f"{address}: version {version.id}, {len(version.folders)} folder(s)")


def _roll_back(warehouse: Warehouse, args: Arguments) -> None:
    """Roll back the star schema to an earlier commit."""
    maintenance.roll_back(warehouse, args.commit, args.repo, args.branch)


def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Run a streaming job on new files in the trip feed directories."""
    options = {
        name: vars(args)[name] for name in ("every", "files_per_batch", "max_file_days")
    }
    query = start_stream(
        warehouse, _STREAM_JOBS[args.job](), args.repo, args.branch, **options
    )
    query.awaitTermination()


def _run_table_job(warehouse: Warehouse, args: Arguments) -> None:
    _TABLE_JOBS[args.command](warehouse, args.repo, args.branch)


def _print_run_report(report: StarReport) -> None:
    for task in report.merges:
        print(
            f"{task.table_name}: {task.status}, {task.inserted} inserted, {task.updated} updated"
        )
    if report.quality:
        _print_checks(report.quality)


def _print_checks(report: QualityReport) -> None:
    for check in report.checks:
        name = report.published.get(check.table_name)
        print(
            f"{check.table_name}: {check.outcome}"
            + (f", published as {name}" if name else "")
        )


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _resolve_query(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(f"starkeep.queries.{name}")
    except (ImportError, AttributeError):
        raise ArgumentTypeError(f"starkeep.queries has no {name}") from None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starkeep", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, doc_source: Callable | None = None
    ) -> ArgumentParser:
        first_line = (doc_source or handler).__doc__.splitlines()[0]
        summary = re.sub(r"; returns .*", ".", first_line)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument("warehouse", help="the warehouse's root folder")
        subparser.add_argument(
            "--plain-format",
            default="parquet",
            help="format of tables that other systems write",
        )
        if handler not in (_load, _serve, _serve_log, _archive_log):
            subparser.add_argument(
                "--repo", default=UNSET, help="without one, the curated zone"
            )
            subparser.add_argument("--branch", default=UNSET)
        if handler in (_refresh, _check, _promote):
            subparser.add_argument(
                "--job-id", default="", help="by default the start time's digits"
            )
        if handler in (_refresh, _check):
            choices = [mode.value for mode in PublishMode]
            subparser.add_argument(
                "--publish", choices=choices, default=PublishMode.ALWAYS.value
            )
        if handler in (_refresh, _serve):
            subparser.add_argument(
                "--take-over", action="store_true", help="end a killed run's hold"
            )
        return subparser

    load_parser = add_command("load", _load)
    load_parser.add_argument("extract", help="a folder with one Parquet file per table")
    load_parser.add_argument("--suites", nargs="*", default=["main"], metavar="BRANCH")
    add_command("branch", _branch)
    add_command("refresh", _refresh).add_argument(
        "--resume",
        action="store_true",
        help="finish the last run instead of starting a new one",
    )
    refresh_table_parser = add_command("refresh-table", _refresh_table)
    refresh_table_parser.add_argument("table", choices=list(STAR))
    refresh_table_parser.add_argument(
        "--null-safe", action="store_true", help="treat null as a value"
    )
    add_command("check", _check).add_argument(
        "--tables", default=ALL_TABLES, help="names with commas"
    )
    add_command("promote", _promote).add_argument(
        "--overwrite",
        action="store_true",
        help="even if the curated zone has changed meanwhile",
    )
    add_command("serve", _serve)
    add_command("serve-log", _serve_log).add_argument(
        "--name", default=SERVED_LOG, help="as schema.table"
    )
    add_command("archive-log", _archive_log).add_argument(
        "before", type=datetime.fromisoformat
    )
    for name, job in _TABLE_JOBS.items():
        add_command(name, _run_table_job, doc_source=job)
    add_command("partition", _partition).add_argument("unit", choices=["month", "day"])
    add_command("backfill", _backfill).add_argument(
        "month", type=_parse_month, help="as YYYY-MM"
    )
    add_command("status", _status)
    add_command("roll-back", _roll_back).add_argument("commit", type=int)
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=list(_STREAM_JOBS))
    stream_parser.add_argument(
        "--every", help="keep running, and look this often, such as '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--max-file-days",
        type=int,
        help="forget and skip files so much older than the newest",
    )

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made job or report on an extract."
    )
    query_parser.add_argument(
        "query", type=_resolve_query, help="such as reports.top_routes_per_zone"
    )
    query_parser.add_argument(
        "extract", help="a folder with one Parquet file per table"
    )
    query_parser.add_argument(
        "--output", help="a new folder for all rows; without it, a few are shown"
    )
    return parser
