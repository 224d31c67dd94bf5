"""Run the loads and checks of a project file, or report on its audit log."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadstone.context import RunContext
from loadstone.errors import LoadAborted
from loadstone.operators import audit_reports
from loadstone.plans.files import FileLoad
from loadstone.plans.sequences import validate_loads, run_loads
from loadstone.plans.validation import CHECKS_MODEL, run_checks
from loadstone.project import Project
from loadstone.session import build_session


def init(project: Project, _run: RunContext, _options: argparse.Namespace) -> int:
    """Create the project's tables that do not exist yet."""
    for name in project.create_tables():
        print(f"created {name}")
    return 0


def validate(project: Project, run: RunContext, options: argparse.Namespace) -> int:
    """Check the loads' settings, tables and columns without loading anything."""
    loads = project.select(options.models)
    validate_loads(loads, project.warehouse, run)
    print(f"{len(loads)} loads are ready")
    return 0


def load(project: Project, run: RunContext, options: argparse.Namespace) -> int:
    """Run the loads for the business date, skipping those that have completed for it."""
    results = run_loads(
        project.select(options.models), project.warehouse, run, rerun=options.rerun
    )
    for name, counts in results.items():
        print(
            f"{name}: {counts.inserted} inserted, {counts.updated} updated, {counts.deleted} deleted"
        )
    return 0


def stream(project: Project, run: RunContext, options: argparse.Namespace) -> int:
    """Run one load on the files that have reached its first source since the last time."""

    def create_run_context() -> RunContext:
        return RunContext(options.run_date or run.now().date(), time_zone=run.time_zone)

    feed = project.feed(options.model, options.delivered_at)
    feed.start(
        project.warehouse, create_run_context, options.interval
    ).awaitTermination()
    return 0


def files(project: Project, _run: RunContext, options: argparse.Namespace) -> int:
    """List the files in each file load's stage, with size, MD5 and modification time."""
    for file_load in project.loads:
        if isinstance(file_load, FileLoad):
            _show_rows(file_load.model_name, file_load.stage.manifest(), options.rows)
    return 0


def check(project: Project, run: RunContext, _options: argparse.Namespace) -> int:
    """Run and audit the data checks; exit with status 1 if any fails."""
    results_df = run_checks(project.checks, project.warehouse, run)
    results_df.show(len(project.checks), truncate=False)
    return 0 if results_df.filter(col("failures") > 0).isEmpty() else 1


def report(project: Project, run: RunContext, options: argparse.Namespace) -> int:
    """Show each model's record, the runs that are overdue, and unusual volumes."""
    audit_df = project.warehouse.audit.read()
    loads_df = audit_df.filter(col("model_name") != CHECKS_MODEL)
    end_date = run.business_date
    start_date = end_date - timedelta(options.days - 1)
    _show_rows("Models", audit_reports.summarize_runs(audit_df), options.rows)
    _show_rows(
        "Pending runs",
        audit_reports.find_pending_runs(loads_df, start_date, end_date),
        options.rows,
    )
    _show_rows(
        "Unusual volumes", audit_reports.find_volume_anomalies(audit_df), options.rows
    )
    return 0


def _show_rows(title: str, df: DataFrame, max_rows: int) -> None:
    print(title)
    df.orderBy(*df.columns).show(max_rows, truncate=False)


def _variable(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadstone", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command in (init, validate, load, stream, files, check, report):
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, load_ts=None)
        add = subparser.add_argument
        add("project", help="the project's TOML file")
        needs_date = command not in (init, stream, files)
        add(
            "--run-date",
            type=date.fromisoformat,
            required=needs_date,
            help="business date",
        )
        add("--var", type=_variable, action="append", default=[], metavar="NAME=VALUE")
        add("--master", help="Spark master; by default the launcher's")
        if command in (validate, load):
            add("--models", nargs="+", default=[], help="only these loads")
            add(
                "--load-ts",
                type=datetime.fromisoformat,
                help="load time; by default now",
            )
        if command is load:
            add("--rerun", action="store_true", help="repeat loads that have completed")
        if command is stream:
            add("--model", required=True, help="the load to feed")
            add(
                "--interval",
                help="keep polling this often, such as '1 minute'; else stop when caught up",
            )
            add(
                "--delivered-at",
                metavar="COLUMN",
                help="load each delivery on its own, at its own time",
            )
        if command is report:
            add("--days", type=int, default=7, help="how many business dates are due")
        if command in (files, report):
            add(
                "--rows",
                type=int,
                default=50,
                help="how many rows of each table to print",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success, 1 if a load aborts or a check fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loadstone").setLevel(logging.INFO)
    variables = {"run_date": str(options.run_date), **dict(options.var)}
    try:
        project = Project.read(
            build_session(options.master), options.project, variables
        )
        run = RunContext(options.run_date, options.load_ts, time_zone=project.time_zone)
        return options.command(project, run, options)
    except LoadAborted as error:
        print(error, file=sys.stderr)
        return 1
