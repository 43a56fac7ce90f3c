"""Command-line interface for running the service, archive jobs and history table maintenance."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from thermoledger.operators.maintenance import audit_history
from thermoledger.plans import jobs
from thermoledger.session import open_session
from thermoledger.settings import Settings
from thermoledger.sinks.history_archive import HistoryArchive
from thermoledger.sinks.history_table import HistoryTable
from thermoledger.streaming.drift import DriftReport
from thermoledger.streaming.queries import process_deliveries
from thermoledger.streaming.service import WeatherService, state_folder

_HISTORY_INPUTS = {
    "load": "replace the table with an existing history",
    "backfill": "replace the table with the history of a backlog of messages",
    "merge": "merge messages into the table",
}
_HISTORY_TASKS = {
    "show": ("read the table", HistoryTable.read),
    "audit": (
        "check the intervals and flags of each city",
        lambda table: audit_history(table.read()),
    ),
    "repair": ("put all intervals and flags right", HistoryTable.repair),
    "reparse": (
        "read the stored payloads with the current rules",
        HistoryTable.reparse,
    ),
    "retract": ("delete impossible temperatures", HistoryTable.retract),
    "compact": ("rewrite the table as one segment", HistoryTable.compact),
    "leftovers": (
        "list files that are no longer needed",
        lambda table: print(*table.leftovers(), sep="\n"),
    ),
}


def _write_or_show(result_df: DataFrame | None, output: str | None) -> None:
    if result_df is None:
        return
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


def _serve(arguments: argparse.Namespace) -> None:
    with WeatherService(
        open_session(arguments.local), Settings().with_environment()
    ) as service:
        if arguments.drain:
            service.drain()
        else:
            service.wait()


def _report_drift(arguments: argparse.Namespace) -> None:
    spark = open_session(arguments.local)
    settings = Settings().with_environment()
    report = DriftReport(spark, f"{state_folder(spark, settings)}/drift")
    process_deliveries(report.start(settings.population_folder))
    _write_or_show(report.table.read(), arguments.output)


def _list_jobs(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in jobs().items()
        )
    )


def _parse_job_parameters(job: Callable, assignments: Sequence[str]) -> dict:
    """Parse ``name=value`` strings, casting each value to the type of the parameter's default."""
    _, _, *optional_params = inspect.signature(job).parameters.values()
    defaults = {param.name: param.default for param in optional_params}
    defaults |= {
        param.name: datetime.min
        for param in optional_params
        if param.annotation == "datetime | None"
    }
    values = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise SystemExit(
                f"{job.__name__} has no parameter {name!r}; it has {list(defaults)}"
            )
        param_type = str if defaults[name] is None else type(defaults[name])
        try:
            values[name] = getattr(param_type, "fromisoformat", param_type)(raw_value)
        except ValueError as error:
            raise SystemExit(f"cannot read {name}: {error}") from None
    if "database" in values:
        values["database"] = replace(
            Settings().with_environment().database, url=values["database"]
        )
    return values


def _run_job(arguments: argparse.Namespace) -> None:
    job = jobs()[arguments.job]
    parameters = _parse_job_parameters(job, arguments.set)
    _write_or_show(
        job(open_session(arguments.local), arguments.archive, **parameters),
        arguments.output,
    )


def _maintain_history(arguments: argparse.Namespace) -> None:
    spark = open_session(arguments.local)
    table = HistoryTable(spark, arguments.table)
    if arguments.task in _HISTORY_INPUTS:
        getattr(table, arguments.task)(spark.read.parquet(arguments.input))
    elif not table.current().number:
        raise SystemExit(f"there is no history table in {arguments.table}")
    elif arguments.task == "archive":
        HistoryArchive(spark, arguments.target).take_from(table, arguments.cutoff)
    else:
        _, task = _HISTORY_TASKS[arguments.task]
        _write_or_show(task(table), arguments.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="thermoledger", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="run Spark on this machine"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="new folder for the whole result; otherwise 20 rows are printed",
    )

    serve = commands.add_parser(
        "serve", help="run the service, configured by environment variables"
    )
    serve.add_argument(
        "--drain",
        action="store_true",
        help="stop once everything published is processed",
    )
    serve.set_defaults(action=_serve)

    drift = commands.add_parser(
        "drift",
        help="report the service's unreadable or odd files",
        parents=[output_parser],
    )
    drift.set_defaults(action=_report_drift)

    commands.add_parser("jobs", help="list the jobs").set_defaults(action=_list_jobs)

    run = commands.add_parser(
        "run", help="run a job over an archive", parents=[output_parser]
    )
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("archive", help="folder with the archived tables")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    run.set_defaults(action=_run_job)

    history = commands.add_parser("history", help="work on a history table in place")
    history.add_argument("table", help="folder of the table")
    history.set_defaults(action=_maintain_history)
    tasks = history.add_subparsers(dest="task", required=True, metavar="task")
    for name, help_text in _HISTORY_INPUTS.items():
        tasks.add_parser(name, help=help_text).add_argument(
            "input", help="Parquet file or folder"
        )
    for name, (help_text, _) in _HISTORY_TASKS.items():
        tasks.add_parser(name, help=help_text, parents=[output_parser])
    archive = tasks.add_parser(
        "archive", help="move rows that ended long ago to an archive"
    )
    archive.add_argument("target", help="folder of the archive")
    archive.add_argument(
        "cutoff",
        type=datetime.fromisoformat,
        help="rows that ended by this UTC time move",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.action(arguments)
