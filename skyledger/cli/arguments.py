"""The subcommands and their options."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import datetime

from skyledger.cli import commands
from skyledger.operators.dimensions import CALENDAR_YEAR
from skyledger.plans.handover import POINT_TABLE
from skyledger.plans.retry import RETRY_DELAY_S
from skyledger.plans.transform import MODELS
from skyledger.sources.provider import Provider
from skyledger.warehouse.environments import TARGETS, Environments

_TIME_ARG_OPTIONS = {"type": datetime.fromisoformat, "metavar": "TIME"}


def build_parser() -> ArgumentParser:
    """The parser of the whole command line. Parsed options carry the function to ``run``."""
    parser = ArgumentParser(
        prog="skyledger",
        description="An hourly weather warehouse on Spark.",
        epilog="Times are ISO 8601, and UTC unless they carry an offset.",
    )
    parser.add_argument(
        "--target", choices=TARGETS, default="staging", help="default: staging"
    )
    parser.add_argument(
        "--staging-schema", default=Environments.staging, metavar="NAME"
    )
    parser.add_argument(
        "--production-schema", default=Environments.production, metavar="NAME"
    )
    parser.add_argument(
        "--root", metavar="FOLDER", help="where a new schema is created"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(run: Callable) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = _get_docstring_summary(run)
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=run)
        return subparser

    _add_dimension_commands(command)
    _add_load_commands(command)
    _add_model_commands(command)
    _add_maintenance_commands(command)
    _add_stream_and_query_commands(command)
    return parser


def _add_dimension_commands(command: Callable[[Callable], ArgumentParser]) -> None:
    command(commands.seed).add_argument("path", help="a CSV file, folder or pattern")
    command(commands.setup).add_argument("--year", type=int, default=CALENDAR_YEAR)
    command(commands.sync_locations)
    command(commands.sync_calendar)


def _add_load_commands(command: Callable[[Callable], ArgumentParser]) -> None:
    extract, daily, points = map(
        command, (commands.extract, commands.daily, commands.points)
    )
    for fetching in (extract, daily, points):
        fetching.add_argument(
            "--run-time", **_TIME_ARG_OPTIONS, help="default: now; repeat it to resume"
        )
        fetching.add_argument(
            "--calls-per-second", type=float, default=Provider.calls_per_second
        )
        fetching.add_argument("--connections", type=int, default=Provider.connections)
    for replaying in (extract, daily):
        replaying.add_argument(
            "--responses", metavar="PATH", help="load recorded answers instead"
        )
    evolve = command(commands.evolve)
    for retrying in (daily, points, evolve):
        retrying.add_argument(
            "--retry-delay", type=float, default=RETRY_DELAY_S, metavar="SECONDS"
        )
    points.add_argument(
        "--at",
        nargs=2,
        type=float,
        action="append",
        required=True,
        metavar=("LAT", "LON"),
    )
    for recording in (points, command(commands.load_records)):
        recording.add_argument("folder", help="the folder of the JSON records")
        recording.add_argument("--table", default=POINT_TABLE)

    messages, append, refresh, merge = map(
        command,
        (commands.load_messages, commands.append, commands.refresh, commands.merge),
    )
    for loading in (evolve, messages, append, refresh, merge):
        loading.add_argument("path", help="Parquet files")
    for once in (messages, append, refresh):
        once.add_argument(
            "--load-id", required=True, help="names the delivery, which loads once"
        )


def _add_model_commands(command: Callable[[Callable], ArgumentParser]) -> None:
    transform = command(commands.transform)
    transform.add_argument("--source", choices=TARGETS, default="staging")
    transform.add_argument(
        "--only", nargs="+", choices=[model.name for model in MODELS]
    )
    command(commands.test).add_argument(
        "--not-null",
        nargs="+",
        action="append",
        metavar=("MODEL", "COLUMN"),
        help="run these tests instead of the declared ones",
    )
    freshness = command(commands.freshness)
    freshness.add_argument("--at", **_TIME_ARG_OPTIONS, help="default: now")
    freshness.add_argument("--warn-after", type=int, default=24, metavar="HOURS")
    freshness.add_argument("--error-after", type=int, default=48, metavar="HOURS")


def _add_maintenance_commands(command: Callable[[Callable], ArgumentParser]) -> None:
    command(commands.adopt)
    command(commands.restore_ids)
    command(commands.compact)
    command(commands.merge_batches)
    archive = command(commands.archive)
    archive.add_argument("--before", **_TIME_ARG_OPTIONS, required=True)
    archive.add_argument("--folder", help="default: under the schema")
    command(commands.promote)
    command(commands.export).add_argument("--folder", help="default: under the schema")
    command(commands.retired)


def _add_stream_and_query_commands(
    command: Callable[[Callable], ArgumentParser],
) -> None:
    stream = command(commands.stream)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument("path", help="the folder in which Parquet files land")
    stream.add_argument("--checkpoint", required=True, metavar="FOLDER")
    stream.add_argument(
        "--interval", help="such as '1 hour'; default: load what waits and stop"
    )

    query = command(commands.query)
    queries = commands.discover_snapshot_queries()
    query.add_argument("name", choices=queries, metavar="NAME")
    query.add_argument(
        "data_dir", help="a folder that holds each table as <name>.parquet"
    )
    query.add_argument(
        "--output", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )
    query.epilog = "\n".join(
        f"{name:29} {_get_docstring_summary(run)}" for name, run in queries.items()
    )


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.partition("\n")[0]
