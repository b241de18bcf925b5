"""Command-line entry points: ``python -m reeltally <command> --help``."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.times import WIRE_TIME_PATTERN
from reeltally.jobs import ingest, maintain, publish, repair
from reeltally.operators.lookups import lookup_movie_totals
from reeltally.operators.records import decode_ratings
from reeltally.operators.windows import Tumbling
from reeltally.session import build_session
from reeltally.sources import schemas
from reeltally.sources.outputs import KeyedTable
from reeltally.sources.topics import read_topic, stream_topic
from reeltally.streaming import topic_jobs
from reeltally.streaming.backfill import BackfilledTotalsJob

_PLAN_MODULES = (
    "streams",
    "totals",
    "stores",
    "records",
    "times",
    "audits",
    "reports",
    "estimates",
)

_OPTIONS = {
    "--topic": dict(
        required=True, help="a folder of record files, or kafka://host:port/topic"
    ),
    "--ratings": dict(required=True, help="a Parquet table of typed ratings"),
    "--catalogue": dict(
        required=True, help="a Parquet table of movie_id and movie_name"
    ),
    "--output": dict(required=True, help="the folder of the output tables"),
    "--state": dict(
        required=True, help="the folder in which the job saves its progress"
    ),
    "--view": dict(default=maintain.DEFAULT_VIEW, help="the name of the totals view"),
    "--strict": dict(
        action="store_true", help="fail on a malformed record or an unlisted movie"
    ),
    "--every": dict(
        help="keep running at this interval, such as '10 seconds', instead of once"
    ),
    "--window-seconds": dict(type=int, default=20, help="the size of a window"),
    "--grace-seconds": dict(
        type=int, help="the wait for late updates; 24 hours less the size"
    ),
    "--time-pattern": dict(
        type=lambda pattern: pattern or None,
        default=WIRE_TIME_PATTERN,
        help="the Spark pattern in which times are written and read, or '' for epoch milliseconds",
    ),
    "--time-rule": dict(
        help="SQL for a record's event time, which may use partition_time"
    ),
    "--log": dict(
        action="store_true", help="also write a line for each update and closed window"
    ),
    "--batch-bytes": dict(type=int, help="how much of a backlog one micro-batch takes"),
    "--partitions": dict(
        type=int, help="the partition count of a new topic folder; by default 1"
    ),
    "--batch": dict(
        type=int, required=True, help="a number for these rows, the same on a retry"
    ),
    "--withdraw": dict(
        required=True, help="a Parquet table with the seq of each bad rating"
    ),
    "--movie-id": dict(type=int, required=True, help="the movie to look up"),
    "--save": dict(help="write the whole result to this new Parquet folder"),
    "--data": dict(required=True, help="the folder of the input tables"),
    "--name": dict(required=True, help="the query, as the 'list' command names it"),
}
_LOCATION_OPTIONS = ("--topic", "--catalogue", "--output", "--state")
_JOB_OPTIONS = (
    *_LOCATION_OPTIONS,
    "--view",
    "--strict",
    "--every",
    "--batch-bytes",
    "--time-pattern",
    "--time-rule",
)
_PUBLISH_OPTIONS = ("--ratings", "--batch", "--time-pattern")


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``reeltally.plans``, keyed by name."""
    modules = [
        importlib.import_module(f"reeltally.plans.{name}") for name in _PLAN_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _totals(spark, args):
    """Maintain a live view of each movie's name and rating count, sum and average."""
    _run_streaming_job(_build_job(topic_jobs.TotalsJob, spark, args), args)


def _updates(spark, args):
    """Maintain the totals view and append the running totals after each rating."""
    _run_streaming_job(
        _build_job(topic_jobs.UpdatesJob, spark, args, logged=args.log), args
    )


def _windows(spark, args):
    """Maintain the totals view and append each window's update count when it closes."""
    windows = Tumbling(args.window_seconds, args.grace_seconds)
    _run_streaming_job(
        _build_job(
            topic_jobs.WindowsJob, spark, args, windows=windows, logged=args.log
        ),
        args,
    )


def _backfill(spark, args):
    """Backfill the totals view from the topic's history in a batch, then switch to streaming."""
    job = _build_job(BackfilledTotalsJob, spark, args)
    job.backfill(read_topic(spark, args.topic))
    _run_streaming_job(job, args)


def _publish(spark, args):
    """Publish a table of ratings as keyed JSON records."""
    options = (args.batch, args.time_pattern, args.partitions)
    publish.send_ratings(_ratings(spark, args), args.topic, *options)


def _publish_sorted(spark, args):
    """Publish a table of ratings sorted by movie id."""
    options = (args.batch, args.time_pattern, args.partitions)
    publish.send_sorted_ratings(_ratings(spark, args), args.topic, *options)


def _publish_and_total(spark, args):
    """Publish ratings, aggregate the published records and return the totals view."""
    tables = (_ratings(spark, args), _read_catalogue(spark, args))
    options = (args.batch, args.time_pattern, args.batch_bytes)
    return topic_jobs.total_through_topic(
        *tables, args.topic, args.output, args.state, *options
    )


def _decode(spark, args):
    """Ingest the topic's new records as typed rows and quarantine malformed ones."""
    records = read_topic(spark, args.topic)
    ingest.ingest_ratings(records, args.output, args.strict, args.time_pattern)


def _merge(spark, args):
    """Merge a batch of typed ratings into a view that no streaming job writes to."""
    tables = (_ratings(spark, args), _read_catalogue(spark, args))
    view = maintain.open_totals_view(spark, args.output, args.view)
    maintain.merge_ratings(view, args.batch, *tables, args.strict)


def _retract(spark, args):
    """Retract bad ratings from a view built from typed ratings."""
    retractions = spark.read.schema("seq BIGINT").parquet(args.withdraw)
    repair.withdraw_ratings(_open_view(spark, args), _ratings(spark, args), retractions)


def _reconcile(spark, args):
    """Reconcile a stopped job's view with its topic, repair it and return the mismatched rows."""
    catalogue = _read_catalogue(spark, args)
    job = topic_jobs.TotalsJob(
        catalogue, args.output, args.state, args.view, timed=True
    )
    decoded = decode_ratings(read_topic(spark, args.topic), args.time_pattern)
    report_path = f"{args.output}/reconciliation"
    report = repair.reconcile_view(
        job.view, job.saved_offsets(), decoded, report_path, catalogue
    )
    return report.filter("status != 'ok'")


def _superseded(spark, args):
    """Print the directories of a view's superseded versions, which are safe to delete."""
    for path in _open_view(spark, args).superseded():
        print(path)


def _scan(spark, args):
    """Return the current totals for every movie in a view."""
    return _open_view(spark, args).read()


def _lookup(spark, args):
    """Return one movie's current totals, or no rows if it has none."""
    return lookup_movie_totals(_scan(spark, args), args.movie_id)


def _query(spark, args):
    """Run a built-in query on a directory of input tables."""
    query = get_builtin_queries().get(args.name)
    if query is None:
        raise SystemExit(f"there is no query {args.name}; 'list' names them all")
    return query(spark, args.data)


_COMMANDS = {
    "totals": (_totals, _JOB_OPTIONS),
    "updates": (_updates, (*_JOB_OPTIONS, "--log")),
    "windows": (
        _windows,
        (*_JOB_OPTIONS, "--log", "--window-seconds", "--grace-seconds"),
    ),
    "backfill": (_backfill, _JOB_OPTIONS),
    "publish": (_publish, (*_PUBLISH_OPTIONS, "--topic", "--partitions")),
    "publish-sorted": (_publish_sorted, (*_PUBLISH_OPTIONS, "--topic", "--partitions")),
    "publish-and-total": (
        _publish_and_total,
        (*_PUBLISH_OPTIONS, *_LOCATION_OPTIONS, "--batch-bytes", "--save"),
    ),
    "decode": (_decode, ("--topic", "--output", "--strict", "--time-pattern")),
    "merge": (
        _merge,
        ("--ratings", "--catalogue", "--output", "--batch", "--view", "--strict"),
    ),
    "retract": (_retract, ("--ratings", "--withdraw", "--output", "--view")),
    "reconcile": (
        _reconcile,
        (*_LOCATION_OPTIONS, "--view", "--time-pattern", "--save"),
    ),
    "superseded": (_superseded, ("--output", "--view")),
    "scan": (_scan, ("--output", "--view", "--save")),
    "lookup": (_lookup, ("--output", "--movie-id", "--view", "--save")),
    "query": (_query, ("--name", "--data", "--save")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and either save its result as Parquet or print every row as JSON Lines."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_builtin_queries().items():
            print(f"{name:26}{inspect.getdoc(query)}")
        return
    logging.basicConfig()
    logging.getLogger("reeltally").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    result = handler(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
        return
    json_lines = result.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    )
    for (line,) in json_lines.toLocalIterator():
        print(line)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reeltally", description="Totals of keyed ratings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe the ready-made queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _ratings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(schemas.RATINGS).parquet(args.ratings)


def _read_catalogue(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(schemas.CATALOGUE).parquet(args.catalogue)


def _open_view(spark: SparkSession, args: argparse.Namespace) -> KeyedTable:
    view = maintain.open_totals_view(spark, args.output, args.view)
    if view.last_batch() is None:
        raise SystemExit(f"there is no view {args.view} in {args.output}")
    return view


def _build_job(
    job_class: type, spark: SparkSession, args: argparse.Namespace, **options
):
    job_args = (_read_catalogue(spark, args), args.output, args.state)
    options |= {"time_pattern": args.time_pattern, "time_rule": args.time_rule}
    return job_class(*job_args, strict=args.strict, view_name=args.view, **options)


def _run_streaming_job(job: topic_jobs.TotalsJob, args: argparse.Namespace) -> None:
    job.start(
        stream_topic(job.spark, args.topic, args.batch_bytes), args.every
    ).awaitTermination()
