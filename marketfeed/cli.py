"""Command-line interface: run a single job or a long-running service, or query the service's tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketfeed import catalog, schemas
from marketfeed.plans.forecasting.model import ModelSettings
from marketfeed.plans.store.live import LiveLookups
from marketfeed.plans.store.lookups import NotFound
from marketfeed.session import build_session
from marketfeed.sources import files
from marketfeed.sources.feed import Feed, FileFeed, KafkaFeed
from marketfeed.sources.tables import read_files, read_table, stream_files, stream_table
from marketfeed.streaming.consumers import ResumableConsumers
from marketfeed.streaming.ingestion import FEED_WITH_LINEAGE_SCHEMA
from marketfeed.streaming.job import await_all_terminated
from marketfeed.streaming.platform import Platform
from marketfeed.streaming.service import Locations, Pace, Service

# Maps the parameter annotations exposed as CLI options to their argparse type converters.
_OPTION_TYPES = {str: str, str | None: str, int: int, float: float}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return exit code 1 if a lookup finds nothing, or 2 for an invalid request or missing input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketfeed").setLevel(logging.INFO)
    try:
        options.command(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (NotFound, ValueError, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1 if isinstance(error, NotFound) else 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketfeed", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    jobs = commands.add_parser(
        "run", help="run one job on a data folder"
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(catalog.jobs().items()):
        job_parser = _add_query_command(jobs, name, job)
        job_parser.add_argument("data_dir", help="the folder of the input tables")
        job_parser.set_defaults(command=partial(_run_job, job))
        if "settings" in inspect.signature(job).parameters:
            _add_options(job_parser, ModelSettings)

    service = _add_streaming_command(
        commands,
        "service",
        "store and score a feed, and retrain the model",
        "HOME/feed",
    )
    service.add_argument(
        "--messages",
        help="a folder in which raw venue messages arrive, to publish to the feed",
    )
    service.add_argument("--history", help="an older trades table to train on as well")
    service.set_defaults(command=_run_service)
    for config_class in (Pace, ModelSettings):
        _add_options(service, config_class)

    summary = (
        "keep the copied records, the ticker, the candles and the alerts up to date"
    )
    consumers = _add_streaming_command(
        commands, "consumers", summary, "the table trade_feed"
    )
    consumers.add_argument(
        "data_dir", help="the folder of the tables in which records and events arrive"
    )
    consumers.add_argument(
        "--batch-seconds",
        type=float,
        default=Pace.batch_seconds,
        help="default: %(default)s",
    )
    consumers.set_defaults(command=_run_consumers)

    lookup = commands.add_parser("lookup", help="query the tables of a service")
    lookup.add_argument("home", help="the folder that the service was given")
    lookup_commands = lookup.add_subparsers(required=True, metavar="WHAT")
    for name, method in inspect.getmembers(LiveLookups, inspect.isfunction):
        if not name.startswith("_"):
            _add_query_command(lookup_commands, name, method).set_defaults(
                command=partial(_run_lookup, method)
            )
    return parser


def _add_streaming_command(
    commands, name: str, summary: str, default_feed: str
) -> argparse.ArgumentParser:
    """Add a subcommand that consumes a streaming feed."""
    parser = commands.add_parser(name, help=f"{summary}, until stopped")
    parser.add_argument(
        "home", help="the folder of all that is written, and of the progress"
    )
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--feed", help=f"the folder of the feed (default: {default_feed})"
    )
    source_group.add_argument(
        "--kafka",
        nargs=2,
        metavar=("SERVERS", "TOPIC"),
        help="a Kafka topic as the feed",
    )
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="for the connector",
    )
    parser.add_argument(
        "--once",
        action="store_true",
        help="stop when all that has arrived is processed",
    )
    return parser


def _add_query_command(commands, name: str, func: Callable) -> argparse.ArgumentParser:
    """Add a subcommand for a function that returns a DataFrame."""
    summary = inspect.getdoc(func).splitlines()[0]
    parser = commands.add_parser(name, help=summary, description=summary)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows to print (default: 20)",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write all rows as Parquet to a new folder instead",
    )
    _add_options(parser, func)
    return parser


def _get_option_parameters(func: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(func).parameters.values()
    return [
        param
        for param in params
        if param.name != "data_dir" and param.annotation in (bool, *_OPTION_TYPES)
    ]


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for param in _get_option_parameters(func):
        flag = f"--{param.name.replace('_', '-')}"
        default = param.default
        if param.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif default is param.empty:
            parser.add_argument(
                flag, type=_OPTION_TYPES[param.annotation], required=True
            )
        else:
            help_text = None if default is None else f"default: {default}"
            parser.add_argument(
                flag,
                type=_OPTION_TYPES[param.annotation],
                default=default,
                help=help_text,
            )


def _get_option_values(func: Callable, options: argparse.Namespace) -> dict:
    return {
        param.name: getattr(options, param.name)
        for param in _get_option_parameters(func)
    }


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.show, truncate=False)


def _run_job(
    job: catalog.Job, spark: SparkSession, options: argparse.Namespace
) -> None:
    job_kwargs = _get_option_values(job, options)
    if "settings" in inspect.signature(job).parameters:
        job_kwargs["settings"] = ModelSettings(
            **_get_option_values(ModelSettings, options)
        )
    _write_or_show(job(spark, options.data_dir, **job_kwargs), options)


def _run_lookup(
    question: Callable[..., DataFrame], spark: SparkSession, options: argparse.Namespace
) -> None:
    if not files.exists(spark, options.home):
        raise NotFound(f"not found: {options.home}")
    lookups = Service(spark, Locations.under(options.home)).lookups
    _write_or_show(question(lookups, **_get_option_values(question, options)), options)


def _resolve_feed(spark: SparkSession, options: argparse.Namespace) -> Feed | None:
    if options.kafka:
        return KafkaFeed(spark, *options.kafka, options=dict(options.kafka_option))
    return (
        FileFeed(spark, options.feed, FEED_WITH_LINEAGE_SCHEMA)
        if options.feed
        else None
    )


def _run_service(spark: SparkSession, options: argparse.Namespace) -> None:
    history = (
        read_files(spark, options.history, schemas.MARKET_TRADES_SCHEMA)
        if options.history
        else None
    )
    messages = (
        stream_files(spark, options.messages, schemas.VENUE_MESSAGES_SCHEMA)
        if options.messages
        else None
    )
    settings = ModelSettings(**_get_option_values(ModelSettings, options))
    platform = Platform(
        spark, options.home, _resolve_feed(spark, options), history, settings
    )
    if options.once:
        platform.catch_up(messages)
        return
    with platform.running(
        messages, Pace(**_get_option_values(Pace, options))
    ) as streams:
        await_all_terminated(streams.values())


def _run_consumers(spark: SparkSession, options: argparse.Namespace) -> None:
    feed = _resolve_feed(spark, options)
    events = stream_table(spark, options.data_dir, "trade_events")
    records = (
        feed.stream() if feed else stream_table(spark, options.data_dir, "trade_feed")
    )
    consumers = ResumableConsumers(
        spark, options.home, read_table(spark, options.data_dir, "instruments")
    )
    with consumers.running(
        records, events, None if options.once else options.batch_seconds
    ) as streams:
        await_all_terminated(streams.values())
