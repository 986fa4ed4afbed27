"""Command-line interface with one subcommand per job.

Exits with code 1 if an endpoint or a data test failed, so a scheduler can detect the failure.
"""

import argparse
import datetime as dt
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidemark import catalog
from tidemark.plans.alerts.outbox import raise_alerts, write_digest
from tidemark.plans.bronze.compaction import compact_bronze
from tidemark.plans.daily.hourly import run_hour
from tidemark.plans.daily.run import run_daily_pipeline
from tidemark.plans.dashboard.export import export_dashboard
from tidemark.plans.feeds.alerts import FeedThresholds, raise_feed_alerts
from tidemark.plans.feeds.history import merge_feeds, read_feeds, initialize_feed_tables
from tidemark.plans.forecasts.scoring import score_latest
from tidemark.plans.gold.backfill import rebuild_range
from tidemark.plans.gold.build import (
    DAILY,
    build_gold,
    create_gold_views,
    failed_tests,
    publish_gold,
)
from tidemark.plans.gold.incremental import merge_bronze, initialize_gold
from tidemark.plans.gold.publication import publish_at_fixed_paths
from tidemark.plans.ingest.sweep import CADENCES, run_sweep
from tidemark.plans.staging.models import FEED_ENDPOINTS, GOLD_ENDPOINTS
from tidemark.session import build_session
from tidemark.settings import (
    DEFAULT_METRICS,
    DEFAULT_THRESHOLDS,
    AlertThresholds,
    MetricSettings,
)
from tidemark.sources.bronze import read_bronze
from tidemark.sources.store import TableStore
from tidemark.sources.tables import CALL_LOG_TABLES, read_history, read_tables


def sweep(spark: SparkSession, args: Namespace) -> bool:
    """Ingest complete fetches from the call log as bronze files."""
    call_log = read_tables(spark, args.data, *CALL_LOG_TABLES)
    return run_sweep(*call_log, args.bronze, args.cadence, args.only).failures > 0


def build(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild the gold tables from all bronze data and run the data tests."""
    gold = build_gold(
        spark,
        args.bronze,
        args.gold,
        _build_metric_settings(args),
        archive_root=args.use_archive,
        deduplicate_flows=args.deduplicate_flows,
    )
    return bool(failed_tests(gold))


def load(spark: SparkSession, args: Namespace) -> bool:
    """Build and test the gold tables from the stored history instead of bronze."""
    gold = publish_gold(
        read_history(spark, args.data), args.gold, _build_metric_settings(args)
    )
    return bool(failed_tests(gold))


def merge(spark: SparkSession, args: Namespace) -> bool:
    """Merge new bronze files into gold, initializing it from stored history on the first run."""
    if not TableStore(spark, args.gold).version:
        initialize_gold(
            read_history(spark, args.data), args.gold, _build_metric_settings(args)
        )
    bronze = read_bronze(spark, args.bronze, GOLD_ENDPOINTS, first=args.since)
    return bool(failed_tests(merge_bronze(bronze, args.gold)))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Copy gold to the fixed paths 'daily' and 'latest', which any Parquet reader can open."""
    publish_at_fixed_paths(spark, args.gold, args.output)


def merge_feed_history(spark: SparkSession, args: Namespace) -> None:
    """Merge new yield, standing and transfer files into a copy of their stored history."""
    if not TableStore(spark, args.output).version:
        initialize_feed_tables(read_feeds(spark, args.data), args.output)
    merge_feeds(
        read_bronze(spark, args.bronze, FEED_ENDPOINTS, first=args.since), args.output
    )


def feed_alerts(spark: SparkSession, args: Namespace) -> None:
    """Write alerts for yield traps, owner sales and deregistration risks to an outbox."""
    thresholds = FeedThresholds(args.min_apy, args.sale_tao, args.dereg_within)
    raise_feed_alerts(spark, args.data, [args.bronze], args.output, thresholds)


def backfill(spark: SparkSession, args: Namespace) -> bool:
    """Backfill a date range in gold tables that were loaded from the stored history."""
    history = read_history(spark, args.data)
    gold = rebuild_range(
        history, args.gold, args.first, args.last, _build_metric_settings(args)
    )
    return bool(failed_tests(gold))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact older months of bronze data into a Parquet archive."""
    compact_bronze(
        read_bronze(spark, args.bronze, last=args.before), args.archive, args.before
    )


def alerts(spark: SparkSession, args: Namespace) -> None:
    """Apply the alert rules to gold, and write the messages and their digest."""
    write_digest(
        raise_alerts(spark, args.gold, args.output, _build_alert_thresholds(args)),
        args.output,
    )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Export the data for all dashboard pages from gold."""
    export_dashboard(spark, args.gold, args.output, args.today)


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast the next week for each subnet from gold, refitting the model if it is stale."""
    score_latest(TableStore(spark, args.gold).read(DAILY), args.output)


def day(spark: SparkSession, args: Namespace) -> bool:
    """Run the daily pipeline: sweep, build, alerts, dashboard and publish, in that order."""
    result = run_daily_pipeline(
        *read_tables(spark, args.data, *CALL_LOG_TABLES),
        args.output,
        archive_root=args.use_archive,
        settings=_build_metric_settings(args),
        thresholds=_build_alert_thresholds(args),
    )
    publish_at_fixed_paths(spark, result.gold.root, f"{args.output}/published")
    return bool(result.failed_fetches or failed_tests(result.gold))


def hour(spark: SparkSession, args: Namespace) -> bool:
    """Ingest the hourly runs into bronze, then update the live daily closes from it."""
    call_log = read_tables(spark, args.data, *CALL_LOG_TABLES)
    return run_hour(*call_log, args.bronze, args.output).failed_fetches > 0


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until all available input is processed, or continuously with --every."""
    job = catalog.stream_job(
        spark, args.job, args.data, f"{args.output}/bronze", args.json_folder
    )
    if args.every:
        job.follow(args.output, args.every).awaitTermination()
    else:
        job.catch_up(args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the input tables and write the result to a new Parquet directory."""
    catalog.named_queries()[args.name](spark, args.data).write.parquet(args.output)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the subnet_daily and subnet_latest views and write to a new Parquet directory."""
    create_gold_views(TableStore(spark, args.gold))
    spark.sql(args.statement).write.parquet(args.output)


def obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print the table store directories that recent versions no longer reference."""
    for folder in TableStore(spark, args.store).obsolete_folders(args.keep):
        print(folder)


_DATE = {"type": dt.date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "job": {"choices": catalog.STREAM_JOBS},
    "name": {
        "choices": catalog.named_queries(),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "statement": {},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--bronze": {
        "required": True,
        "help": "folder of JSON files, or a Parquet table of them",
    },
    "--gold": {"required": True, "help": "folder of the gold tables"},
    "--archive": {"required": True, "help": "folder of the compacted months"},
    "--use-archive": {
        "metavar": "ARCHIVE",
        "help": "read compacted months from this folder",
    },
    "--deduplicate-flows": {
        "action": "store_true",
        "help": "count a flow pulled again only once",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--store": {"required": True, "help": "a folder that a job has published to"},
    "--keep": {"type": int, "default": 7, "help": "versions that must stay readable"},
    "--every": {
        "help": "keep running, and look for input at this interval, like '1 minute'"
    },
    "--json-folder": {
        "help": "bronze folder that landing writes to, or that daily_close follows"
    },
    "--since": {
        **_DATE,
        "required": False,
        "help": "don't list the folders of earlier runs",
    },
    "--cadence": {"choices": CADENCES, "default": "daily"},
    "--only": {"nargs": "+", "default": (), "metavar": "ENDPOINT"},
    "--first": _DATE,
    "--last": _DATE,
    "--today": _DATE,
    "--before": {**_DATE, "help": "any date in the first month that stays JSON"},
    "--zscore-window": {"type": int, "default": DEFAULT_METRICS.zscore_window},
    "--alpha-emission": {
        "type": float,
        "default": DEFAULT_METRICS.alpha_emission_per_day,
    },
    "--flow-z": {"type": float, "default": DEFAULT_THRESHOLDS.flow_z},
    "--price-drop": {"type": float, "default": DEFAULT_THRESHOLDS.price_drop},
    "--dereg-within": {"type": int, "default": DEFAULT_THRESHOLDS.dereg_within},
    "--min-apy": {"type": float, "default": FeedThresholds.min_apy},
    "--sale-tao": {"type": float, "default": FeedThresholds.sale_tao},
}
_METRICS = ("--zscore-window", "--alpha-emission")
_THRESHOLDS = ("--flow-z", "--price-drop", "--dereg-within")
_COMMANDS = {
    sweep: ("--data", "--bronze", "--cadence", "--only"),
    build: ("--bronze", "--gold", "--use-archive", "--deduplicate-flows", *_METRICS),
    load: ("--data", "--gold", *_METRICS),
    merge: ("--data", "--bronze", "--gold", "--since", *_METRICS),
    publish: ("--gold", "--output"),
    merge_feed_history: ("--data", "--bronze", "--output", "--since"),
    feed_alerts: (
        "--data",
        "--bronze",
        "--output",
        "--min-apy",
        "--sale-tao",
        "--dereg-within",
    ),
    backfill: ("--data", "--gold", "--first", "--last", *_METRICS),
    compact: ("--bronze", "--archive", "--before"),
    alerts: ("--gold", "--output", *_THRESHOLDS),
    dashboard: ("--gold", "--output", "--today"),
    forecast: ("--gold", "--output"),
    day: ("--data", "--output", "--use-archive", *_METRICS, *_THRESHOLDS),
    hour: ("--data", "--bronze", "--output"),
    stream: ("job", "--data", "--output", "--every", "--json-folder"),
    query: ("name", "--data", "--output"),
    sql: ("statement", "--gold", "--output"),
    obsolete: ("--store", "--keep"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected subcommand and return its exit code."""
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    has_failures = args.command(
        build_session(f"tidemark {args.command.__name__}"), args
    )
    return 1 if has_failures else 0


def _build_metric_settings(args: Namespace) -> MetricSettings:
    return MetricSettings(args.zscore_window, args.alpha_emission)


def _build_alert_thresholds(args: Namespace) -> AlertThresholds:
    return AlertThresholds(args.flow_z, args.price_drop, args.dereg_within)
