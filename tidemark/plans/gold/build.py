"""Full refresh of the gold layer: build, validate and publish."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.key_tests import KeyConstraints
from tidemark.plans.bronze.compaction import stage_with_archive
from tidemark.plans.gold.fact import (
    build_daily_fact,
    get_latest_rows,
    build_ranked_latest,
    with_dereg_rank,
)
from tidemark.plans.gold.rollups import last_pulls
from tidemark.plans.staging.models import GOLD_ENDPOINTS
from tidemark.plans.staging.stage import stage_once
from tidemark.session import run_concurrently
from tidemark.settings import DEFAULT_METRICS, MetricSettings
from tidemark.sources.bronze import read_bronze
from tidemark.sources.scratch import scratch_scope
from tidemark.sources.store import Table, TableStore, weekly_table
from tidemark.sources.tables import History

log = logging.getLogger(__name__)

DAILY = weekly_table("daily", "as_of_date", "netuid", shuffle="range")
LATEST = Table("latest")
TEST_RESULTS = Table("test_results")
FAILING_ROWS = Table("failing_rows")

POOL_TESTS = KeyConstraints("pools", {"netuid": "netuid"}, unique=False)
DAILY_TESTS = KeyConstraints("daily", {"netuid": "netuid", "date": "as_of_date"})
LATEST_TESTS = KeyConstraints("latest", {"netuid": "netuid"})


def build_gold(
    spark: SparkSession,
    bronze_root: str,
    gold_root: str,
    settings: MetricSettings = DEFAULT_METRICS,
    *,
    archive_root: str | None = None,
    deduplicate_flows: bool = False,
) -> TableStore:
    """Rebuild gold from all files under ``bronze_root``. See :func:`build_gold_from_files`."""
    return build_gold_from_files(
        read_bronze(spark, bronze_root, GOLD_ENDPOINTS),
        gold_root,
        settings,
        archive_root=archive_root,
        deduplicate_flows=deduplicate_flows,
    )


@scratch_scope()
def build_gold_from_files(
    bronze: DataFrame,
    gold_root: str,
    settings: MetricSettings = DEFAULT_METRICS,
    *,
    archive_root: str | None = None,
    deduplicate_flows: bool = False,
) -> TableStore:
    """Stage bronze files, build and validate both gold tables, and publish them in one commit.

    If ``archive_root`` is set, compacted months are read from the archive. If
    ``deduplicate_flows`` is set, only the most recently fetched copy of each flow record is used.

    Unreadable files are quarantined in ``UNREADABLE_FILES``. Neither unreadable files nor failed
    data tests abort the build, so check :func:`failed_tests` before using the output.
    """
    gold = TableStore.blank(bronze.sparkSession, gold_root)
    staged = (
        stage_with_archive(bronze, archive_root) if archive_root else stage_once(bronze)
    )
    history = staged.history()
    if deduplicate_flows:
        history = replace(history, flows=last_pulls(history.flows, history.load_order))
    run_concurrently(
        gold.spark,
        lambda: gold.replace(DAILY, build_daily_fact(history, settings)),
        lambda: staged.set_unreadable_aside(gold),
    )
    refresh_latest(gold, gold.read(DAILY))
    validate_and_commit(gold, {POOL_TESTS: history.pools})
    return gold


def publish_gold(
    history: History, gold_root: str, settings: MetricSettings = DEFAULT_METRICS
) -> TableStore:
    """Build, validate and publish both gold tables from typed records."""
    gold = TableStore.blank(history.pools.sparkSession, gold_root)
    gold.replace(DAILY, build_daily_fact(history, settings))
    refresh_latest(gold, gold.read(DAILY))
    validate_and_commit(gold)
    return gold


def publish_daily(
    history: History, gold_root: str, settings: MetricSettings = DEFAULT_METRICS
) -> TableStore:
    """Build, validate and publish only the daily fact table, replacing the existing one."""
    gold = TableStore(history.pools.sparkSession, gold_root)
    gold.replace(DAILY, build_daily_fact(history, settings))
    validate_and_commit(gold)
    return gold


def publish_latest(
    history: History, gold_root: str, settings: MetricSettings = DEFAULT_METRICS
) -> TableStore:
    """Build, validate and publish only the latest table, replacing the existing one."""
    gold = TableStore(history.pools.sparkSession, gold_root)
    gold.replace(LATEST, build_ranked_latest(history, settings))
    validate_and_commit(gold)
    return gold


def refresh_latest(gold: TableStore, daily: DataFrame) -> None:
    """Overwrite the latest table from ``daily``, which must include each subnet's latest row."""
    gold.replace(LATEST, with_dereg_rank(get_latest_rows(daily)))


def validate_and_commit(
    gold: TableStore,
    inputs: Mapping[KeyConstraints, DataFrame] | None = None,
    **notes: object,
) -> None:
    """Run data tests on the gold tables and any ``inputs``, then commit the tables and results.

    An input can override the rows tested for a gold table, so that an update validates only the
    partitions it wrote.
    """
    models = dict(inputs or {})
    for constraints, table in ((DAILY_TESTS, DAILY), (LATEST_TESTS, LATEST)):
        if table in gold and constraints not in models:
            models[constraints] = gold.read(table)
    results = [constraints.run(df) for constraints, df in models.items()]
    gold.replace(TEST_RESULTS, reduce(DataFrame.union, results))

    failures = gold.read(TEST_RESULTS).where(~F.col("passed")).collect()
    failing_rows = [
        constraints.failing_rows(df, result.test_name)
        for constraints, df in models.items()
        for result in failures
        if result.model == constraints.model
    ]
    failed_test_names = sorted(
        f"{result.model}.{result.test_name}" for result in failures
    )
    if failures:
        log.warning("Data tests failed: %s", ", ".join(failed_test_names))
        gold.replace(FAILING_ROWS, reduce(DataFrame.union, failing_rows))
    else:
        gold.drop(FAILING_ROWS)
    gold.commit(failed_tests=failed_test_names, **notes)


def failed_tests(gold: TableStore) -> list[str]:
    """Return the names of this version's failed data tests. See ``FAILING_ROWS`` for the rows."""
    return gold.notes["failed_tests"]


def read_daily_with_ranks(gold: TableStore) -> DataFrame:
    """Read the daily fact with an ``is_latest`` flag, and ranks on each subnet's latest row."""
    daily = gold.read(DAILY)
    rank_columns = ("dereg_risk_rank", "active_subnets")
    latest = gold.read(LATEST).select(
        "netuid", F.col("as_of_date").alias("latest_date"), *rank_columns
    )
    is_latest = F.col("as_of_date").eqNullSafe(F.col("latest_date"))
    return daily.join(latest, "netuid").select(
        *daily.columns,
        is_latest.alias("is_latest"),
        *[F.when(is_latest, F.col(name)).alias(name) for name in rank_columns],
    )


def create_gold_views(gold: TableStore) -> None:
    """Register this gold version as the temporary views ``subnet_daily`` and ``subnet_latest``."""
    for table in (DAILY, LATEST):
        gold.read(table).createOrReplaceTempView(f"subnet_{table.name}")
