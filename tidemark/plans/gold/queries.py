"""Entry points for gold jobs and their individual steps, run on the tables in ``data_dir``."""

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key
from tidemark.plans.bronze.compaction import compact_bronze
from tidemark.plans.bronze.queries import CUTOFF_MONTH
from tidemark.plans.gold import backfill, build, incremental, publication, rollups
from tidemark.plans.gold.build import DAILY, LATEST, TEST_RESULTS
from tidemark.plans.gold.rollups import SUBNET_DAY_KEY
from tidemark.settings import DEFAULT_METRICS, MetricSettings
from tidemark.sources.bronze import read_bronze, read_bronze_table
from tidemark.sources.scratch import materialize, new_workspace_path
from tidemark.sources.tables import (
    STORED_LOAD_ORDER,
    read_history,
    read_table,
    read_tables,
    table_path,
)

BACKFILL_FIRST = dt.date(2026, 4, 1)
BACKFILL_LAST = dt.date(2026, 4, 15)
VERSION_DAYS = (dt.date(2026, 3, 1), dt.date(2026, 4, 1), dt.date(2026, 5, 1))


def pool_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last pool snapshot per subnet and day."""
    return rollups.daily_closes_with_counts(
        read_table(spark, data_dir, "pool_snapshots")
    )


def flow_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum flows per subnet and day, including duplicates, as the daily fact does."""
    totals = rollups.daily_flows(read_table(spark, data_dir, "flow_records"))
    return totals.withColumnRenamed("as_of_date", "flow_date")


def flow_daily_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum flows per subnet and day after deduplicating reruns and overlapping fetches."""
    totals = rollups.deduplicated_daily_flows(
        read_table(spark, data_dir, "flow_records")
    )
    return totals.withColumnRenamed("as_of_date", "flow_date")


def subnet_current_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subnet's latest attributes and the time it was first fetched."""
    return latest_per_key(
        read_table(spark, data_dir, "subnet_snapshots"),
        ["netuid"],
        ["fetched_at", *STORED_LOAD_ORDER],
        first_fetched_at=F.min("fetched_at"),
    ).drop(*STORED_LOAD_ORDER)


def subnet_daily_metrics(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_METRICS
) -> DataFrame:
    """Build, validate and write the daily fact from the stored history, and return it."""
    history = read_history(spark, data_dir)
    return build.publish_daily(
        history, new_workspace_path(spark, "gold"), settings
    ).read(DAILY)


def subnet_latest_ranked(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_METRICS
) -> DataFrame:
    """Build, validate and write the latest table from the stored history, and return it."""
    history = read_history(spark, data_dir)
    return build.publish_latest(
        history, new_workspace_path(spark, "gold"), settings
    ).read(LATEST)


def gold_build(
    spark: SparkSession, data_dir: str, settings: MetricSettings = DEFAULT_METRICS
) -> DataFrame:
    """Build gold from all bronze JSON, and return the daily fact with its latest rows ranked."""
    bronze_root = table_path(data_dir, "bronze_files")
    gold = build.build_gold(
        spark, bronze_root, new_workspace_path(spark, "gold"), settings
    )
    return build.read_daily_with_ranks(gold)


def gold_build_from_archive(
    spark: SparkSession, data_dir: str, cutoff_month: dt.date = CUTOFF_MONTH
) -> DataFrame:
    """Compact old bronze files, then build the same gold from the archive and uncompacted JSON."""
    workspace = new_workspace_path(spark, "lake")
    bronze_root = table_path(data_dir, "bronze_files")
    archive = compact_bronze(
        read_bronze(spark, bronze_root), f"{workspace}/archive", cutoff_month
    )
    gold = build.build_gold(
        spark, bronze_root, f"{workspace}/gold", archive_root=archive.root
    )
    return build.read_daily_with_ranks(gold)


def gold_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from all bronze JSON, and return the results of its data tests."""
    bronze_root = table_path(data_dir, "bronze_files")
    return build.build_gold(spark, bronze_root, new_workspace_path(spark, "gold")).read(
        TEST_RESULTS
    )


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize gold from the stored history, merge bronze into it, and flag the new rows."""
    gold_root = new_workspace_path(spark, "gold")
    before = incremental.initialize_gold(read_history(spark, data_dir), gold_root)
    after = incremental.merge_bronze(read_bronze_table(spark, data_dir), gold_root)
    return incremental.read_daily_with_new_flag(before, after)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold to fixed paths before and after a merge, and return the totals for each."""
    workspace = new_workspace_path(spark, "lake")
    gold_root = f"{workspace}/gold"
    output_dir = f"{workspace}/published"

    def publish_and_summarize(publication_id: int) -> DataFrame:
        publication.publish_at_fixed_paths(spark, gold_root, output_dir)
        totals = publication.compute_published_totals(spark, output_dir)
        return materialize(
            totals.select(
                F.lit(publication_id).cast("bigint").alias("publication"), "*"
            )
        )

    incremental.initialize_gold(read_history(spark, data_dir), gold_root)
    initial_totals = publish_and_summarize(1)
    incremental.merge_bronze(read_bronze_table(spark, data_dir), gold_root)
    return initial_totals.union(publish_and_summarize(2))


def gold_rebuild_range(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = BACKFILL_FIRST,
    last: dt.date = BACKFILL_LAST,
) -> DataFrame:
    """Write the daily fact, backfill it from ``first`` to ``last``, and return that date range."""
    history = read_history(spark, data_dir)
    gold_root = new_workspace_path(spark, "gold")
    build.publish_daily(history, gold_root)
    gold = backfill.rebuild_range(history, gold_root, first, last)
    return gold.read(DAILY).where(F.col("as_of_date").between(first, last))


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subnet days added or affected by late-arriving data, with initial and final values."""
    return backfill.find_restatements(
        *read_tables(spark, data_dir, "pool_snapshots", "flow_records")
    )


def gold_time_travel(
    spark: SparkSession, data_dir: str, known_on: Sequence[dt.date] = VERSION_DAYS
) -> DataFrame:
    """Store the latest table as of each ``known_on`` day, and read each version back."""
    root = new_workspace_path(spark, "versions")
    backfill.store_latest_versions(read_history(spark, data_dir), root, known_on)
    versions = (backfill.read_latest_as_of(spark, root, day) for day in known_on)
    return reduce(DataFrame.union, versions).select(
        "known_on",
        *SUBNET_DAY_KEY,
        "subnet_name",
        "emission_share",
        "alpha_price_tao",
        "net_flow_tao",
        "price_7d_pct",
        "flow_zscore",
        "dereg_risk_rank",
        "active_subnets",
    )
