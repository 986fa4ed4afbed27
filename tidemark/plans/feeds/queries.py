"""Feed jobs over the tables in ``data_dir``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.feeds import alerts, history
from tidemark.plans.staging.models import FEED_ENDPOINTS
from tidemark.sources.bronze import read_bronze
from tidemark.sources.scratch import new_workspace_path
from tidemark.sources.tables import table_path


def feed_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bronze feed files into the history tables and return daily totals per table."""
    root = new_workspace_path(spark, "feeds")
    history.initialize_feed_tables(history.read_feeds(spark, data_dir), root)
    bronze_dfs = [
        read_bronze(spark, path, FEED_ENDPOINTS) for path in _bronze_roots(data_dir)
    ]
    return history.compute_daily_totals(
        history.merge_feeds(reduce(DataFrame.union, bronze_dfs), root)
    )


def feed_alert_run(
    spark: SparkSession,
    data_dir: str,
    thresholds: alerts.FeedThresholds = alerts.FeedThresholds(),
) -> DataFrame:
    """Write yield trap, owner sale and deregistration alerts to an outbox and return them."""
    outbox_root = new_workspace_path(spark, "outbox")
    return alerts.raise_feed_alerts(
        spark, data_dir, _bronze_roots(data_dir), outbox_root, thresholds
    )


def _bronze_roots(data_dir: str) -> list[str]:
    return [
        table_path(data_dir, name) for name in ("bronze_files", "bronze_feed_files")
    ]
