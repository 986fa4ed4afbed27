"""Data quality checks on the history tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.quality import completeness, values
from tidemark.sources.tables import HISTORY_TABLES, read_table, read_tables


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in snapshot dates, which make a subnet's row-based windows span extra days."""
    return completeness.find_snapshot_gaps(
        read_table(spark, data_dir, "pool_snapshots")
    )


def subnet_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which subnets have stale or missing pool, flow or attribute data."""
    return completeness.check_freshness(*read_tables(spark, data_dir, *HISTORY_TABLES))


def fact_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per date, flows without a snapshot and snapshots without flow or attributes."""
    return completeness.compute_join_coverage(
        *read_tables(spark, data_dir, *HISTORY_TABLES)
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of delays, in days, between event date and fetch date."""
    pools, flows = read_tables(spark, data_dir, "pool_snapshots", "flow_records")
    return completeness.compute_arrival_lateness(pools, flows)


def staging_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate natural keys, distinguishing harmless duplicates from conflicting rows."""
    return values.find_key_conflicts(*read_tables(spark, data_dir, *HISTORY_TABLES))


def value_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values outside their documented range, and net flows that don't reconcile."""
    return values.find_range_violations(*read_tables(spark, data_dir, *HISTORY_TABLES))


def unit_scale_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots whose amounts arrived in whole units and were incorrectly divided by 1e9."""
    return values.find_misscaled_amounts(read_table(spark, data_dir, "pool_snapshots"))
