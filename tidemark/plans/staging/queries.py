"""Staging queries over the bronze files in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.staging.models import (
    FLOWS,
    POOLS,
    STANDINGS,
    SUBNETS,
    TRANSFERS,
    YIELDS,
)
from tidemark.plans.staging.stage import (
    first_deliveries,
    compute_null_rates,
    stage,
    stage_as_view,
)
from tidemark.sources.bronze import read_bronze_table


def stage_pool_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pool envelopes into typed snapshots, also as view ``staged_pool_snapshots``."""
    return stage_as_view(read_bronze_table(spark, data_dir), POOLS)


def stage_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse flow envelopes into typed rows and register the ``staged_flow_records`` view."""
    return stage_as_view(read_bronze_table(spark, data_dir), FLOWS)


def stage_subnet_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse subnet envelopes into attributes and register the ``staged_subnet_snapshots`` view."""
    return stage_as_view(read_bronze_table(spark, data_dir), SUBNETS)


def stage_dereg_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse deregistration standings and register the ``staged_dereg_standings`` view."""
    return stage_as_view(read_bronze_table(spark, data_dir), STANDINGS)


def stage_validator_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse yield envelopes into typed rows and register the ``staged_validator_yields`` view."""
    return stage_as_view(
        read_bronze_table(spark, data_dir, "bronze_feed_files"), YIELDS
    )


def stage_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate transfers and register the ``staged_transfers`` view."""
    staged = stage(read_bronze_table(spark, data_dir, "bronze_feed_files"), TRANSFERS)
    transfers = first_deliveries(staged).select(
        *TRANSFERS.columns, "fetched_at", "object_key", "position", "deliveries"
    )
    transfers.createOrReplaceTempView(TRANSFERS.view_name)
    return transfers


def staging_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift masked by staging by flagging spikes in a measure's daily null rate."""
    return compute_null_rates(read_bronze_table(spark, data_dir))
