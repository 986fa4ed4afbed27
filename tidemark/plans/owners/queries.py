"""Owner analyses over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.owners import holdings, sales, wallets
from tidemark.sources.tables import read_table, read_tables

_TRANSFER_TABLES = ("transfers", "exchange_wallets", "subnet_snapshots")


def emission_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate emission and market cap by subnet owner wallet."""
    pools, snapshots = read_tables(
        spark, data_dir, "pool_snapshots", "subnet_snapshots"
    )
    return holdings.aggregate_emission_by_owner(pools, snapshots)


def alert_owner_sell(
    spark: SparkSession, data_dir: str, threshold_tao: float = sales.LARGE_AMOUNT_TAO
) -> DataFrame:
    """Find the days on which a subnet's owner moved more than ``threshold_tao`` to exchanges."""
    return sales.find_owner_sales(
        *read_tables(spark, data_dir, *_TRANSFER_TABLES), threshold_tao
    )


def owner_sell_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner sale's share of the prior pool reserve and its one-week price change."""
    pools = read_table(spark, data_dir, "pool_snapshots")
    return sales.compute_price_impact(alert_owner_sell(spark, data_dir), pools)


def owner_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of large-transfer hops from each subnet owner to an exchange."""
    return wallets.trace_funds(*read_tables(spark, data_dir, *_TRANSFER_TABLES))


def owner_wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subnets whose owners are connected by large transfers."""
    return wallets.cluster_wallets(*read_tables(spark, data_dir, *_TRANSFER_TABLES))
