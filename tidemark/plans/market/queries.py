"""Market analytics queries over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.market import attributes, dereg, prices, sketches
from tidemark.sources.scratch import new_workspace_path
from tidemark.sources.tables import read_table, read_tables


def pool_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open, high, low, close and time-weighted price per subnet and day."""
    return prices.build_daily_candles(read_table(spark, data_dir, "pool_snapshots"))


def calendar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and the flow z-score over calendar-day windows."""
    return prices.compute_calendar_metrics(
        *read_tables(spark, data_dir, "pool_snapshots", "flow_records")
    )


def network_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's network-wide summary metrics as a daily time series."""
    return prices.compute_network_totals(
        *read_tables(spark, data_dir, "pool_snapshots", "flow_records")
    )


def subnet_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the version history of each subnet's name, owner and emission flag."""
    snapshots = read_table(spark, data_dir, "subnet_snapshots")
    return attributes.publish_attribute_versions(
        snapshots, new_workspace_path(spark, "attributes")
    )


def daily_attributes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time attributes per subnet and day."""
    pools, snapshots = read_tables(
        spark, data_dir, "pool_snapshots", "subnet_snapshots"
    )
    return attributes.attributes_as_of(pools, snapshots)


def dereg_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subnet's daily deregistration risk rank and the change from its previous rank."""
    return dereg.build_rank_history(read_table(spark, data_dir, "pool_snapshots"))


def dereg_ema_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank deregistration risk by an exponential moving average of the price."""
    return dereg.ema_rank(read_table(spark, data_dir, "pool_snapshots"))


def dereg_feed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank deregistration risk by the network's standings feed, falling back to price."""
    return dereg.feed_rank(
        *read_tables(spark, data_dir, "pool_snapshots", "dereg_standings")
    )


def approx_daily_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily price quantiles to identify the price range at risk of deregistration."""
    return sketches.daily_price_quantiles(read_table(spark, data_dir, "pool_snapshots"))


def approx_active_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HLL sketches and use them to estimate 1-, 7- and 30-day active subnet counts."""
    pools = read_table(spark, data_dir, "pool_snapshots")
    daily_sketches = sketches.update_activity_sketches(
        pools, new_workspace_path(spark, "activity")
    )
    return sketches.active_subnets(daily_sketches)


def approx_dereg_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subnet's price percentile rank without a global sort."""
    return sketches.estimate_price_percentiles(
        read_table(spark, data_dir, "pool_snapshots")
    )
