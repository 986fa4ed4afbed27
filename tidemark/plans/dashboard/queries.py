"""Dashboard queries over the tables in ``data_dir``.

The export reads the published gold tables. Individual queries build only the gold data they need.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.metrics import absorption_ratio
from tidemark.plans.dashboard import datasets
from tidemark.plans.dashboard.export import MANIFEST, export_dashboard
from tidemark.plans.gold.build import publish_gold
from tidemark.plans.gold.fact import (
    build_daily_fact,
    build_latest_fact,
    build_ranked_latest,
)
from tidemark.plans.gold.rollups import (
    PRICE,
    SUBNET_DAY_KEY,
    daily_flows,
    day_of,
    latest_fetched_records,
    latest_snapshots,
)
from tidemark.sources.scratch import new_workspace_path
from tidemark.sources.tables import read_history, read_tables

TODAY = dt.date(2026, 5, 4)
PAGE_NETUID = 7


def dashboard_export(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Publish the gold tables, export every page's datasets, and return the export manifest."""
    workspace = new_workspace_path(spark, "dashboard")
    gold = publish_gold(read_history(spark, data_dir), f"{workspace}/gold")
    return export_dashboard(spark, gold.root, f"{workspace}/export", today).read(
        MANIFEST
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subnet count, total market cap, total net flow and absorbing subnet count."""
    pools, flows = read_tables(spark, data_dir, "pool_snapshots", "flow_records")
    latest = latest_snapshots(pools, PRICE, "market_cap_tao").join(
        daily_flows(flows), SUBNET_DAY_KEY, "left"
    )
    return datasets.kpis(latest.withColumn("absorption_ratio", absorption_ratio()))


def dashboard_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subnet's latest metrics and display name, ranked by emission share."""
    return datasets.screener(build_ranked_latest(read_history(spark, data_dir)))


def dashboard_flow_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 15 subnets with an anomalous latest net flow, ranked by absolute z-score."""
    return datasets.find_flow_anomalies(
        build_latest_fact(read_history(spark, data_dir))
    )


def dashboard_emission_trend(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return the emission share of the eight largest subnets over the 90 days up to ``today``."""
    pools, snapshots = read_tables(
        spark, data_dir, "pool_snapshots", "subnet_snapshots"
    )
    attributes = latest_fetched_records(snapshots, "subnet_name", "emission_share")
    subnets = pools.select("netuid").distinct().join(attributes, "netuid", "left")
    return datasets.emission_trend(
        pools.select("netuid", day_of("snapshot_at")), subnets, today
    )


def subnet_page_header(
    spark: SparkSession, data_dir: str, netuid: int = PAGE_NETUID
) -> DataFrame:
    """Return one subnet's latest row, reading only prices from other subnets to rank it."""
    is_target = datasets.subnet_filter(netuid)
    history = read_history(spark, data_dir)
    target_price = (
        latest_snapshots(history.pools.where(is_target), PRICE)
        .agg(F.max(PRICE))
        .scalar()
    )
    prices = latest_snapshots(history.pools, PRICE).withColumn(
        "own_price", target_price
    )
    is_cheaper = F.coalesce(F.col(PRICE) < F.col("own_price"), F.col(PRICE).isNotNull())
    risk_rank = prices.agg(
        F.max(F.when(is_target, F.col("netuid"))).alias("netuid"),
        (F.count_if(is_cheaper) + 1).alias("dereg_risk_rank"),
        F.count("*").alias("active_subnets"),
    )
    return build_latest_fact(history.where(is_target)).join(risk_rank, "netuid")


def subnet_page_history(
    spark: SparkSession, data_dir: str, netuid: int = PAGE_NETUID
) -> DataFrame:
    """Return one subnet's full daily history, pushing the filter down to every table scan."""
    subnet_history = read_history(spark, data_dir).where(datasets.subnet_filter(netuid))
    return datasets.build_chart_history(build_daily_fact(subnet_history)).drop("netuid")
