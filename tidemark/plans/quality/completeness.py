"""Completeness checks: snapshot gaps, stale subnets, join coverage and late-arriving data."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans.gold.fact import subnet_date_window
from tidemark.plans.gold.rollups import SUBNET_DAY_KEY, daily_flows, day_of

STALE_AFTER_DAYS = 7


def find_snapshot_gaps(pools: DataFrame) -> DataFrame:
    """Find the gaps between each subnet's consecutive snapshot dates.

    ``outage_days`` counts the days in a gap on which no subnet has a snapshot.
    """
    days = pools.select("netuid", day_of("snapshot_at"))
    # The array has one entry per observed date, so it doesn't grow with the number of subnets.
    network_days = days.agg(F.sort_array(F.collect_set("as_of_date"))).scalar()
    previous = F.col("before")
    current = F.col("as_of_date")
    missing_days = F.datediff(current, previous).cast("bigint") - 1
    non_outage_days = (
        F.array_position("seen", current) - F.array_position("seen", previous) - 1
    )
    return (
        days.distinct()
        .withColumn("before", F.lag(current).over(subnet_date_window()))
        .where(missing_days > 0)
        .withColumn("seen", network_days)
        .select(
            "netuid",
            F.date_add(previous, 1).alias("gap_start"),
            F.date_sub(current, 1).alias("gap_end"),
            missing_days.alias("missing_days"),
            (missing_days - non_outage_days).alias("outage_days"),
        )
    )


def check_freshness(
    pools: DataFrame,
    flows: DataFrame,
    attributes: DataFrame,
    stale_after: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Return each subnet's latest date in each table, with its first failing check as ``status``.

    Staleness is relative to the latest snapshot across all subnets, not to wall-clock time.
    """
    sources = {
        "last_pool_date": (pools, "snapshot_at"),
        "last_flow_date": (flows, "flow_at"),
        "last_attributes_date": (attributes, "fetched_at"),
    }
    last_dates = [
        records.groupBy("netuid").agg(F.max(time_column).cast("date").alias(name))
        for name, (records, time_column) in sources.items()
    ]
    latest_date = pools.agg(F.max("snapshot_at").cast("date")).scalar()
    status = (
        F.when(F.col("last_pool_date").isNull(), "no_pool")
        .when(F.col("days_behind") > stale_after, "stale")
        .when(F.col("last_flow_date").isNull(), "no_flow")
        .when(F.col("last_attributes_date").isNull(), "no_attributes")
        .otherwise("ok")
    )
    return (
        reduce(lambda left, right: left.join(right, "netuid", "full"), last_dates)
        .withColumn(
            "days_behind", F.datediff(latest_date, "last_pool_date").cast("bigint")
        )
        .withColumn("status", status)
    )


def compute_join_coverage(
    pools: DataFrame, flows: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Count, per date, flows dropped from the daily fact and rows missing flows or attributes."""
    pool_days = pools.select(
        "netuid", day_of("snapshot_at"), F.lit(True).alias("pool")
    ).distinct()
    attribute_keys = attributes.select(
        "netuid", F.lit(True).alias("described")
    ).distinct()
    has_pool = F.col("pool").isNotNull()
    has_flow = F.col("records").isNotNull()
    return (
        pool_days.join(daily_flows(flows), SUBNET_DAY_KEY, "full")
        .join(attribute_keys, "netuid", "left")
        .groupBy("as_of_date")
        .agg(
            F.count_if(has_pool).alias("pool_days"),
            F.count_if(has_flow).alias("flow_days"),
            F.count_if(has_pool & has_flow).alias("matched"),
            F.count_if(~has_flow).alias("without_flow"),
            F.count_if(~has_pool).alias("orphan_flows"),
            F.sum(F.when(~has_pool, F.col("net_flow_tao"))).alias(
                "orphan_net_flow_tao"
            ),
            F.count_if(has_pool & F.col("described").isNull()).alias(
                "without_attributes"
            ),
        )
    )


def compute_arrival_lateness(pools: DataFrame, flows: DataFrame) -> DataFrame:
    """Count records by days of delay from event date to fetch date, with the cumulative share.

    The delay at which the share approaches 1 is the lookback window an incremental update needs.
    """
    delay_key = ["table_name", "delay_days"]
    delays = _count_by_delay(pools, "pool_snapshots", "snapshot_at").union(
        _count_by_delay(flows, "flow_records", "flow_at")
    )
    window = Window.partitionBy("table_name")
    cum_share = F.sum("records").over(window.orderBy("delay_days")) / F.sum(
        "records"
    ).over(window)
    return (
        delays.groupBy(*delay_key)
        .agg(F.sum("records").alias("records"), F.count("*").alias("subnet_days"))
        .withColumn("cumulative_share", cum_share)
    )


def _count_by_delay(records: DataFrame, table_name: str, time_column: str) -> DataFrame:
    """Count a table's distinct records per subnet, date and delay."""
    delay_days = F.datediff(F.to_date("fetched_at"), F.to_date(time_column)).cast(
        "bigint"
    )
    return (
        records.groupBy("netuid", day_of(time_column), delay_days.alias("delay_days"))
        .agg(F.count_distinct("record_id").alias("records"))
        .withColumn("table_name", F.lit(table_name))
    )
