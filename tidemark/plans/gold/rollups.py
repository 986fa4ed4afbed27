"""Aggregate typed records to one row per subnet and day, or per subnet.

These rollups feed all downstream steps. They use partial aggregation before the shuffle, so a
subnet that is polled every block causes no downstream skew: it has at most one row per day, which
makes windows partitioned by subnet safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key
from tidemark.sources.tables import STORED_LOAD_ORDER

SUBNET_DAY_KEY = ["netuid", "as_of_date"]
PRICE = "alpha_price_tao"
POOL_COLUMNS = (
    PRICE,
    "root_prop",
    "fear_greed",
    "tao_reserve",
    "alpha_reserve",
    "market_cap_tao",
    "volume_tao",
)
FLOW_COLUMNS = ("net_flow_tao", "inflow_tao", "outflow_tao")
ATTRIBUTE_COLUMNS = (
    "subnet_name",
    "owner_coldkey",
    "emission_share",
    "emission_enabled",
)


def day_of(time_column: str) -> Column:
    """Return a record's UTC date as ``as_of_date``."""
    return F.col(time_column).cast("date").alias("as_of_date")


def flow_sums() -> list[Column]:
    """Return a sum expression for each flow column. A sum is null if all its inputs are null."""
    return [F.sum(name).alias(name) for name in FLOW_COLUMNS]


def daily_closes(pools: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the last snapshot per subnet and day."""
    order_by = ["snapshot_at", *STORED_LOAD_ORDER]
    snapshots = pools.select("netuid", day_of("snapshot_at"), *order_by, *columns)
    return latest_per_key(snapshots, SUBNET_DAY_KEY, order_by).drop(*order_by)


def latest_snapshots(pools: DataFrame, *columns: str) -> DataFrame:
    """Return the date and ``columns`` from each subnet's latest snapshot."""
    order_by = ["snapshot_at", *STORED_LOAD_ORDER]
    latest = latest_per_key(
        pools.select("netuid", *order_by, *columns), ["netuid"], order_by
    )
    return latest.select("netuid", day_of("snapshot_at"), *columns)


def latest_fetched_records(
    records: DataFrame, *columns: str, load_order: Sequence[str] = STORED_LOAD_ORDER
) -> DataFrame:
    """Return ``columns`` from each subnet's most recently fetched record, including nulls."""
    order_by = ["fetched_at", *load_order]
    latest = latest_per_key(
        records.select("netuid", *order_by, *columns), ["netuid"], order_by
    )
    return latest.drop(*order_by)


def daily_flows(flows: DataFrame) -> DataFrame:
    """Sum flows per subnet and day, including duplicates, with total and non-null record counts."""
    return flows.groupBy("netuid", day_of("flow_at")).agg(
        *flow_sums(),
        F.count("*").alias("records"),
        F.count("net_flow_tao").alias("valued_records"),
    )


def last_pulls(
    flows: DataFrame,
    load_order: Sequence[str] = STORED_LOAD_ORDER,
    **aggregates: Column
) -> DataFrame:
    """Deduplicate flows, keeping the latest fetch and computing ``aggregates`` over all copies."""
    return latest_per_key(
        flows, ["netuid", "flow_at"], ["fetched_at", *load_order], **aggregates
    )


def deduplicated_daily_flows(flows: DataFrame) -> DataFrame:
    """Sum deduplicated flows per subnet and day, and include the net flow before deduplication."""
    deduplicated = last_pulls(
        flows, deliveries=F.count("*"), raw_net_flow_tao=F.sum("net_flow_tao")
    )
    return deduplicated.groupBy("netuid", day_of("flow_at")).agg(
        *flow_sums(),
        F.count("*").alias("kept_records"),
        F.sum(F.col("deliveries") - 1).alias("dropped_records"),
        F.sum("raw_net_flow_tao").alias("raw_net_flow_tao"),
    )


def daily_closes_with_counts(pools: DataFrame) -> DataFrame:
    """Return the full closing snapshot and the snapshot count per subnet and day."""
    snapshots = pools.drop("fetched_at").withColumn("as_of_date", day_of("snapshot_at"))
    # Count separately to keep wide rows out of the extra shuffle that a distinct count requires.
    counts = snapshots.groupBy(*SUBNET_DAY_KEY).agg(
        F.count_distinct("record_id").alias("snapshots")
    )
    closes = latest_per_key(
        snapshots, SUBNET_DAY_KEY, ["snapshot_at", *STORED_LOAD_ORDER]
    )
    return closes.join(counts, SUBNET_DAY_KEY)


def build_daily_partials(
    pools: DataFrame,
    flows: DataFrame,
    pool_columns: Sequence[str] = POOL_COLUMNS,
    load_order: Sequence[str] = STORED_LOAD_ORDER,
) -> DataFrame:
    """Union snapshots and flows into the partial aggregate schema used by :func:`combine_days`.

    Each snapshot becomes a candidate ``close``: a struct that sorts by timestamp and load order.
    Snapshots with a null timestamp get a null date; flows with a null timestamp are dropped.
    """
    close = F.struct("snapshot_at", *load_order, *pool_columns).alias("close")
    dated_flows = flows.where(F.col("flow_at").isNotNull())
    return pools.select("netuid", day_of("snapshot_at"), close).unionByName(
        dated_flows.select("netuid", day_of("flow_at"), *FLOW_COLUMNS),
        allowMissingColumns=True,
    )


def combine_days(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per subnet day, with the latest close and flow totals.

    A single shuffle replaces two aggregations and a join. The output has the same schema as the
    input, so stored results can be merged with later partials.
    """
    return partials.groupBy(*SUBNET_DAY_KEY).agg(
        F.max("close").alias("close"), *flow_sums()
    )


def flatten_daily_closes(days: DataFrame) -> DataFrame:
    """Drop days without a snapshot and flatten the ``close`` struct into columns."""
    return days.where(F.col("close").isNotNull()).select(
        *SUBNET_DAY_KEY, "close.*", *FLOW_COLUMNS
    )
