"""Impact of duplicate records on flow alerts.

The daily fact table sums every flow row, so a record ingested twice looks like a spike.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.metrics import zscore
from tidemark.plans.gold.fact import subnet_date_window
from tidemark.plans.gold.rollups import SUBNET_DAY_KEY, day_of, deduplicated_daily_flows
from tidemark.settings import (
    DEFAULT_METRICS,
    DEFAULT_THRESHOLDS,
    AlertThresholds,
    MetricSettings,
)


def find_alerts_affected_by_duplicates(
    pools_df: DataFrame,
    flows_df: DataFrame,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
    settings: MetricSettings = DEFAULT_METRICS,
) -> DataFrame:
    """Return the subnet days on which deduplication changes whether the flow rule fires.

    ``effect`` is ``spurious`` if the alert fires only because of duplicates, and ``masked`` if
    duplicates suppress it.
    """
    daily_flows_df = deduplicated_daily_flows(flows_df).select(
        *SUBNET_DAY_KEY,
        F.col("raw_net_flow_tao").alias("net_flow_tao"),
        F.col("net_flow_tao").alias("clean_net_flow_tao"),
    )
    baseline_window = subnet_date_window().rowsBetween(-settings.zscore_window, -1)
    fires_on_raw, fires_on_deduped = (
        F.coalesce(F.abs(name) >= thresholds.flow_z, F.lit(False))
        for name in ("flow_zscore", "clean_flow_zscore")
    )
    return (
        pools_df.select("netuid", day_of("snapshot_at"))
        .distinct()
        .join(daily_flows_df, SUBNET_DAY_KEY, "left")
        .withColumns(
            {
                "flow_zscore": zscore(F.col("net_flow_tao"), baseline_window),
                "clean_flow_zscore": zscore(
                    F.col("clean_net_flow_tao"), baseline_window
                ),
            }
        )
        .where(fires_on_raw != fires_on_deduped)
        .withColumn("effect", F.when(fires_on_raw, "spurious").otherwise("masked"))
    )
