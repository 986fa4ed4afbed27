"""Current subnet ownership and per-owner aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.gold.rollups import latest_fetched_records, latest_snapshots
from tidemark.settings import TAO_EMISSION_PER_DAY
from tidemark.sources.scratch import materialize


def get_current_owners(attributes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the owner and ``extra_columns`` of each subnet's latest record, dropping null owners."""
    latest_attributes = latest_fetched_records(
        attributes, "owner_coldkey", *extra_columns
    )
    return latest_attributes.where(F.col("owner_coldkey").isNotNull())


def aggregate_emission_by_owner(pools: DataFrame, attributes: DataFrame) -> DataFrame:
    """Aggregate emission and market cap by owner, over the subnets that have a pool."""
    share = F.col("emission_share")
    owner_totals = materialize(
        latest_snapshots(pools, "market_cap_tao")
        .join(get_current_owners(attributes, "emission_share"), "netuid")
        .groupBy("owner_coldkey")
        .agg(
            F.count("*").alias("subnets"),
            F.sum(share).alias("emission_share"),
            F.sum("market_cap_tao").alias("market_cap_tao"),
            F.min_by("netuid", F.struct(share.isNull(), -share, "netuid")).alias(
                "top_netuid"
            ),
        )
    )
    return owner_totals.select(
        "owner_coldkey",
        "subnets",
        share,
        (share * TAO_EMISSION_PER_DAY).alias("emission_tao"),
        "market_cap_tao",
        F.try_divide(share, owner_totals.agg(F.sum(share)).scalar()).alias(
            "share_of_owned"
        ),
        "top_netuid",
    )
