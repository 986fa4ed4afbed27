"""Subnet attribute history. The daily fact table holds only the latest attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import join_as_of
from tidemark.operators.latest import latest_per_key
from tidemark.operators.versions import collapse_to_versions
from tidemark.plans.gold.fact import subnet_date_window
from tidemark.plans.gold.rollups import ATTRIBUTE_COLUMNS, SUBNET_DAY_KEY, day_of
from tidemark.settings import TAO_EMISSION_PER_DAY, WEEK_ROWS
from tidemark.sources.store import Table, TableStore
from tidemark.sources.tables import STORED_LOAD_ORDER

TRACKED_ATTRIBUTES = ("subnet_name", "owner_coldkey", "emission_enabled")
ATTRIBUTE_VERSIONS = Table("attribute_versions")


def attribute_versions(
    attributes: DataFrame, tracked_columns: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Collapse snapshots into SCD Type 2 versions of ``tracked_columns``, with validity periods."""
    observations = latest_per_key(
        attributes.select("netuid", "fetched_at", *STORED_LOAD_ORDER, *tracked_columns),
        ["netuid", "fetched_at"],
        STORED_LOAD_ORDER,
    )
    return collapse_to_versions(observations, "netuid", "fetched_at", tracked_columns)


def publish_attribute_versions(attributes: DataFrame, root: str) -> DataFrame:
    """Publish and return the version history of each subnet's name, owner and emission flag."""
    store = TableStore(attributes.sparkSession, root)
    return store.publish(ATTRIBUTE_VERSIONS, attribute_versions(attributes))


def attributes_as_of(pools: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return end-of-day attributes per subnet, with the point-in-time weekly emission share delta."""
    order_by = ["fetched_at", *STORED_LOAD_ORDER]
    daily_attributes = latest_per_key(
        attributes.select(
            "netuid", day_of("fetched_at"), *ATTRIBUTE_COLUMNS, *order_by
        ),
        SUBNET_DAY_KEY,
        order_by,
    ).select("netuid", *ATTRIBUTE_COLUMNS, F.col("fetched_at").alias("known_at"))
    subnet_days = pools.select("netuid", day_of("snapshot_at")).distinct()

    share = F.col("emission_share")
    joined = join_as_of(
        subnet_days,
        daily_attributes,
        "netuid",
        F.col("as_of_date"),
        F.to_date("known_at"),
    )
    return joined.withColumns(
        {
            "emission_tao": share * TAO_EMISSION_PER_DAY,
            "emission_share_7d_delta": share
            - F.lag(share, WEEK_ROWS).over(subnet_date_window()),
        }
    )
