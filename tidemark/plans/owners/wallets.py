"""Graph analyses of large transfers: shortest paths to exchanges and owner wallet clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.graph import find_connected_components, find_nearest_targets
from tidemark.operators.joins import join_summary
from tidemark.plans.owners.holdings import get_current_owners
from tidemark.plans.owners.sales import LARGE_AMOUNT_TAO, tao_to_rao
from tidemark.sources.scratch import materialize


def trace_funds(
    transfers: DataFrame,
    exchanges: DataFrame,
    attributes: DataFrame,
    threshold_tao: float = LARGE_AMOUNT_TAO,
) -> DataFrame:
    """Compute the minimum number of large-transfer hops from each subnet owner to an exchange.

    This detects owners who sell through intermediary wallets. ``hops`` is null if no path exists.
    """
    targets = exchanges.select(F.col("coldkey").alias("node"))
    paths = find_nearest_targets(
        _large_transfer_edges(transfers, threshold_tao), targets
    )
    return (
        get_current_owners(attributes)
        .join(paths, F.col("owner_coldkey") == F.col("node"), "left")
        .select(
            "netuid", "owner_coldkey", "hops", F.col("goal").alias("exchange_coldkey")
        )
    )


def cluster_wallets(
    transfers: DataFrame,
    exchanges: DataFrame,
    attributes: DataFrame,
    threshold_tao: float = LARGE_AMOUNT_TAO,
) -> DataFrame:
    """Cluster subnets by their owner's connected component in the graph of large transfers.

    Owners in one cluster may be the same seller. Exchanges are excluded because they would connect
    unrelated wallets. The cluster key is the minimum wallet address in the component.
    """
    edges = _large_transfer_edges(transfers, threshold_tao)
    for node_column in ("source", "target"):
        edges = edges.join(
            exchanges, F.col(node_column) == F.col("coldkey"), "left_anti"
        )
    roots = find_connected_components(edges)

    owners = materialize(
        get_current_owners(attributes)
        .join(roots, F.col("owner_coldkey") == F.col("node"), "left")
        .select(
            "netuid",
            "owner_coldkey",
            F.coalesce("root", "owner_coldkey").alias("cluster_key"),
        )
    )
    cluster_sizes = (
        owners.unionByName(
            roots.withColumnRenamed("root", "cluster_key"), allowMissingColumns=True
        )
        .groupBy("cluster_key")
        .agg(
            (1 + F.count("node")).alias("cluster_wallets"),
            F.count("netuid").alias("cluster_subnets"),
        )
    )
    return join_summary(owners, cluster_sizes, ["cluster_key"]).select(
        *owners.columns, "cluster_wallets", "cluster_subnets"
    )


def _large_transfer_edges(transfers: DataFrame, threshold_tao: float) -> DataFrame:
    return transfers.where(F.col("amount_rao") > tao_to_rao(threshold_tao)).select(
        F.col("from_coldkey").alias("source"), F.col("to_coldkey").alias("target")
    )
