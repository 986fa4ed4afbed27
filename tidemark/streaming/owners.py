"""Streaming alerts on large transfers from subnet owners to exchanges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.owners.holdings import get_current_owners
from tidemark.plans.owners.sales import LARGE_AMOUNT_TAO, tao_to_rao
from tidemark.settings import RAO_PER_TAO
from tidemark.sources.scratch import materialize
from tidemark.sources.store import TableStore, weekly_table
from tidemark.streaming.job import StreamJob

OWNER_SELL_ALERTS = weekly_table("owner_sell_alerts", "transferred_at", "transfer_id")


def owner_sell_job(
    transfers: DataFrame,
    exchanges: DataFrame,
    attributes: DataFrame,
    threshold_tao: float = LARGE_AMOUNT_TAO,
) -> StreamJob:
    """Build a job that appends owners' large exchange deposits to ``OWNER_SELL_ALERTS``.

    Each deposit yields one row per subnet its sender owns. Owners are resolved once, when the job
    is created. Redelivered transfers do not produce duplicate alerts.
    """
    owners = materialize(get_current_owners(attributes))
    wallets = exchanges.groupBy("coldkey").agg(
        F.min("exchange_name").alias("exchange_name")
    )

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        deposits = batch.join(wallets, "coldkey").distinct()
        if OWNER_SELL_ALERTS in store:
            deposits = materialize(deposits)
            existing = store.read(
                OWNER_SELL_ALERTS, OWNER_SELL_ALERTS.partitions_of(deposits)
            )
            deposits = deposits.join(existing, "transfer_id", "left_anti")
        alerts = deposits.join(owners, "owner_coldkey").select(
            "transfer_id",
            "netuid",
            "owner_coldkey",
            "transferred_at",
            (F.col("amount_rao") / RAO_PER_TAO).alias("amount_tao"),
            "exchange_name",
        )
        store.append(OWNER_SELL_ALERTS, alerts)

    large_transfers = transfers.where(
        F.col("amount_rao") > tao_to_rao(threshold_tao)
    ).select(
        "transfer_id",
        "transferred_at",
        F.col("from_coldkey").alias("owner_coldkey"),
        F.col("to_coldkey").alias("coldkey"),
        "amount_rao",
    )
    return StreamJob(large_transfers, process_batch)
