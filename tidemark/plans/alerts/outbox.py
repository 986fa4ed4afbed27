"""The alert job. It writes messages to an outbox and leaves delivery to downstream consumers."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.packing import POSITIONS_PER_BLOCK, with_chunk_number
from tidemark.plans.alerts.rules import build_alert_messages
from tidemark.plans.gold.build import DAILY, LATEST
from tidemark.settings import DEFAULT_THRESHOLDS, AlertThresholds
from tidemark.sources.store import Table, TableStore

log = logging.getLogger(__name__)

ALERTS = Table("alerts")
BULLETIN = Table("bulletin", file_format="text")
DIGEST = Table("digest", sort_by=("chunk_no",), file_format="json")

# Fixed message text, and the number of characters that safely fit in one chat message.
NO_ALERTS_MESSAGE = "No alerts today."
DIGEST_HEADER = "🚨 **Subnet alerts**"
CHUNK_CAPACITY = 1900


class UnreadableGoldError(RuntimeError):
    """The daily fact table is missing or corrupt, so the latest table can't be trusted either."""


def raise_alerts(
    spark: SparkSession,
    gold_root: str,
    outbox_root: str,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Evaluate the rules on the published gold tables, then write and return the alert messages.

    Raises:
        UnreadableGoldError: if the daily fact table can't be read.
    """
    gold_store = TableStore(spark, gold_root)
    try:
        log.info("The daily fact has %d rows", gold_store.read(DAILY).count())
    except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
        raise UnreadableGoldError(
            f"The daily fact under {gold_root} can't be read"
        ) from error
    return write_messages(
        build_alert_messages(gold_store.read(LATEST), thresholds), outbox_root
    )


def write_messages(messages_df: DataFrame, outbox_root: str) -> DataFrame:
    """Overwrite the outbox with numbered messages as a table and a text list. Return the table."""
    spark = messages_df.sparkSession
    outbox = TableStore.blank(spark, outbox_root)
    outbox.replace(ALERTS, messages_df)
    alerts_df = outbox.read(ALERTS)
    if alerts_df.isEmpty():
        outbox.publish(
            BULLETIN, spark.range(1).select(F.lit(NO_ALERTS_MESSAGE).alias("value"))
        )
    else:
        outbox.publish(
            BULLETIN,
            alerts_df.orderBy("position").select(_format_bullet().alias("value")),
        )
    return alerts_df


def write_digest(alerts_df: DataFrame, outbox_root: str) -> DataFrame:
    """Write the digest chunks to the outbox as JSON Lines, in order, and return them."""
    return TableStore(alerts_df.sparkSession, outbox_root).publish(
        DIGEST, build_digest_chunks(alerts_df)
    )


def build_digest_chunks(
    alerts_df: DataFrame,
    capacity: int = CHUNK_CAPACITY,
    messages_per_block: int = POSITIONS_PER_BLOCK,
) -> DataFrame:
    """Pack the bulleted messages, line by line and in order, into chunks that fit a chat message.

    Lines are never split. The header is prepended to the first chunk and does not count towards
    its capacity or ``line_count``.
    """
    # Part 0 of the first message is the header, which has zero width.
    header = F.when(F.col("position") == 1, DIGEST_HEADER)
    parts = F.array_prepend(F.split(_format_bullet(), "\n"), header)
    is_message_line = F.col("part") > 0
    lines_df = (
        alerts_df.select("position", F.posexplode(parts).alias("part", "text"))
        .where(F.col("text").isNotNull())
        .withColumn("text", F.concat("text", F.lit("\n")))
        .withColumn("width", F.when(is_message_line, F.length("text")).otherwise(0))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "part", "text")))
    return (
        with_chunk_number(lines_df, capacity, messages_per_block)
        .groupBy("chunk_no")
        .agg(
            F.count_if(is_message_line).alias("line_count"),
            F.array_join(sorted_lines["text"], "").alias("content"),
        )
    )


def _format_bullet() -> Column:
    return F.concat(F.lit("- "), "message")
