"""Feed alert job for yield traps, owner sales and deregistration risk."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.wording import (
    grouped_whole,
    subnet_display_name,
    subnet_message,
)
from tidemark.operators.joins import join_summary
from tidemark.operators.ranking import with_rank
from tidemark.plans.alerts.outbox import write_digest, write_messages
from tidemark.plans.alerts.yields import HIGH_APY, find_yield_traps
from tidemark.plans.feeds.history import Feeds, read_feeds, get_staged_feeds
from tidemark.plans.gold.rollups import latest_fetched_records, latest_snapshots
from tidemark.plans.market.dereg import feed_rank
from tidemark.plans.owners.sales import LARGE_AMOUNT_TAO, find_owner_sales
from tidemark.plans.staging.merging import with_earliest_load_order
from tidemark.plans.staging.models import FEED_MODELS, POOLS, SUBNETS
from tidemark.plans.staging.stage import STAGED_LOAD_ORDER, first_deliveries, stage_once
from tidemark.session import run_concurrently
from tidemark.settings import DEFAULT_THRESHOLDS
from tidemark.sources.bronze import read_bronze
from tidemark.sources.scratch import scratch_scope
from tidemark.sources.tables import read_tables

_MODELS = (*FEED_MODELS, POOLS, SUBNETS)
_FINDING_COLUMNS = ("netuid", "subject", "finding_date", "value")


@dataclass(frozen=True)
class FeedThresholds:
    """Thresholds for the three feed alert rules.

    Attributes:
        min_apy: minimum APY flagged as a yield trap when the token price falls; 1.0 is 100%.
        sale_tao: amount that an owner's daily exchange deposits must exceed to trigger an alert.
        dereg_within: maximum rank flagged as a deregistration risk.
    """

    min_apy: float = HIGH_APY
    sale_tao: float = LARGE_AMOUNT_TAO
    dereg_within: int = DEFAULT_THRESHOLDS.dereg_within


@scratch_scope()
def raise_feed_alerts(
    spark: SparkSession,
    data_dir: str,
    bronze_roots: Sequence[str],
    outbox_root: str,
    thresholds: FeedThresholds = FeedThresholds(),
) -> DataFrame:
    """Evaluate the alert rules on stored history and all bronze files, and return the messages.

    Overwrites the outbox table, bulleted list and digest, so reruns do not create duplicates.
    Staged records with a null timestamp are dropped.
    """
    endpoints = [model.endpoint_name for model in _MODELS]
    bronze = reduce(
        DataFrame.union, [read_bronze(spark, root, endpoints) for root in bronze_roots]
    )
    staged = stage_once(bronze, _MODELS)
    stored_feeds = read_feeds(spark, data_dir)
    staged_feeds = get_staged_feeds(staged)
    feeds = Feeds(
        _union_stored_and_staged(stored_feeds.yields, staged_feeds.yields),
        _union_stored_and_staged(stored_feeds.standings, staged_feeds.standings),
        first_deliveries(stored_feeds.transfers.unionByName(staged_feeds.transfers)),
    )
    pools, attributes, exchanges = read_tables(
        spark, data_dir, "pool_snapshots", "subnet_snapshots", "exchange_wallets"
    )
    pools = _union_stored_and_staged(
        with_earliest_load_order(pools),
        staged.records(POOLS).dropna(subset="snapshot_at"),
    )
    staged_attributes = staged.records(SUBNETS).dropna(subset="fetched_at")
    attributes = _union_stored_and_staged(
        with_earliest_load_order(attributes), staged_attributes
    )

    messages = build_feed_messages(feeds, pools, attributes, exchanges, thresholds)
    alerts = write_messages(messages, outbox_root)
    write_digest(alerts, outbox_root)
    return alerts


def build_feed_messages(
    feeds: Feeds,
    pools: DataFrame,
    attributes: DataFrame,
    exchanges: DataFrame,
    thresholds: FeedThresholds = FeedThresholds(),
) -> DataFrame:
    """Build one alert message per finding, ranked by rule and then by urgency."""
    yield_traps = find_yield_traps(feeds.yields, pools, thresholds.min_apy)
    owner_sales, dereg_ranks = run_concurrently(
        pools.sparkSession,
        lambda: find_owner_sales(
            feeds.transfers, exchanges, attributes, thresholds.sale_tao
        ),
        lambda: feed_rank(pools, feeds.standings, thresholds.dereg_within),
    )
    dereg_risks = dereg_ranks.where("at_risk").join(latest_snapshots(pools), "netuid")
    rank = F.coalesce("feed_rank", "proxy_rank").cast("double")
    value = F.col("value")
    rule_findings = [
        _format_findings(
            yield_traps.select("netuid", "validator_hotkey", "yield_date", "apy"),
            "yield_trap",
            -value,
            "yield trap: validator %s on %s advertises %s%% APY in a falling token",
            value * 100,
        ),
        _format_findings(
            owner_sales.select("netuid", "owner_coldkey", "sell_date", "amount_tao"),
            "owner_sell",
            -value,
            "owner sell: wallet %s on %s sent %s TAO to exchanges",
            value,
        ),
        _format_findings(
            dereg_risks.select("netuid", "source", "as_of_date", rank),
            "dereg_feed",
            value,
            "dereg feed: at risk by %s on %s, rank #%s",
            value,
        ),
    ]
    indexed_findings = [
        df.withColumn("rule_order", F.lit(index))
        for index, df in enumerate(rule_findings)
    ]
    subnet_names = latest_fetched_records(attributes, "subnet_name")
    enriched = join_summary(
        reduce(DataFrame.union, indexed_findings), subnet_names, ["netuid"], "left"
    )
    sort_cols = [
        F.col(name)
        for name in ("rule_order", "urgency", "netuid", "finding_date", "subject")
    ]
    return with_rank(enriched, sort_cols, rank="position").select(
        "position",
        "rule",
        *_FINDING_COLUMNS,
        subnet_display_name().alias("name"),
        subnet_message(F.col("statement")).alias("message"),
    )


def _union_stored_and_staged(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Union stored and staged rows, with load order as ``record_id`` to break timestamp ties."""
    combined = stored.unionByName(staged, allowMissingColumns=True)
    return combined.withColumn("record_id", F.struct(*STAGED_LOAD_ORDER)).drop(
        *STAGED_LOAD_ORDER
    )


def _format_findings(
    findings: DataFrame,
    rule: str,
    urgency: Column,
    template: str,
    display_value: Column,
) -> DataFrame:
    date = F.col("finding_date").cast("string")
    return findings.toDF(*_FINDING_COLUMNS).withColumns(
        {
            "rule": F.lit(rule),
            "urgency": F.round(urgency, 9),
            "statement": F.format_string(
                template, "subject", date, grouped_whole(display_value)
            ),
        }
    )
