"""Alternative deregistration risk rankings: by historical price, EMA and the standings feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ranking import with_rank
from tidemark.plans.gold.fact import subnet_date_window, with_dereg_rank
from tidemark.plans.gold.rollups import (
    PRICE,
    daily_closes,
    latest_fetched_records,
    latest_snapshots,
)
from tidemark.settings import DEFAULT_THRESHOLDS

EMA_SPAN = 30


def build_rank_history(pools: DataFrame) -> DataFrame:
    """Rank subnets by closing price per date, with the change from each subnet's previous rank."""
    rank = F.col("dereg_risk_rank")
    return (
        with_dereg_rank(daily_closes(pools, PRICE), within=["as_of_date"])
        .withColumnRenamed("active_subnets", "ranked_subnets")
        .withColumn("rank_change", rank - F.lag(rank).over(subnet_date_window()))
    )


def ema_rank(pools: DataFrame, span: int = EMA_SPAN) -> DataFrame:
    """Rank subnets by the exponential moving average (EMA) of their closing prices.

    The EMA is computed over an array with one price per day, so its size is bounded by the number
    of days. EMAs that are equal after rounding to nine decimal places tie.
    """

    def update_ema(acc: Column, close: Column) -> Column:
        return F.coalesce(acc + (close[PRICE] - acc) * 2 / (span + 1), close[PRICE])

    valid_close = F.when(F.col(PRICE).isNotNull(), F.struct("as_of_date", PRICE))
    ema = F.aggregate(
        F.sort_array(F.collect_list(valid_close)),
        F.lit(None).cast("double"),
        update_ema,
    )
    ema_prices = (
        daily_closes(pools, PRICE)
        .groupBy("netuid")
        .agg(F.count(PRICE).alias("closes"), ema.alias("ema_price"))
    )
    return with_rank(
        ema_prices, [F.round("ema_price", 9)], rank="ema_rank", spread_by=["netuid"]
    )


def feed_rank(
    pools: DataFrame,
    standings: DataFrame,
    max_at_risk_rank: int = DEFAULT_THRESHOLDS.dereg_within,
) -> DataFrame:
    """Rank subnets by the network's standings feed, falling back to price if a standing is missing.

    Immune subnets are never at risk and are excluded from the feed ranking.
    """
    latest_standings = latest_fetched_records(standings, "standing", "is_immune")
    source = F.col("source")
    subnets = (
        latest_snapshots(pools, PRICE)
        .join(latest_standings, "netuid", "left")
        .withColumn(
            "source",
            F.when(F.col("is_immune"), "immune")
            .when(F.col("standing").isNotNull(), "feed")
            .otherwise("proxy"),
        )
    )
    ranked = with_rank(
        with_dereg_rank(subnets),
        [F.when(source == "feed", F.col("standing"))],
        rank="standing_rank",
        spread_by=["netuid"],
    )
    rank_in_feed = F.when(source == "feed", F.col("standing_rank"))
    effective_rank = F.coalesce(rank_in_feed, "dereg_risk_rank")
    return ranked.select(
        "netuid",
        F.col("dereg_risk_rank").alias("proxy_rank"),
        "standing",
        "is_immune",
        source,
        rank_in_feed.alias("feed_rank"),
        ((source != "immune") & (effective_rank <= max_at_risk_rank)).alias("at_risk"),
    )
