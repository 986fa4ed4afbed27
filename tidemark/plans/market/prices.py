"""Price and flow time series: daily OHLC candles, calendar-day metrics and network totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.metrics import absorption_ratio, relative_change, zscore
from tidemark.functions.times import epoch_micros
from tidemark.plans.gold.rollups import (
    PRICE,
    SUBNET_DAY_KEY,
    flatten_daily_closes,
    combine_days,
    build_daily_partials,
)
from tidemark.settings import DEFAULT_METRICS, MetricSettings

_SECOND_MICROS = 1_000_000
_DAY_MICROS = 86_400 * _SECOND_MICROS


def build_daily_candles(pools: DataFrame) -> DataFrame:
    """Return open, high, low, close and time-weighted price per subnet and day.

    A tick is the last loaded snapshot for a timestamp, if its price is positive. Each price applies
    until the next tick, or midnight for the day's last tick. Pre-aggregating by second bounds both
    windows' partitions: at most 1,000,000 rows per second and 86,400 rows per day.
    """
    next_tick_at = F.lead("first_at", 1, _DAY_MICROS).over(
        Window.partitionBy(*SUBNET_DAY_KEY).orderBy("second")
    )
    weighted_close = F.col("close_price") * (next_tick_at - F.col("last_at"))
    high = F.max("high_price")
    low = F.min("low_price")
    twap = F.sum("area") / (_DAY_MICROS - F.min("first_at"))
    return (
        _aggregate_ticks_by_second(pools)
        .withColumn("area", F.zeroifnull("area") + weighted_close)
        .groupBy(*SUBNET_DAY_KEY)
        .agg(
            F.min_by("open_price", "second").alias("open_price"),
            high.alias("high_price"),
            low.alias("low_price"),
            F.max_by("close_price", "second").alias("close_price"),
            # Clamp to [low, high]: rounding error can push the mean of equal prices out of range.
            F.least(F.greatest(twap, low), high).alias("time_weighted_price"),
            F.sum("ticks").alias("ticks"),
        )
    )


def compute_calendar_metrics(
    pools: DataFrame, flows: DataFrame, settings: MetricSettings = DEFAULT_METRICS
) -> DataFrame:
    """Compute returns and the flow z-score over calendar days, so gaps don't extend the lookback.

    Flows on days without a snapshot count towards the baseline but produce no output row.
    """
    date_window = Window.partitionBy("netuid").orderBy(F.unix_date("as_of_date"))
    baseline_window = date_window.rangeBetween(-settings.zscore_window, -1)
    price = F.col(f"close.{PRICE}")
    net_flow = F.col("net_flow_tao")
    returns = [
        relative_change(
            price, F.max(price).over(date_window.rangeBetween(-days, -days))
        ).alias(name)
        for name, days in (("return_7d", 7), ("return_30d", 30))
    ]
    return (
        combine_days(build_daily_partials(pools, flows, [PRICE]))
        .select(
            *SUBNET_DAY_KEY,
            price,
            net_flow,
            *returns,
            F.count(net_flow).over(baseline_window).alias("baseline_days"),
            zscore(net_flow, baseline_window).alias("flow_zscore"),
            F.col("close").isNotNull().alias("has_close"),
        )
        .where("has_close")
        .drop("has_close")
    )


def compute_network_totals(
    pools: DataFrame, flows: DataFrame, settings: MetricSettings = DEFAULT_METRICS
) -> DataFrame:
    """Aggregate daily totals over the subnets with a close on that date, without forward fill."""
    columns = [PRICE, "market_cap_tao", "tao_reserve", "fear_greed"]
    absorption = absorption_ratio(settings)
    return (
        flatten_daily_closes(combine_days(build_daily_partials(pools, flows, columns)))
        .groupBy("as_of_date")
        .agg(
            F.count("*").alias("subnets"),
            F.sum("market_cap_tao").alias("total_mcap_tao"),
            F.sum("tao_reserve").alias("total_reserve_tao"),
            F.sum("net_flow_tao").alias("net_flow_tao"),
            F.avg("fear_greed").alias("mean_fear_greed"),
            F.count_if(absorption > 1).alias("absorbing"),
            F.count_if(absorption < 0).alias("exiting"),
        )
    )


def _aggregate_ticks_by_second(pools: DataFrame) -> DataFrame:
    """Aggregate ticks by second. ``area`` sums price times microseconds up to the last tick."""
    tick_at, price = F.col("at"), F.col("price")
    ticks = (
        pools.groupBy("netuid", "snapshot_at")
        .agg(F.max_by(PRICE, "record_id").alias("price"))
        .where(price > 0)
        .withColumn("as_of_date", F.col("snapshot_at").cast("date"))
        .withColumn(
            "at", F.pmod(epoch_micros(F.col("snapshot_at")), F.lit(_DAY_MICROS))
        )
        .withColumn("second", F.floor(tick_at / _SECOND_MICROS))
    )
    next_tick_at = F.lead(tick_at).over(
        Window.partitionBy(*SUBNET_DAY_KEY, "second").orderBy(tick_at)
    )
    return (
        ticks.withColumn("area", price * (next_tick_at - tick_at))
        .groupBy(*SUBNET_DAY_KEY, "second")
        .agg(
            F.min_by(price, tick_at).alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            F.max_by(price, tick_at).alias("close_price"),
            F.min(tick_at).alias("first_at"),
            F.max(tick_at).alias("last_at"),
            F.sum("area").alias("area"),
            F.count("*").alias("ticks"),
        )
    )
