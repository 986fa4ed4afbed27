"""Validator yield history and yield trap detection (high APY paid in a depreciating token)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.metrics import relative_change
from tidemark.operators.joins import join_summary
from tidemark.operators.latest import latest_per_key
from tidemark.plans.gold.rollups import PRICE, SUBNET_DAY_KEY, daily_closes, day_of
from tidemark.settings import WEEK_ROWS
from tidemark.sources.tables import STORED_LOAD_ORDER

HIGH_APY = 1.0

_FETCH_ORDER = ("fetched_at", *STORED_LOAD_ORDER)


def build_yield_history(yields: DataFrame) -> DataFrame:
    """Aggregate total stake, stake-weighted APY and the highest-APY validator per subnet and day.

    Uses each validator's latest listing of the day, which is usable if it has an APY and stake > 0.
    """
    listings = latest_per_key(
        yields.withColumn("as_of_date", day_of("fetched_at")),
        [*SUBNET_DAY_KEY, "validator_hotkey"],
        _FETCH_ORDER,
    )
    apy = F.col("apy")
    is_usable = apy.isNotNull() & (F.col("stake_alpha") > 0)
    stake = F.when(is_usable, F.col("stake_alpha"))
    apy_sort_key = F.when(is_usable, F.struct(-apy, "validator_hotkey"))
    return listings.groupBy(*SUBNET_DAY_KEY).agg(
        F.count("*").alias("validators"),
        F.count(stake).alias("usable_validators"),
        F.sum(stake).alias("stake_alpha"),
        (F.sum(stake * apy) / F.sum(stake)).alias("weighted_apy"),
        F.max(F.when(is_usable, apy)).alias("best_apy"),
        F.min(apy_sort_key)["validator_hotkey"].alias("best_hotkey"),
    )


def find_yield_traps(
    yields: DataFrame, pools: DataFrame, min_apy: float = HIGH_APY
) -> DataFrame:
    """Find validators with current APY >= ``min_apy`` on subnets with a negative weekly return.

    Only listings from the subnet's latest yield fetch date count as current.
    """
    yields = yields.withColumn("yield_date", F.col("fetched_at").cast("date"))
    latest_listings = latest_per_key(
        yields, ["netuid", "validator_hotkey"], _FETCH_ORDER
    )
    max_dates = yields.groupBy("netuid").agg(F.max("yield_date").alias("yield_date"))
    negative_returns = _latest_weekly_returns(pools).where(F.col("price_7d_pct") < 0)
    high_yields = latest_listings.where(F.col("apy") >= min_apy)
    traps = join_summary(
        high_yields,
        negative_returns.join(max_dates, "netuid"),
        ["netuid", "yield_date"],
    )
    listing_columns = ["netuid", "validator_hotkey", "apy", "stake_alpha", "yield_date"]
    return traps.select(*listing_columns, "as_of_date", "price_7d_pct")


def _latest_weekly_returns(pools: DataFrame) -> DataFrame:
    date_desc_window = Window.partitionBy("netuid").orderBy(F.desc("as_of_date"))
    prior_week_price = F.lead(PRICE, WEEK_ROWS).over(date_desc_window)
    return (
        daily_closes(pools, PRICE)
        .withColumn("price_7d_pct", relative_change(F.col(PRICE), prior_week_price))
        .withColumn("age", F.row_number().over(date_desc_window))
        .where(F.col("age") == 1)
        .select(*SUBNET_DAY_KEY, "price_7d_pct")
    )
