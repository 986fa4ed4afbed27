"""Owner sales: TAO that a wallet sends to exchanges while it owns a subnet."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.metrics import relative_change
from tidemark.functions.times import midnight
from tidemark.operators.joins import join_as_of, join_summary
from tidemark.operators.ranges import with_running_totals
from tidemark.plans.gold.rollups import PRICE, daily_closes
from tidemark.plans.market.attributes import attribute_versions
from tidemark.session import run_concurrently
from tidemark.settings import RAO_PER_TAO
from tidemark.sources.scratch import materialize

LARGE_AMOUNT_TAO = 100
IMPACT_DAYS = 7

_WALLET_DAY_KEY = ["owner_coldkey", "sell_date"]
_SALE_KEY = ["netuid", *_WALLET_DAY_KEY]


def tao_to_rao(amount_tao: float) -> int:
    """Convert TAO to rao, so that amounts are compared as exact integers."""
    return int(Decimal(str(amount_tao)) * RAO_PER_TAO)


def find_owner_sales(
    transfers: DataFrame,
    exchanges: DataFrame,
    attributes: DataFrame,
    threshold_tao: float = LARGE_AMOUNT_TAO,
) -> DataFrame:
    """Find the days on which a subnet's owner deposited more than ``threshold_tao`` at exchanges.

    A deposit is attributed to every subnet its sender owns at the time of the transfer. One wallet
    may have many deposits and many subnets, so a direct join could explode the row count. Instead,
    the start and end of each ownership interval are unioned with the wallet's deposits for the day,
    and the interval total is the difference between the running totals at those boundaries.
    """
    threshold_rao = tao_to_rao(threshold_tao)
    deposits, ownership = run_concurrently(
        transfers.sparkSession,
        lambda: materialize(_get_exchange_deposits(transfers, exchanges)),
        lambda: attribute_versions(attributes, ["owner_coldkey"]),
    )
    candidate_days = (
        deposits.groupBy(*_WALLET_DAY_KEY)
        # The size of the collected set is bounded by the number of exchange wallets.
        .agg(
            F.sum("amount").alias("total"), F.collect_set("receiver").alias("receivers")
        ).where(F.col("total") > threshold_rao)
    )
    return (
        _sum_deposits_by_interval(
            deposits, _build_ownership_boundaries(ownership, candidate_days)
        )
        .groupBy(*_SALE_KEY)
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("deposits").alias("deposits"),
            F.size(F.collect_set("receiver")).cast("bigint").alias("receivers"),
            F.min("first_at").alias("first_at"),
        )
        .where(F.col("amount") > threshold_rao)
        .withColumn("amount", F.col("amount").cast("double") / RAO_PER_TAO)
        .withColumnRenamed("amount", "amount_tao")
    )


def compute_price_impact(
    sales: DataFrame, pools: DataFrame, days: int = IMPACT_DAYS
) -> DataFrame:
    """Compare the last close before each sale with the first close at least ``days`` after it.

    Only closes with a positive price are used. The as-of joins have no maximum time gap.
    """
    closes = daily_closes(pools, PRICE, "tao_reserve").where(F.col(PRICE) > 0)
    before = closes.withColumnsRenamed(
        {"as_of_date": "before_date", PRICE: "price_before"}
    )
    after = closes.withColumnsRenamed(
        {"as_of_date": "after_date", PRICE: "price_after"}
    )

    sales = sales.select(*_SALE_KEY, "amount_tao")
    sales = join_as_of(
        sales, before, "netuid", F.date_sub("sell_date", 1), F.col("before_date")
    )
    sales = join_as_of(
        sales,
        after.drop("tao_reserve"),
        "netuid",
        F.date_add("sell_date", days),
        F.col("after_date"),
        forward=True,
    )
    return sales.withColumns(
        {
            "price_change": relative_change(
                F.col("price_after"), F.col("price_before")
            ),
            "share_of_reserve": F.try_divide("amount_tao", "tao_reserve"),
        }
    ).drop("tao_reserve")


def _get_exchange_deposits(transfers: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Return deduplicated transfers to exchanges, with decimal amounts so sums don't overflow."""
    return (
        transfers.where((F.col("amount_rao") > 0) & F.col("from_coldkey").isNotNull())
        .join(exchanges, F.col("to_coldkey") == F.col("coldkey"), "left_semi")
        .select(
            "transfer_id", "transferred_at", "from_coldkey", "to_coldkey", "amount_rao"
        )
        .distinct()
        .select(
            "transfer_id",
            F.col("from_coldkey").alias("owner_coldkey"),
            F.col("transferred_at").cast("date").alias("sell_date"),
            F.col("to_coldkey").alias("receiver"),
            F.col("transferred_at").alias("at"),
            F.col("amount_rao").cast("decimal(19,0)").alias("amount"),
        )
    )


def _build_ownership_boundaries(
    ownership: DataFrame, wallet_days: DataFrame
) -> DataFrame:
    """Emit start (+1) and end (-1) rows per ownership interval, candidate day and receiver."""
    start = F.greatest("valid_from", midnight(F.col("sell_date")))
    end = F.least("valid_to", midnight(F.date_add("sell_date", 1)))
    boundaries = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("sign")),
        F.struct(end.alias("at"), F.lit(-1).alias("sign")),
    )
    # Bin intervals by month to limit the range join, and cap them at the last candidate day.
    last_day = F.least(
        F.col("valid_to").cast("date"), wallet_days.agg(F.max("sell_date")).scalar()
    )
    ownership_months = (
        ownership.withColumns(
            {"first": F.trunc("valid_from", "month"), "last": last_day}
        )
        .where(F.col("first") <= F.col("last"))
        .withColumn(
            "month", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
        )
    )
    wallet_days = wallet_days.withColumn("month", F.trunc("sell_date", "month"))
    return (
        join_summary(ownership_months, wallet_days, ["owner_coldkey", "month"])
        .where(start < end)
        .withColumn("receiver", F.explode("receivers"))
        .select(*_SALE_KEY, "version", "receiver", F.inline(boundaries))
    )


def _sum_deposits_by_interval(deposits: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Sum deposits per interval: the reverse running total at its start minus that at its end."""
    sign = F.col("sign")
    deposits = deposits.withColumns({"deposits": F.lit(1), "first_at": F.col("at")})
    # Sort by descending time. On ties, boundaries sort after deposits, so their totals include them.
    reverse_totals = with_running_totals(
        deposits.unionByName(boundaries, allowMissingColumns=True),
        [F.desc("at"), F.asc_nulls_first("netuid"), "transfer_id"],
        sums=["amount", "deposits"],
        minima=["first_at"],
        within=[*_WALLET_DAY_KEY, "receiver"],
    )
    return (
        reverse_totals.where(sign.isNotNull())
        .groupBy(*_SALE_KEY, "receiver", "version")
        .agg(
            F.sum(sign * F.col("amount_so_far")).alias("amount"),
            F.sum(sign * F.col("deposits_so_far")).alias("deposits"),
            F.min("first_at_so_far").alias("first_at"),
        )
        .where(F.col("deposits") > 0)
    )
