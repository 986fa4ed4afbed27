"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.gold.rollups import PRICE, day_of, latest_snapshots
from tidemark.sources.scratch import materialize, scratch_scope
from tidemark.sources.store import Table, TableStore

DAILY_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
ACTIVE_WINDOW_DAYS = (1, 7, 30)

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_PERCENTILE_STEPS = 200
# HLL sketches with 2**14 buckets use at most 16 KB and have a standard error below 1%.
_SKETCH_BITS = 14


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("as_of_date").agg(
        F.sum("snapshots").alias("snapshots"),
        F.hll_union_agg("subnets").alias("subnets"),
    )


ACTIVITY_SKETCHES = Table("activity_sketches", combine=_merge_sketches)


def daily_price_quantiles(pools: DataFrame) -> DataFrame:
    """Return exact min and max prices and approximate quantiles over each date's snapshots."""
    quantiles = F.percentile_approx(
        PRICE, list(DAILY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        pools.where(F.col(PRICE).isNotNull())
        .groupBy(day_of("snapshot_at"))
        .agg(
            F.count("*").alias("prices"),
            F.min(PRICE).alias("min_price"),
            F.max(PRICE).alias("max_price"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DAILY_QUANTILES)
            ],
        )
    )


def estimate_price_percentiles(pools: DataFrame) -> DataFrame:
    """For each subnet, estimate the fraction of subnets with a lower latest price, to within 0.01.

    Each price is compared with one small array of quantiles, which avoids a global sort.
    """
    prices = materialize(latest_snapshots(pools, PRICE).select("netuid", PRICE))
    midpoints = [(step + 0.5) / _PERCENTILE_STEPS for step in range(_PERCENTILE_STEPS)]
    quantiles = prices.agg(
        F.percentile_approx(PRICE, midpoints, _QUANTILE_ACCURACY)
    ).scalar()
    price = F.col(PRICE)
    percentile = (
        F.size(F.filter("cuts", lambda quantile: quantile < price)) / _PERCENTILE_STEPS
    )
    return prices.withColumn("cuts", quantiles).select(
        "netuid", price, F.when(price.isNotNull(), percentile).alias("percentile")
    )


def update_activity_sketches(pools: DataFrame, root: str) -> DataFrame:
    """Merge new snapshots into the stored daily active-subnet sketches and return the full table.

    Batches are identified by a checksum of their record IDs, so rerunning the last one is a no-op.
    """
    store = TableStore(pools.sparkSession, root)
    with scratch_scope():
        sketches = materialize(
            pools.groupBy(day_of("snapshot_at")).agg(
                F.count("*").alias("snapshots"),
                F.hll_sketch_agg("netuid", _SKETCH_BITS).alias("subnets"),
                F.sum(F.xxhash64("record_id").cast("decimal(20,0)")).alias("checksum"),
            )
        )
        checksum = str(sketches.agg(F.sum("checksum")).first()[0])
        if checksum != store.notes.get("last_batch"):
            store.append(ACTIVITY_SKETCHES, sketches)
            store.commit(last_batch=checksum)
    return store.read(ACTIVITY_SKETCHES)


def active_subnets(sketches: DataFrame) -> DataFrame:
    """Estimate distinct subnet counts per day and over trailing windows from daily sketches."""
    day_offset = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVE_WINDOW_DAYS) - 1)))
    )
    window_sketches = {
        f"subnets_{days}d": F.hll_union_agg(F.when(day_offset < days, F.col("subnets")))
        for days in ACTIVE_WINDOW_DAYS
    }
    return (
        exploded.groupBy(F.date_add("as_of_date", day_offset).alias("as_of_date"))
        .agg(
            F.max(F.when(day_offset == 0, F.col("snapshots"))).alias("snapshots"),
            *[
                F.hll_sketch_estimate(sketch).alias(name)
                for name, sketch in window_sketches.items()
            ],
        )
        .where(F.col("snapshots").isNotNull())
    )
