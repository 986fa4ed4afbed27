"""Subnet behaviour analysis: regression of returns on flows, and peer group clustering."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.metrics import price_return
from tidemark.plans.forecasts.features import daily_return
from tidemark.plans.gold.fact import subnet_date_window
from tidemark.plans.gold.rollups import PRICE
from tidemark.sources.scratch import materialize

MIN_PAIRS = 10
MIN_RETURNS = 30
SEGMENTS = 4
SEGMENT_FEATURES = ("mean_return", "volatility", "mean_absorption")


def fit_flow_regression(daily_fact: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Regress the next calendar day's return on the daily absorption ratio for each subnet.

    Coefficients are null with fewer than ``min_pairs`` observations or constant absorption.
    """
    window = subnet_date_window()
    has_next_day = F.lead("as_of_date").over(window) == F.date_add("as_of_date", 1)
    next_return = price_return(F.lead(PRICE).over(window), F.col(PRICE))
    absorption = F.col("absorption_ratio")
    x = F.col("x")
    y = F.col("y")
    can_fit = (F.count(y) >= min_pairs) & (F.min(x) < F.max(x))
    return (
        daily_fact.withColumn(
            "y", F.when(has_next_day & absorption.isNotNull(), next_return)
        )
        .withColumn("x", F.when(y.isNotNull(), absorption))
        .groupBy("netuid")
        .agg(
            F.count(y).alias("pairs"),
            F.when(can_fit, F.regr_slope(y, x)).alias("slope"),
            F.when(can_fit, F.regr_intercept(y, x)).alias("intercept"),
            F.when(can_fit & (F.min(y) < F.max(y)), F.regr_r2(y, x)).alias("r_squared"),
        )
    )


def traits(daily_fact: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Compute mean return, volatility and mean absorption for subnets with enough history."""
    return (
        daily_fact.withColumn("daily_return", daily_return())
        .groupBy("netuid")
        .agg(
            F.count("daily_return").alias("returns"),
            F.avg("daily_return").alias("mean_return"),
            F.stddev_samp("daily_return").alias("volatility"),
            F.avg("absorption_ratio").alias("mean_absorption"),
        )
        .where((F.col("returns") >= min_returns) & F.col("mean_absorption").isNotNull())
        .drop("returns")
    )


def segments(daily_fact: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Cluster subnets with k-means on their standardised features.

    Segments are numbered by ascending mean return, so that segment IDs stay roughly comparable
    across runs.
    """
    subnets = materialize(traits(daily_fact))
    if subnets.isEmpty():
        return subnets.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        KMeans(k=num_segments, seed=1, maxIter=100, tol=1e-3),
    ]
    pipeline = Pipeline(stages=stages).fit(subnets)
    centroids = pipeline.stages[-1].clusterCenters()
    cluster_order = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][0]
    )
    segment = (F.array_position(F.lit(cluster_order), F.col("prediction")) - 1).cast(
        "int"
    )
    return pipeline.transform(subnets).select(
        *subnets.columns, segment.alias("segment")
    )
