"""Backtest the models on out-of-sample dates.

The feature table is scanned several times, so materialize it before passing it in.
"""

import datetime as dt
import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans.forecasts import models, scores
from tidemark.plans.forecasts.features import filter_labeled_before
from tidemark.plans.gold.rollups import SUBNET_DAY_KEY
from tidemark.session import run_concurrently
from tidemark.sources.store import Table, TableStore

log = logging.getLogger(__name__)

PREDICTIONS = Table("predictions")
SCORES = Table("scores")


def backtest_return_model(
    features: DataFrame, root: str, holdout_start: dt.date
) -> TableStore:
    """Fit the return model on rows labeled before ``holdout_start`` and predict the holdout set.

    The model, its ``PREDICTIONS`` and their ``SCORES`` are published under ``root``.
    """
    model = models.fit_return_model(filter_labeled_before(features, holdout_start))
    holdout = features.where(F.col("as_of_date") >= holdout_start)
    store = TableStore(features.sparkSession, root)
    model.save(store)
    store.replace(PREDICTIONS, _forecast_returns(holdout, model))
    return _commit_scores(
        store, scores.evaluate_return_forecasts(store.read(PREDICTIONS))
    )


def backtest_drop_model(
    features: DataFrame, root: str, holdout_start: dt.date
) -> TableStore:
    """Backtest the price-drop model using the same procedure as :func:`backtest_return_model`."""
    model = models.fit_drop_model(filter_labeled_before(features, holdout_start))
    holdout = features.where(F.col("as_of_date") >= holdout_start)
    forecasts = holdout.select(
        *SUBNET_DAY_KEY, "dropped", models.drop_probability(model)
    )
    store = TableStore(features.sparkSession, root)
    model.save(store)
    store.replace(PREDICTIONS, forecasts)
    return _commit_scores(
        store, scores.evaluate_drop_forecasts(store.read(PREDICTIONS))
    )


def walk_forward(features: DataFrame, root: str, first_month: dt.date) -> TableStore:
    """Run monthly walk-forward validation from ``first_month`` with an expanding training window.

    ``PREDICTIONS`` and their monthly ``SCORES`` are published under ``root``.
    """
    spark = features.sparkSession
    first_month = first_month.replace(day=1)
    date = F.col("as_of_date")
    months = (
        features.where(date >= first_month).select(F.trunc(date, "month")).distinct()
    )
    fold_starts = sorted(month for (month,) in months.collect()) or [first_month]

    def forecast_month(fold_start: dt.date) -> DataFrame:
        model = models.fit_return_model(filter_labeled_before(features, fold_start))
        holdout = features.where(
            date.between(fold_start, F.last_day(F.lit(fold_start)))
        )
        return _forecast_returns(holdout, model).select(
            *SUBNET_DAY_KEY,
            F.lit(fold_start).alias("fold_start"),
            F.lit(model.train_rows).cast("bigint").alias("train_rows"),
            "actual_return",
            "predicted_return",
        )

    folds = run_concurrently(
        spark, *[partial(forecast_month, start) for start in fold_starts]
    )
    store = TableStore(spark, root)
    store.replace(PREDICTIONS, reduce(DataFrame.union, folds))
    return _commit_scores(
        store, scores.evaluate_return_forecasts(store.read(PREDICTIONS), ["fold_start"])
    )


def compute_feature_importance(
    features: DataFrame, holdout_start: dt.date
) -> DataFrame:
    """Compute the return model's feature importance on rows from ``holdout_start`` onward.

    ``weight`` is the feature's coefficient, ``importance`` its share of the total absolute
    contribution to the scores, and ``error_increase`` the rise in mean absolute error when it is
    ablated. The model is additive, so a single scan covers all features.
    """
    model = models.fit_return_model(filter_labeled_before(features, holdout_start))
    terms = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(weight).alias("weight"),
            model.term(name).alias("term"),
        )
        for name, weight in model.weights.items()
    ]

    def mean_abs_error(log_return: Column) -> Column:
        return F.avg(F.abs(F.expm1(log_return) - F.col("target_return")))

    score, term = F.col("score"), F.col("term")
    # Unpartitioned windows are safe here: there is only one row per feature.
    rank_window = Window.orderBy(F.desc("effect"), "feature")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        features.where(F.col("as_of_date") >= holdout_start)
        .withColumn("score", model.score())
        .select(score, "target_return", F.inline(F.array(*terms)))
        .groupBy("feature", "weight")
        .agg(
            F.avg(F.abs(term)).alias("effect"),
            (mean_abs_error(score - term) - mean_abs_error(score)).alias(
                "error_increase"
            ),
        )
        .select(
            F.row_number().over(rank_window).cast("bigint").alias("position"),
            "feature",
            "weight",
            F.try_divide("effect", F.sum("effect").over(total_window)).alias(
                "importance"
            ),
            "error_increase",
        )
    )


def _forecast_returns(features: DataFrame, model: models.Model) -> DataFrame:
    actual = F.col("target_return").alias("actual_return")
    return features.select(*SUBNET_DAY_KEY, actual, models.predicted_return(model))


def _commit_scores(store: TableStore, metrics: DataFrame) -> TableStore:
    """Commit the metrics (one row per model) along with any pending writes, and log them."""
    for row in store.publish(SCORES, metrics).collect():
        log.info("Held-out scores: %s", row.asDict())
    return store
