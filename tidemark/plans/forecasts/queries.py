"""Features, models and forecasts over the tables in ``data_dir``."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.forecasts import backtests, behaviour
from tidemark.plans.forecasts.backtests import PREDICTIONS
from tidemark.plans.forecasts.features import publish_features
from tidemark.plans.forecasts.scoring import score_latest
from tidemark.plans.gold.fact import load_price_metrics
from tidemark.sources.scratch import new_workspace_path

HOLDOUT_FROM = dt.date(2026, 4, 6)
FIRST_FOLD = dt.date(2026, 3, 1)


def ml_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return lagged returns, flows and absorption, with the forward return as target."""
    return _build_features(spark, data_dir).drop("dropped")


def ml_return_forecast(
    spark: SparkSession, data_dir: str, holdout_start: dt.date = HOLDOUT_FROM
) -> DataFrame:
    """Fit, evaluate and save the weekly return model, and return its holdout predictions."""
    features = _build_features(spark, data_dir)
    root = new_workspace_path(spark, "return-model")
    return backtests.backtest_return_model(features, root, holdout_start).read(
        PREDICTIONS
    )


def ml_price_drop_classifier(
    spark: SparkSession, data_dir: str, holdout_start: dt.date = HOLDOUT_FROM
) -> DataFrame:
    """Fit, evaluate and save the weekly price-drop model, and return its holdout probabilities."""
    features = _build_features(spark, data_dir)
    root = new_workspace_path(spark, "drop-model")
    return backtests.backtest_drop_model(features, root, holdout_start).read(
        PREDICTIONS
    )


def ml_walk_forward(
    spark: SparkSession, data_dir: str, first_month: dt.date = FIRST_FOLD
) -> DataFrame:
    """Backtest the return model with monthly walk-forward refits and return its predictions."""
    features = _build_features(spark, data_dir)
    root = new_workspace_path(spark, "walk-forward")
    return backtests.walk_forward(features, root, first_month).read(PREDICTIONS)


def ml_feature_importance(
    spark: SparkSession, data_dir: str, holdout_start: dt.date = HOLDOUT_FROM
) -> DataFrame:
    """Rank the return model's flow, price and absorption features by importance."""
    return backtests.compute_feature_importance(
        _build_features(spark, data_dir), holdout_start
    )


def ml_daily_scoring(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Forecast next week's return per subnet with the model under ``root``, refitting if stale."""
    root = root or new_workspace_path(spark, "forecasts")
    return score_latest(load_price_metrics(spark, data_dir), root)


def flow_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the next day's return on the daily absorption ratio for each subnet."""
    return behaviour.fit_flow_regression(load_price_metrics(spark, data_dir))


def subnet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subnets into screener peer groups by mean return, volatility and absorption."""
    return behaviour.segments(load_price_metrics(spark, data_dir))


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_features(
        load_price_metrics(spark, data_dir), new_workspace_path(spark, "features")
    )
