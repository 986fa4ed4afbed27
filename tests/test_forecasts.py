"""Tests for the forecast models: holdout accuracy, look-ahead leakage and evaluation metrics."""

import datetime as dt
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.rows import at, append_rows, flow, pool
from tidemark.plans.forecasts import backtests, behaviour, models, queries, scores, sql
from tidemark.plans.forecasts.backtests import PREDICTIONS, SCORES
from tidemark.plans.forecasts.features import FEATURES, build_lag_features
from tidemark.plans.forecasts.queries import FIRST_FOLD, HOLDOUT_FROM
from tidemark.plans.forecasts.scoring import FORECASTS, score_latest
from tidemark.plans.gold.fact import load_price_metrics
from tidemark.sources.scratch import materialize
from tidemark.sources.store import TableStore


@pytest.fixture(scope="module")
def daily(spark, sample_dir):
    return materialize(load_price_metrics(spark, sample_dir))


@pytest.fixture(scope="module")
def features(daily):
    return materialize(build_lag_features(daily))


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic data where netuid sets trend and volatility, and flows signal the trend."""
    rng, pools, flows = Random(6), [], []
    for netuid in range(60):
        trend, volatility = [
            (-0.04, 0.005),
            (-0.01, 0.03),
            (0.01, 0.005),
            (0.04, 0.03),
        ][netuid % 4]
        price = 1.0
        for day in range(-40, 60):
            price *= 1 + rng.gauss(trend, volatility)
            observed_price = rng.choices([price, None, 0.0, -1.0], [60, 1, 1, 1])[0]
            net_flow = rng.choices(
                [rng.gauss(trend, 0.01) * price * 3e5, None], [9, 1]
            )[0]
            pools += [pool(netuid, at(day), observed_price)] * rng.choices(
                [1, 0, 2], [40, 1, 1]
            )[0]
            flows.append(flow(netuid, at(day), net_flow))
    data_dir = tmp_path_factory.mktemp("planted")
    append_rows(data_dir, "pool_snapshots", pools)
    append_rows(data_dir, "flow_records", flows)
    return str(data_dir)


def assert_forecast_quality(forecasts, metrics):
    """Assert that return forecasts meet the accuracy thresholds and match the reported metrics."""
    assert np.isfinite(forecasts.predicted_return).all()
    scored = forecasts.dropna()
    correlation = scored.predicted_return.rank().corr(scored.actual_return.rank())
    mae = (scored.predicted_return - scored.actual_return).abs().mean()
    assert len(scored) >= 1000
    assert correlation >= 0.2
    assert mae < scored.actual_return.abs().mean()
    assert (metrics.rank_correlation, metrics.mean_error) == pytest.approx(
        (correlation, mae)
    )


def test_return_model_beats_zero_baseline_and_is_persisted(
    features, sample_dir, tmp_path
):
    store = backtests.backtest_return_model(features, str(tmp_path), HOLDOUT_FROM)
    forecasts = store.read(PREDICTIONS)
    assert_forecast_quality(forecasts.toPandas(), store.read(SCORES).first())

    targets_sql = f"""SELECT netuid, as_of_date, target_return AS actual_return
        FROM ({sql.LAG_FEATURES}) WHERE as_of_date >= DATE '{HOLDOUT_FROM}'"""
    assert_matches_sql(forecasts.drop("predicted_return"), targets_sql, sample_dir)
    loaded_model = models.Model.load(TableStore(store.spark, store.root))
    holdout = features.where(F.col("as_of_date") >= HOLDOUT_FROM)
    rescored = holdout.select(models.predicted_return(loaded_model))
    assert_same_rows(rescored, forecasts.select("predicted_return"))


def test_drop_model_meets_auc_threshold_and_is_calibrated(features, tmp_path):
    store = backtests.backtest_drop_model(features, str(tmp_path), HOLDOUT_FROM)
    forecasts = store.read(PREDICTIONS).toPandas()
    assert forecasts.drop_probability.between(0, 1).all()

    labelled = forecasts.dropna().astype({"dropped": bool})
    probs = labelled.drop_probability.to_numpy()
    pairwise_signs = np.sign(
        np.subtract.outer(probs[labelled.dropped], probs[~labelled.dropped])
    )
    auc = (pairwise_signs.mean() + 1) / 2
    assert auc >= 0.6
    assert store.read(SCORES).first().area_under_roc == pytest.approx(auc)
    assert probs.mean() == pytest.approx(labelled.dropped.mean(), abs=0.1)


def test_walk_forward_trains_each_fold_on_prior_data(features, sample_dir, tmp_path):
    store = backtests.walk_forward(features, str(tmp_path), dt.date(2026, 1, 1))
    metrics_by_fold = {row.fold_start: row for row in store.read(SCORES).collect()}
    folds = dict(list(store.read(PREDICTIONS).toPandas().groupby("fold_start")))
    _, target_dates = run_sql(
        f"SELECT target_date FROM ({sql.LAG_FEATURES}) WHERE target_return IS NOT NULL",
        sample_dir,
    )

    assert sum(map(len, folds.values())) == features.count()
    for start, fold in folds.items():
        assert set(fold.train_rows) == {sum(date < start for (date,) in target_dates)}
    assert set(folds[dt.date(2026, 1, 1)].predicted_return) == {0.0}
    for start in (FIRST_FOLD, dt.date(2026, 4, 1)):
        assert_forecast_quality(folds[start], metrics_by_fold[start])


@pytest.mark.parametrize(
    "backtest", [backtests.backtest_return_model, backtests.backtest_drop_model]
)
def test_forecasts_have_no_look_ahead_leakage(daily, features, tmp_path, backtest):
    up_to_cutoff = F.col("as_of_date") <= HOLDOUT_FROM
    label_columns = ("actual_return", "dropped")
    features_at_cutoff = materialize(build_lag_features(daily.where(up_to_cutoff)))
    with_future, without_future = (
        backtest(df, str(tmp_path), HOLDOUT_FROM).read(PREDICTIONS).drop(*label_columns)
        for df in (features, features_at_cutoff)
    )
    assert not without_future.isEmpty()
    assert_same_rows(without_future, with_future.where(up_to_cutoff))


@pytest.mark.parametrize(
    "query",
    [queries.ml_return_forecast, queries.ml_walk_forward, queries.ml_daily_scoring],
)
def test_forecasts_recover_synthetic_trends(spark, planted_dir, query):
    forecasts = query(spark, planted_dir).toPandas()
    mean_by_group = forecasts.groupby(forecasts.netuid % 4).predicted_return.mean()
    weekly_returns = [(1 + trend) ** 7 - 1 for trend in (-0.04, -0.01, 0.01, 0.04)]
    assert list(mean_by_group) == pytest.approx(weekly_returns, abs=0.06)


def test_classifier_predicts_synthetic_drops(spark, planted_dir):
    forecasts = queries.ml_price_drop_classifier(spark, planted_dir).toPandas().dropna()
    assert ((forecasts.drop_probability > 0.5) == forecasts.dropped).mean() > 0.9


def test_segments_match_synthetic_groups(spark, planted_dir):
    segments = queries.subnet_segments(spark, planted_dir).select("netuid", "segment")
    assert_same_rows(segments, [(netuid, netuid % 4) for netuid in range(60)])


def test_feature_importance_identifies_the_only_predictive_feature(features):
    synthetic = features.withColumn("target_return", F.tanh("absorption_lag7") / 10)
    report = (
        backtests.compute_feature_importance(synthetic, HOLDOUT_FROM)
        .orderBy("position")
        .collect()
    )
    assert {row.feature for row in report} == set(FEATURES)
    assert report[0].feature == "absorption_lag7"
    assert report[0].importance > 0.8
    assert report[0].error_increase > 10 * abs(report[1].error_increase)
    assert sum(row.importance for row in report) == pytest.approx(1)


def test_daily_scoring_reuses_model_for_a_week(spark, daily, tmp_path):
    def score_and_get_fit_date(today):
        daily_to_date = daily.where(F.col("as_of_date") <= today)
        forecasts = score_latest(daily_to_date, str(tmp_path)).collect()
        assert len(forecasts) == daily_to_date.select("netuid").distinct().count()
        return forecasts[0].model_fitted_on

    monday, sunday, next_monday = (
        HOLDOUT_FROM + dt.timedelta(days=days) for days in (0, 6, 7)
    )
    days = (monday, sunday, sunday, next_monday)
    assert [score_and_get_fit_date(day) for day in days] == [
        monday,
        monday,
        monday,
        next_monday,
    ]
    stored = TableStore(spark, str(tmp_path)).read(FORECASTS).where("netuid = 7")
    assert_same_rows(stored.select("scored_on"), [(monday,), (sunday,), (next_monday,)])


def test_segments_are_compact_and_ordered_by_mean_return(daily, sample_dir):
    segments = behaviour.segments(daily)
    assert_matches_sql(segments.drop("segment"), sql.SUBNET_FEATURES, sample_dir)

    subnets = segments.toPandas()
    segment_features = subnets[list(behaviour.SEGMENT_FEATURES)]
    scaled = (segment_features - segment_features.mean()) / segment_features.std(ddof=0)
    centroids = scaled.groupby(subnets.segment).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(scaled)), subnets.segment]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.mean_return.is_monotonic_increasing
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.7 * (scaled.to_numpy() ** 2).sum()


def test_metrics_count_ties_as_half_and_are_null_when_undefined(spark, many_partitions):
    drop_forecasts = spark.createDataFrame(
        [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (None, 1.0)],
        "dropped boolean, drop_probability double",
    )
    assert scores.evaluate_drop_forecasts(drop_forecasts).first() == (
        4,
        0.5,
        0.5,
        0.875,
    )
    assert (
        scores.evaluate_drop_forecasts(drop_forecasts.where("dropped"))
        .first()
        .area_under_roc
        is None
    )
    columns = ["actual_return", "predicted_return"]
    constant_forecasts = spark.createDataFrame([(1.0, 0.0), (-3.0, 0.0)], columns)
    assert scores.evaluate_return_forecasts(constant_forecasts).first() == (
        2,
        2.0,
        2.0,
        None,
    )


def test_rank_correlation_is_exact_with_many_ties(spark, many_partitions):
    forecasts = spark.range(24_000).selectExpr(
        "id",
        "id % 2 AS fold",
        "if(id % 3 = 0, 0, sin(id)) AS actual_return",
        "if(id % 5 < 2, 0.25, sin(id) + cos(7 * id)) AS predicted_return",
    )
    metrics_by_fold = {
        row.fold: row
        for row in scores.evaluate_return_forecasts(forecasts, ["fold"]).collect()
    }
    for fold, rows in forecasts.toPandas().groupby("fold"):
        correlation = rows.predicted_return.rank().corr(rows.actual_return.rank())
        assert metrics_by_fold[fold].scored_rows == len(rows)
        assert metrics_by_fold[fold].rank_correlation == pytest.approx(correlation)


@pytest.mark.parametrize("dropped", [False, True])
def test_models_fit_single_row_with_null_features(spark, dropped):
    train_df = spark.range(1).withColumns(
        dict.fromkeys(FEATURES, F.lit(None).cast("double"))
        | {"target_return": F.lit(0.25), "dropped": F.lit(dropped)}
    )
    predictions = train_df.select(
        models.predicted_return(models.fit_return_model(train_df)),
        models.drop_probability(models.fit_drop_model(train_df)),
    )
    assert tuple(predictions.first()) == pytest.approx((0.25, float(dropped)))


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "output"),
    [
        (queries.ml_return_forecast, "predicted_return"),
        (queries.ml_price_drop_classifier, "drop_probability"),
        (queries.ml_walk_forward, "predicted_return"),
        (queries.ml_daily_scoring, "predicted_return"),
        (queries.ml_feature_importance, "importance"),
        (queries.subnet_segments, "segment"),
    ],
)
def test_queries_return_finite_results_on_edge_case_tables(
    spark, request, tables, query, output
):
    values = [
        row[output] for row in query(spark, request.getfixturevalue(tables)).collect()
    ]
    assert bool(values) == (tables != "empty_dir")
    assert np.isfinite(values).all()
