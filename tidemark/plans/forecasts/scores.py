"""Forecast evaluation metrics. All are computed exactly and are null where undefined."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import join_salted
from tidemark.operators.order_statistics import average_ranks
from tidemark.operators.ranges import with_running_totals
from tidemark.session import run_concurrently


def evaluate_return_forecasts(
    forecasts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Evaluate ``predicted_return`` against non-null ``actual_return``, overall or per group.

    Returns the mean absolute error (MAE), the MAE of a baseline that always predicts 0, and
    Spearman's rank correlation.
    """
    actual = F.col("actual_return")
    predicted = F.col("predicted_return")
    labeled = forecasts.where(actual.isNotNull())
    actual_ranks, predicted_ranks = run_concurrently(
        forecasts.sparkSession,
        lambda: average_ranks(labeled, "actual_return", group_cols, "actual_rank"),
        lambda: average_ranks(
            labeled, "predicted_return", group_cols, "predicted_rank"
        ),
    )
    # Salt the joins to handle skew: most rows may share a zero return or a constant prediction.
    salt_source = F.struct(*forecasts.columns)
    for value_col, ranks in (
        ("actual_return", actual_ranks),
        ("predicted_return", predicted_ranks),
    ):
        labeled = join_salted(
            labeled, ranks.drop("copies"), [*group_cols, value_col], ranks, salt_source
        )
    return labeled.groupBy(*group_cols).agg(
        F.count("*").alias("scored_rows"),
        F.avg(F.abs(predicted - actual)).alias("mean_error"),
        F.avg(F.abs(actual)).alias("mean_error_of_zero"),
        _safe_corr("actual_rank", "predicted_rank").alias("rank_correlation"),
    )


def evaluate_drop_forecasts(forecasts: DataFrame) -> DataFrame:
    """Evaluate ``drop_probability`` on rows with a non-null ``dropped`` label.

    ROC AUC is the probability that a positive row (a drop) scores higher than a negative row,
    with ties counting as half.
    """
    dropped = F.col("dropped")
    positives = F.col("drops")
    negatives = F.col("others")
    label_counts = (
        forecasts.where(dropped.isNotNull())
        .groupBy("drop_probability")
        .agg(F.count_if(dropped).alias("drops"), F.count_if(~dropped).alias("others"))
    )
    row_count = F.sum(positives + negatives)
    share_below = F.try_divide(
        F.col("others_so_far") - negatives / 2, F.col("others_in_all")
    )
    return with_running_totals(label_counts, ["drop_probability"], sums=["others"]).agg(
        F.zeroifnull(row_count).alias("scored_rows"),
        (F.sum(positives) / row_count).alias("share_dropped"),
        (F.sum(F.col("drop_probability") * (positives + negatives)) / row_count).alias(
            "mean_probability"
        ),
        F.try_divide(F.sum(positives * share_below), F.sum(positives)).alias(
            "area_under_roc"
        ),
    )


def _safe_corr(left: str, right: str) -> Column:
    """Return the Pearson correlation, or null if a column is constant (where ``corr`` raises)."""
    return F.try_divide(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )
