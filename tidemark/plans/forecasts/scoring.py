"""Batch scoring after each gold build: forecast next week's returns from the latest subnet rows."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.forecasts.features import build_lag_features
from tidemark.plans.forecasts.models import Model, fit_return_model, predicted_return
from tidemark.plans.gold.fact import subnet_date_window
from tidemark.plans.gold.rollups import SUBNET_DAY_KEY
from tidemark.sources.scratch import materialize, scratch_scope
from tidemark.sources.store import Table, TableStore

log = logging.getLogger(__name__)

FORECASTS = Table("forecasts", {"day": "scored_on"}, ("netuid",))
REFIT_AFTER_DAYS = 7

_EPOCH_DATE = dt.date(1970, 1, 1)


def score_latest(
    daily_fact: DataFrame, root: str, refit_after_days: int = REFIT_AFTER_DAYS
) -> DataFrame:
    """Write and return one forecast per subnet from the daily fact table.

    The model saved under ``root`` is reused until the fact table is ``refit_after_days`` ahead of
    its training data. Forecasts are partitioned by ``scored_on``, the latest date in the fact
    table; a rerun overwrites only that date's partition.
    """
    store = TableStore(daily_fact.sparkSession, root)
    with scratch_scope():
        is_latest = F.lead("as_of_date").over(subnet_date_window()).isNull()
        valid_df = daily_fact.where(F.col("as_of_date").isNotNull())
        features = materialize(
            build_lag_features(valid_df).withColumn("is_latest", is_latest)
        )
        scored_on = features.agg(F.max("as_of_date")).first()[0] or _EPOCH_DATE
        model, fitted_on = _load_or_fit_model(
            store, features, scored_on, refit_after_days
        )
        forecasts = features.where("is_latest").select(
            *SUBNET_DAY_KEY,
            F.lit(scored_on).alias("scored_on"),
            predicted_return(model),
            F.lit(fitted_on).alias("model_fitted_on"),
            F.lit(model.train_rows).cast("bigint").alias("train_rows"),
        )
        partitions = [(scored_on.isoformat(),)]
        store.replace(FORECASTS, forecasts, partitions)
    store.commit(fitted_on=fitted_on.isoformat())
    return store.read(FORECASTS, partitions)


def _load_or_fit_model(
    store: TableStore, features: DataFrame, scored_on: dt.date, refit_after_days: int
) -> tuple[Model, dt.date]:
    """Load the saved model; refit if missing, stale, untrained or newer than ``scored_on``."""
    if "fitted_on" in store.notes:
        fitted_on = dt.date.fromisoformat(store.notes["fitted_on"])
        if 0 <= (scored_on - fitted_on).days < refit_after_days:
            if (saved_model := Model.load(store)).train_rows:
                return saved_model, fitted_on
    model = fit_return_model(features)
    model.save(store)
    log.info("Fitted the return model on %d rows up to %s", model.train_rows, scored_on)
    return model, scored_on
