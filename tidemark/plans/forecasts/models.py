"""Training, inference and persistence for the return and price-drop models.

Both are linear models on features scaled to [-1, 1] with tanh. Flows and z-scores have outliers a
thousand times their typical magnitude, which would otherwise dominate the fit. Linear models need
only sums over the rows, so training uses the full dataset and inference is a column expression.
"""

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans.forecasts.features import FEATURES
from tidemark.sources import files
from tidemark.sources.store import TableStore

# Clip weekly log returns to this magnitude in training, so one bad price can't skew the fit.
MAX_LOG_RETURN = 0.5
REGULARIZATION = 1e-3


@dataclass(frozen=True)
class Model:
    """A fitted linear model. If the training set was empty, it scores every row as 0.

    Attributes:
        scales: the divisor applied to each feature before tanh, which sets where it saturates.
        weights: the coefficient of each scaled feature.
        intercept: the score of a row whose features are all null or zero.
        train_rows: the number of training rows.
    """

    scales: dict[str, float]
    weights: dict[str, float]
    intercept: float
    train_rows: int

    def term(self, feature: str) -> Column:
        """Return one feature's contribution to a row's score."""
        return _scale_feature(feature, self.scales[feature]) * self.weights[feature]

    def score(self) -> Column:
        """Return the raw score: log return for a return model, log odds for a price-drop model."""
        return sum(map(self.term, self.weights), F.lit(self.intercept))

    def save(self, store: TableStore) -> None:
        """Write the model to a new JSON file in the store, to be published by the next commit."""
        store.notes["model"] = f"models/{uuid.uuid4().hex}.json"
        files.create_text(
            store.spark, _model_path(store), json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, store: TableStore) -> "Model":
        """Load the model committed with this version of the store."""
        return cls(**json.loads(files.read_text(store.spark, _model_path(store))))


def fit_return_model(
    features: DataFrame, max_log_return: float = MAX_LOG_RETURN
) -> Model:
    """Fit a regression of next week's log return, clipped at ``max_log_return``, on labeled rows."""
    log_return = F.log1p("target_return")
    label = F.least(
        F.greatest(log_return, F.lit(-max_log_return)), F.lit(max_log_return)
    )
    train_df = features.where(F.col("target_return").isNotNull()).withColumn(
        "label", label
    )
    return _fit(train_df, LinearRegression(solver="normal", regParam=REGULARIZATION))


def fit_drop_model(features: DataFrame) -> Model:
    """Fit a logistic regression for price drops on all labeled rows."""
    dropped = F.col("dropped")
    train_df = features.where(dropped.isNotNull()).withColumn(
        "label", dropped.cast("double")
    )
    return _fit(train_df, LogisticRegression(regParam=REGULARIZATION, tol=1e-3))


def predicted_return(model: Model) -> Column:
    """Predict next week's return for each feature row using a return model."""
    return F.expm1(model.score()).alias("predicted_return")


def drop_probability(model: Model) -> Column:
    """Predict the drop probability for each feature row using a price-drop model."""
    return (1 / (1 + F.exp(-model.score()))).alias("drop_probability")


def _fit(
    train_df: DataFrame, estimator: LinearRegression | LogisticRegression
) -> Model:
    # Estimate each feature's typical magnitude with the geometric mean, which resists outliers.
    magnitudes = [F.exp(F.avg(F.log(F.abs(name)))).alias(name) for name in FEATURES]
    summary = train_df.agg(F.count("*").alias("train_rows"), *magnitudes).first()
    # Round so that the scales do not depend on task completion order.
    scales = {name: float(f"{2 * (summary[name] or 1):.4g}") for name in FEATURES}
    if not summary.train_rows:
        return Model(scales, dict.fromkeys(FEATURES, 0.0), 0.0, 0)

    inputs = F.array(*[_scale_feature(name, scales[name]) for name in FEATURES])
    fitted = estimator.fit(
        train_df.select("label", array_to_vector(inputs).alias("features"))
    )
    weights = dict(zip(FEATURES, fitted.coefficients.toArray().tolist()))
    return Model(scales, weights, fitted.intercept, summary.train_rows)


def _scale_feature(feature: str, scale: float) -> Column:
    """Scale a feature monotonically to [-1, 1] with tanh, imputing nulls as 0."""
    return F.coalesce(F.tanh(F.col(feature) / scale), F.lit(0.0))


def _model_path(store: TableStore) -> str:
    return f"{store.root}/{store.notes['model']}"
