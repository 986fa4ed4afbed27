"""A URL filter: explicit rules first, then a logistic regression on hashed character n-grams.

Everything runs in the JVM, and classification requires no shuffle.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tasks import unique_column_name

NGRAM_LENGTHS = (3, 4, 5)
HASH_BUCKETS = 1 << 16
THRESHOLD = 0.5


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase ``host``, its subdomains and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host followed by the path prefix, such as ``example.com/de/``."""
        return self.host + self.path


def split_urls(df: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` (ASCII-lowercased) and ``path`` (without query or fragment).

    Both are empty if the URL is null or has no ``://``.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns({"host": lowercase_host, "path": path})


def fit_url_model(
    train_df: DataFrame, reg_param: float = 0.002
) -> LogisticRegressionModel | None:
    """Train on ``url`` and the boolean label ``blocked``. Return None if no row is labelled."""
    labelled_df = train_df.where(F.col("blocked").isNotNull())
    if labelled_df.isEmpty():
        return None
    urls_df = split_urls(
        labelled_df.select("url", F.col("blocked").cast("double").alias("label"))
    )
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
    )
    return estimator.fit(_add_hashed_ngrams(urls_df, "features"))


def judge_urls(
    pages_df: DataFrame,
    model: LogisticRegressionModel | None,
    rules: Iterable[Rule] = (),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    The longest matching rule takes precedence, with ties going to the first listed. If no rule
    matches, ``rule`` is null and the model's prediction is used. Null and malformed URLs are scored
    as having no n-grams. Without a model, the probability is zero.
    """
    df = split_urls(pages_df)
    features_col = unique_column_name(df, "features")
    probability_col = unique_column_name(df, "odds")
    probability = F.lit(0.0)
    if model is not None:
        model_params = {
            model.featuresCol: features_col,
            model.probabilityCol: probability_col,
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        df = model.transform(_add_hashed_ngrams(df, features_col), model_params)
        probability = vector_to_array(F.col(probability_col))[1]

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    model_verdict = F.when(F.col("block_probability") >= THRESHOLD, "block").otherwise(
        "allow"
    )
    rule_names = [F.when(_matches_rule(rule), rule.name) for rule in sorted_rules]
    rule_verdicts = [F.when(_matches_rule(rule), rule.verdict) for rule in sorted_rules]
    return (
        df.withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
        .withColumn("block_probability", probability)
        .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
        .drop(features_col, probability_col)
    )


def _matches_rule(rule: Rule) -> Column:
    host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
        f".{rule.host}"
    )
    return host_matches & F.col("path").startswith(rule.path)


def _add_hashed_ngrams(df: DataFrame, output_col: str) -> DataFrame:
    ngrams_col = unique_column_name(df, "grams")
    hashing_tf = HashingTF(
        inputCol=ngrams_col, outputCol=output_col, numFeatures=HASH_BUCKETS, binary=True
    )
    ngrams = F.concat(_extract_ngrams("host"), _extract_ngrams("path"))
    return hashing_tf.transform(df.withColumn(ngrams_col, ngrams)).drop(ngrams_col)


def _extract_ngrams(col_name: str) -> Column:
    """Extract a column's overlapping character n-grams, each prefixed with the column name."""
    patterns = [F.lit(f"(?s)(?=(.{{{length}}}))") for length in NGRAM_LENGTHS]
    matches = [F.regexp_extract_all(F.lower(col_name), pattern) for pattern in patterns]
    return F.transform(
        F.concat(*matches), lambda ngram: F.concat(F.lit(col_name), ngram)
    )
