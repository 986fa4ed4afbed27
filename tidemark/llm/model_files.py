"""Persist a fitted text classifier as one JSON file, so later jobs can score without refitting.

The file holds only arrays, so loading it runs no code. It can be stored anywhere Spark can write.
"""

import json
from dataclasses import fields

import numpy as np
from pyspark.sql import SparkSession

from tidemark.llm.language import LanguageModel
from tidemark.llm.quality import QualityModel
from tidemark.llm.toxicity import ToxicityModel
from tidemark.sources.files import create_text, qualify_path, read_text

Classifier = LanguageModel | QualityModel | ToxicityModel


def save_model(spark: SparkSession, model: Classifier, path: str) -> None:
    """Atomically write ``model`` to a new file."""
    values = {field.name: _plain(getattr(model, field.name)) for field in fields(model)}
    content = json.dumps({"kind": type(model).__name__, "fields": values})
    create_text(spark, qualify_path(spark, path), content)


def load_model[Model: Classifier](
    spark: SparkSession, kind: type[Model], path: str
) -> Model:
    """Load a model of class ``kind``. It reproduces the saved model's scores exactly."""
    saved = json.loads(read_text(spark, path))
    if saved["kind"] != kind.__name__:
        raise ValueError(f"{path} holds a {saved['kind']}, not a {kind.__name__}.")
    return kind(
        *(_restored(saved["fields"][field.name], field.type) for field in fields(kind))
    )


def _plain(value: np.ndarray | tuple) -> dict | list:
    if isinstance(value, tuple):
        return list(map(_plain, value))
    return {
        "dtype": value.dtype.str,
        "shape": value.shape,
        "values": value.ravel().tolist(),
    }


def _restored(plain: dict | list, kind: type = np.ndarray) -> np.ndarray | tuple:
    if isinstance(plain, list):
        return kind(*map(_restored, plain))
    return np.array(plain["values"], plain["dtype"]).reshape(plain["shape"])
