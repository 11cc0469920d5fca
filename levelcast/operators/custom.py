"""Scoring with a caller-supplied Python model.

Any object with ``predict_proba(X)``, ``predict(X)`` and ``classes_`` (class
ids) can score prepared feature rows. It runs through
``pyspark.ml.functions.predict_batch_udf``: rows reach the model in Arrow
batches as a (rows x features) matrix, the model is deserialised once per
Python worker, and probabilities and the model's own predicted class come
back in one pass. Probabilities follow ``classes_``; labels come from the
bundle's price_level vocabulary.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from levelcast import schema
from levelcast.sources.bundles import Bundle

BATCH_SIZE = 4096


def model_udf(model, n_features: int):
    classes = [int(c) for c in model.classes_]

    def make_predict_fn():
        def predict(x: np.ndarray) -> dict:
            return {"probabilities": np.asarray(model.predict_proba(x), dtype="float64"),
                    "prediction": np.asarray(model.predict(x)).astype("int32")}
        return predict

    out = T.StructType([T.StructField("probabilities", T.ArrayType(T.DoubleType())),
                        T.StructField("prediction", T.IntegerType())])
    return predict_batch_udf(make_predict_fn, return_type=out, batch_size=BATCH_SIZE,
                             input_tensor_shapes=[[n_features]]), classes


def score_with_model(df: DataFrame, model, features: list[str], bundle: Bundle,
                     feature: callable) -> DataFrame:
    """Add ``prediksi`` (the model's own prediction, decoded) and
    ``proba_<label>`` per entry of ``model.classes_``."""
    udf, classes = model_udf(model, len(features))
    labels = dict((code, value) for value, code in bundle.vocab.get(schema.LEVEL_FIELD, ()))
    x = F.array(*[feature(f).cast("double") for f in features])
    scored = df.withColumn("_model", udf(x))
    label_map = F.create_map(*[v for c in classes for v in (F.lit(c), F.lit(labels.get(c)))])
    cols: dict[str, Column] = {"prediksi": F.element_at(label_map, F.col("_model.prediction"))}
    for i, c in enumerate(classes):
        cols[f"proba_{labels.get(c, c)}"] = F.col("_model.probabilities")[i]
    return scored.withColumns(cols).drop("_model")


class EarlyWarningModel:
    """Warns of a high price early.

    The standardised price at position ``column`` sets the odds of the classes
    low, medium and high (0, 1, 2). High is predicted once its probability
    reaches ``alarm``, even if another class is more probable.
    """

    classes_ = (0, 1, 2)

    def __init__(self, column: int, alarm: float = 0.25):
        self.column, self.alarm = column, alarm

    def predict_proba(self, x: np.ndarray) -> np.ndarray:
        price = np.nan_to_num(np.asarray(x, dtype="float64")[:, self.column])
        odds = np.stack([-price, np.zeros_like(price), price], axis=1)
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, x: np.ndarray) -> np.ndarray:
        chances = self.predict_proba(x)
        return np.where(chances[:, 2] >= self.alarm, 2, chances.argmax(axis=1))
