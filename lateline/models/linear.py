"""Linear delay model: feature scaling, gradient descent, closed-form fitting, storage schema and scoring.

Fitting uses the `Moments` of the features followed by the label, which Spark computes over all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    col,
    desc,
    get,
    greatest,
    lit,
    transform,
)

from lateline.functions.features import LINEAR_FEATURES, feature
from lateline.functions.numbers import array_literal, dot
from lateline.operators.joins import Timeline
from lateline.operators.moments import Moments, outer_products
from lateline.schemas import LINEAR_MODELS, Schema

STEP_SIZE = 0.01
# A replayed model is considered diverged once a coefficient's magnitude exceeds this limit.
REPLAY_LIMIT = 1e100

# ``weights`` and ``intercept`` always apply to unscaled features, so all saved models are scored the same way.
# ``scaled`` stores the coefficients as trained, along with their scaling, so that training can resume.
MODEL_FIELDS: Schema = {
    "weights": "array<double>",
    "intercept": "double",
    "scaled": "struct<weights: array<double>, intercept: double, means: array<double>, scales: array<double>>",
}
SAVED_MODELS: Schema = {**LINEAR_MODELS, **MODEL_FIELDS}

# Singular values below this fraction of the largest are treated as floating-point noise from collinear features.
_RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Scaling:
    """Scales each feature as ``(value - mean) / scale``."""

    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def none(cls, n_features: int) -> Scaling:
        return cls(np.zeros(n_features), np.ones(n_features))

    @classmethod
    def standard(cls, moments: Moments) -> Scaling:
        """Build a zero-mean, unit-variance scaling from ``moments``. Constant features are only centred."""
        stddevs = moments.std[:-1]
        return cls(moments.mean[:-1], np.where(stddevs > 0, stddevs, 1.0))

    def apply(self, moments: Moments) -> Moments:
        """Return the moments after feature scaling. The label is not scaled."""
        means = np.append(self.means, 0.0)
        scales = np.append(self.scales, 1.0)
        mean, low, high = (
            (values - means) / scales
            for values in (moments.mean, moments.low, moments.high)
        )
        return Moments(
            moments.n, mean, moments.covariance / outer_products(scales), low, high
        )

    def columns(self, feature_names: Sequence[str]) -> list[Column]:
        return [
            (feature(name) - mean) / scale
            for name, mean, scale in zip(
                feature_names, self.means.tolist(), self.scales.tolist(), strict=True
            )
        ]


@dataclass(frozen=True)
class LinearModel:
    """Predicts ``intercept + dot(weights, x)``. Moments passed to its methods must use the same scaling as ``x``."""

    weights: np.ndarray
    intercept: float = 0.0

    @classmethod
    def zero(cls, n_features: int) -> LinearModel:
        return cls(np.zeros(n_features))

    @classmethod
    def fit(cls, moments: Moments, l2_penalty: float = 0.0) -> LinearModel:
        """Fit a ridge regression, minimising total squared error plus ``l2_penalty`` times the sum of squared weights.

        If the solution is not unique, return the one with minimum-norm weights.
        """
        varying = np.flatnonzero(moments.std[:-1])
        weights = np.zeros(len(moments.mean) - 1)
        if len(varying):
            lhs = (
                moments.covariance[np.ix_(varying, varying)]
                + np.eye(len(varying)) * l2_penalty / moments.n
            )
            rhs = moments.covariance[varying, -1]
            weights[varying] = np.linalg.lstsq(lhs, rhs, rcond=_RANK_TOLERANCE)[0]
        return cls(weights, float(moments.mean[-1] - weights @ moments.mean[:-1]))

    def mse(self, moments: Moments) -> float:
        """Return the mean squared error over the rows summarised by ``moments``."""
        residual_coefs = np.append(self.weights, -1.0)
        bias = self.intercept + residual_coefs @ moments.mean
        return float(
            bias * bias + max(residual_coefs @ moments.covariance @ residual_coefs, 0.0)
        )

    def step(
        self,
        moments: Moments,
        step_size: float = STEP_SIZE,
        learn_intercept: bool = True,
    ) -> LinearModel:
        """Take one gradient descent step, subtracting ``step_size * mean(residual * x)`` from the weights."""
        residual_coefs = np.append(self.weights, -1.0)
        bias = self.intercept + residual_coefs @ moments.mean
        gradient = moments.covariance[:-1] @ residual_coefs + bias * moments.mean[:-1]
        intercept = (
            self.intercept - step_size * bias if learn_intercept else self.intercept
        )
        return LinearModel(self.weights - step_size * gradient, float(intercept))

    def steps(
        self,
        moments: Moments,
        step_size: float,
        iterations: int,
        learn_intercept: bool = True,
    ) -> Iterator[LinearModel]:
        """Yield the model after each gradient step on a batch. Iteration ``k`` uses ``step_size / sqrt(k)``."""
        model = self
        for iteration in range(1, iterations + 1):
            model = model.step(
                moments, step_size / math.sqrt(iteration), learn_intercept
            )
            yield model

    def exceeds(self, limit: float) -> bool:
        """Return True if any weight or the intercept is NaN or exceeds ``limit`` in absolute value."""
        return not (
            np.abs(self.weights).max() <= limit and abs(self.intercept) <= limit
        )

    def unscaled(self, scaling: Scaling) -> LinearModel:
        """Return the equivalent model for unscaled features."""
        weights = self.weights / scaling.scales
        return LinearModel(weights, float(self.intercept - weights @ scaling.means))

    def to_record(self, scaling: Scaling) -> dict[str, Any]:
        """Serialise the model and the ``scaling`` it was trained with to a `MODEL_FIELDS` record."""
        unscaled = self.unscaled(scaling)
        return {
            "weights": unscaled.weights.tolist(),
            "intercept": unscaled.intercept,
            "scaled": {
                "weights": self.weights.tolist(),
                "intercept": self.intercept,
                "means": scaling.means.tolist(),
                "scales": scaling.scales.tolist(),
            },
        }

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> LinearModel:
        return cls(np.array(record["weights"], dtype=float), record["intercept"])


def linear_prediction(
    features: Sequence[str] = LINEAR_FEATURES, model: LinearModel | None = None
) -> Column:
    """Compute ``intercept + dot(weights, features)`` from ``model``, defaulting to the row's coefficient columns."""
    if model is None:
        intercept, weights = col("intercept"), [
            get("weights", i) for i in range(len(features))
        ]
    else:
        intercept, weights = lit(model.intercept), model.weights.tolist()
    terms = [
        feature(name) * weight for name, weight in zip(features, weights, strict=True)
    ]
    return (intercept + sum(terms[1:], terms[0])).alias("prediction")


def weight_columns(n_features: int, weights_col: str = "weights") -> list[Column]:
    """Expand an array of weights into columns ``w0``, ``w1`` and so on."""
    return [get(weights_col, i).alias(f"w{i}") for i in range(n_features)]


def get_latest_model(models: DataFrame) -> LinearModel:
    """Return the saved model with the highest ``batch_id``."""
    latest_record = models.orderBy(desc("batch_id")).first()
    if latest_record is None:
        raise ValueError("there is no saved linear model")
    return LinearModel.from_record(latest_record)


class ModelHistory:
    """Model versions for point-in-time scoring. Each is effective from the ``batch_id`` it was saved with."""

    def __init__(self, models: DataFrame):
        versions = models.select(
            col("batch_id").alias("model_batch_id"), "weights", "intercept"
        )
        self._timeline = Timeline(versions, "model_batch_id")

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``model_batch_id`` and ``prediction``. Both are null for records that predate the first model."""
        return self._timeline.in_force(records, "batch_id").select(
            *records.columns, "model_batch_id", linear_prediction()
        )


def with_errors(models: DataFrame, moments: Moments) -> DataFrame:
    """Add ``n_records``, ``mse`` and ``mean_prediction`` to each saved model, evaluated on ``moments``.

    Coefficients are normalised by their largest magnitude, so a diverged model overflows to infinity instead of NaN.
    """
    residual_coefs = array_append("weights", -1.0)
    max_abs = array_max(transform(residual_coefs, F.abs))
    normalised = transform(residual_coefs, lambda weight: weight / max_abs)
    covariance = array_literal(moments.covariance.tolist(), "array<array<double>>")
    variance = greatest(
        dot(normalised, transform(covariance, lambda row: dot(row, normalised))),
        lit(0.0),
    )
    mean_prediction = col("intercept") + max_abs * dot(
        normalised, lit(np.append(moments.mean[:-1], 0.0))
    )
    bias = mean_prediction - float(moments.mean[-1])
    return models.withColumns(
        {
            "n_records": lit(int(moments.n)),
            "mse": bias * bias + variance * max_abs * max_abs,
            "mean_prediction": mean_prediction,
        }
    )
