"""Per-route linear models.

Records are pre-aggregated into moments before being grouped by route, so high-volume routes do not cause
task skew. All routes share the same feature scaling.
"""

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lateline.functions.features import ROUTE_FEATURES
from lateline.models.linear import MODEL_FIELDS, REPLAY_LIMIT, LinearModel, Scaling
from lateline.operators.moments import (
    Moments,
    compute_moments,
    outer_products,
    summarise,
)
from lateline.operators.ordering import fold_in_order
from lateline.schemas import to_ddl

_COLUMNS = (*ROUTE_FEATURES, "label")


def _summarise_scaled(
    records: DataFrame, group_keys: list[str]
) -> tuple[DataFrame, Scaling]:
    """Return per-group summary statistics and a standard scaling fitted on all records."""
    global_moments = compute_moments(records, _COLUMNS)
    scaling = (
        Scaling.none(len(ROUTE_FEATURES))
        if global_moments is None
        else Scaling.standard(global_moments)
    )
    return summarise(records, _COLUMNS, group_keys), scaling


def fit_per_route(train_df: DataFrame, l2_penalty: float) -> DataFrame:
    """Fit a ridge model per route and add ``n_train``. The intercept is not penalised, so one record is enough."""
    summaries, scaling = _summarise_scaled(train_df, ["route_no"])

    def fit_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            route_moments = scaling.apply(Moments.from_frame(pdf))
            models = pd.DataFrame(
                LinearModel.fit(moments, l2_penalty).to_record(scaling)
                for moments in route_moments
            )
            yield models.assign(route_no=pdf["route_no"], n_train=pdf["n"])

    return summaries.mapInPandas(
        fit_partition, to_ddl({"route_no": "int", "n_train": "bigint", **MODEL_FIELDS})
    )


def replay_per_route(records: DataFrame, step_size: float) -> DataFrame:
    """Train each route's model from zero weights, taking one gradient step per batch in batch order.

    ``mse`` uses each record's error before the model is updated on its batch. Both ``mse`` and the model are
    null for a route whose weights diverge at any point.
    """
    summaries, scaling = _summarise_scaled(records, ["route_no", "batch_id"])

    def replay_route(_: dict, pdfs: Iterator[pd.DataFrame]) -> Iterator[dict[str, Any]]:
        model = LinearModel.zero(len(ROUTE_FEATURES))
        n_records, n_batches, squared_error = 0, 0, 0.0
        for pdf in pdfs:
            n_records = n_records + pdf["n"].sum()
            n_batches = n_batches + len(pdf)
            if model is not None:
                model, chunk_error = _run_gradient_descent(
                    model, scaling.apply(Moments.from_frame(pdf)), step_size
                )
                squared_error += chunk_error
        result = (
            {}
            if model is None
            else {**model.to_record(scaling), "mse": squared_error / n_records}
        )
        yield {"n_records": n_records, "n_batches": n_batches, **result}

    schema = {
        "n_records": "bigint",
        "n_batches": "bigint",
        **MODEL_FIELDS,
        "mse": "double",
    }
    return fold_in_order(summaries, ["route_no"], "batch_id", replay_route, schema)


def _run_gradient_descent(
    model: LinearModel, batches: Moments, step_size: float
) -> tuple[LinearModel | None, float]:
    """Take one step per batch. Return the model (None if it diverges) and the total pre-update squared error.

    A row's residual is ``dot((x, label, 1), (weights, -1, intercept))``, so each step multiplies the second vector
    by an update matrix, and the matrices for all batches can be precomputed in one vectorised operation.
    """
    means = np.pad(batches.mean, [(0, 0), (0, 1)], constant_values=1.0)
    second_moments = np.pad(
        batches.covariance, [(0, 0), (0, 1), (0, 1)]
    ) + outer_products(means)
    step_sizes = np.array([*[step_size] * len(model.weights), 0.0, step_size])
    coef_history = [np.array([*model.weights, -1.0, model.intercept])]
    with np.errstate(all="ignore"):
        for update_matrix in (
            np.eye(len(step_sizes)) - step_sizes[:, None] * second_moments
        ):
            coef_history.append(update_matrix @ coef_history[-1])
    if not (np.abs(coef_history) <= REPLAY_LIMIT).all():
        return None, 0.0
    squared_error = np.einsum(
        "t,ti,tij,tj", batches.n, coef_history[:-1], second_moments, coef_history[:-1]
    )
    return LinearModel(coef_history[-1][:-2], float(coef_history[-1][-1])), float(
        squared_error
    )
