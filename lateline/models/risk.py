"""Departure delay probability: logistic regression on the standardised linear features.

With so few coefficients, a single aggregation computes the full Hessian. Newton's method then converges to
machine precision in about five passes over the data, whereas a first-order solver takes dozens.
"""

from itertools import combinations_with_replacement
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from lateline.functions.features import LINEAR_FEATURES
from lateline.functions.numbers import array_literal, dot
from lateline.models.linear import LinearModel, Scaling, linear_prediction
from lateline.operators.moments import compute_moments, symmetric_from_upper
from lateline.sources.workspace import cached

_MAX_PASSES = 100
# Newton's method converges quadratically, so the remaining error is negligible after a step this small.
_FINAL_STEP = 1e-6


def fit_risk_model(
    train_df: DataFrame, l2_penalty: float = 1.0
) -> dict[str, Any] | None:
    """Fit the log odds of ``is_delayed`` and return the model record, or None if either class is missing.

    Minimises the total log loss plus ``l2_penalty / 2`` times the sum of squared weights.
    """
    moments = compute_moments(train_df, (*LINEAR_FEATURES, "is_delayed"))
    if moments is None or moments.low[-1] == moments.high[-1]:
        return None
    scaling = Scaling.standard(moments)
    base_rate = moments.mean[-1]
    features = array(*scaling.columns(LINEAR_FEATURES), lit(1.0)).alias("z")
    initial_coefs = np.append(
        np.zeros(len(LINEAR_FEATURES)), np.log(base_rate / (1 - base_rate))
    )
    penalties = np.append(np.full(len(LINEAR_FEATURES), l2_penalty), 0.0)
    with cached(
        train_df.select(features, col("is_delayed").cast("double").alias("y"))
    ) as examples:
        coefs = _minimise(examples, initial_coefs, penalties)
    return LinearModel(coefs[:-1], float(coefs[-1])).to_record(scaling)


def probability(log_odds_model: LinearModel) -> Column:
    return 1 / (1 + exp(-linear_prediction(model=log_odds_model)))


def _minimise(
    examples: DataFrame, coefs: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Run Newton's method with backtracking, halving each step while it increases the objective."""
    best_objective = np.inf
    step = np.zeros_like(coefs)
    for _ in range(_MAX_PASSES):
        candidate = coefs - step
        loss, gradient, hessian = _loss_and_derivatives(examples, candidate)
        objective = loss + penalties @ candidate**2 / 2
        if objective > best_objective and not np.isclose(
            objective, best_objective, rtol=1e-9
        ):
            step = step / 2
            continue
        coefs, best_objective = candidate, objective
        step = np.linalg.solve(
            hessian + np.diag(penalties), gradient + penalties * coefs
        )
        if np.abs(step).max() < _FINAL_STEP:
            return coefs - step
    raise ArithmeticError(f"the risk model did not converge in {_MAX_PASSES} passes")


def _loss_and_derivatives(
    examples: DataFrame, coefs: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    names = [f"z{i}" for i in range(len(coefs))]
    scored = examples.withColumn(
        "odds", dot(col("z"), array_literal(coefs.tolist(), "array<double>"))
    ).selectExpr(
        "y",
        "odds",
        "1 / (1 + exp(-odds)) AS p",
        *[f"z[{i}] AS {name}" for i, name in enumerate(names)],
    )
    gradient_sql = ", ".join(f"sum((p - y) * {name})" for name in names)
    hessian_sql = ", ".join(
        f"sum(p * (1 - p) * {a} * {b})"
        for a, b in combinations_with_replacement(names, 2)
    )
    loss, gradient, hessian = scored.selectExpr(
        "sum(greatest(odds, 0D) + log1p(exp(-abs(odds))) - y * odds)",
        f"array({gradient_sql})",
        f"array({hessian_sql})",
    ).first()
    return loss, np.array(gradient), symmetric_from_upper(np.array(hessian), len(names))
