"""Hyperparameter tuning reports for the online learner."""

from collections.abc import Iterator
from itertools import product
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from lateline.functions.features import LINEAR_FEATURES
from lateline.models.linear import REPLAY_LIMIT, STEP_SIZE, Scaling
from lateline.models.online import DivergenceError, Learner, LearnerSettings
from lateline.operators.decode import decode_example_messages
from lateline.operators.examples import EXAMPLE_COLUMNS, split_examples
from lateline.operators.moments import (
    Moments,
    compute_moments,
    outer_products,
    summarise,
)
from lateline.operators.ordering import fold_in_order
from lateline.plans.inputs import delayed_records
from lateline.sources.tables import read_messages
from lateline.sources.workspace import create_dataframe

STEP_SIZES = (0.001, 0.01, 0.1, 0.3)
ITERATION_COUNTS = (1, 2, 10)


def stable_step_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum stable gradient descent step size for raw and standardised features.

    The error decreases as long as the step size times the largest eigenvalue of ``mean(x x^T)`` is below 2.
    """
    moments = compute_moments(
        delayed_records(spark, data_dir), (*LINEAR_FEATURES, "label")
    )

    def compute_max_eigenvalue(stats: Moments) -> float:
        return float(
            np.linalg.eigvalsh(
                (stats.covariance + outer_products(stats.mean))[:-1, :-1]
            )[-1]
        )

    eigenvalues = {}
    if moments is not None:
        # The constant intercept term is orthogonal to the centred features, so it adds an eigenvalue of 1.
        standardised = max(
            compute_max_eigenvalue(Scaling.standard(moments).apply(moments)), 1.0
        )
        eigenvalues = {
            "raw": compute_max_eigenvalue(moments),
            "standardised": standardised,
        }
    rows = [
        {"scaling": name, "n_records": int(moments.n), "top_eigenvalue": eig}
        for name, eig in eigenvalues.items()
    ]
    report = create_dataframe(
        spark,
        rows,
        {"scaling": "string", "n_records": "bigint", "top_eigenvalue": "double"},
    )
    return report.withColumns(
        {
            "max_step": try_divide(lit(2.0), "top_eigenvalue"),
            "default_stable": STEP_SIZE * col("top_eigenvalue") < 2,
        }
    )


def online_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search by replaying the example messages through the learner with standardised features.

    The messages are read once and aggregated into moments for each training batch and for the whole test set.
    Each hyperparameter combination then replays those moments in a separate task.
    """
    examples = split_examples(
        decode_example_messages(read_messages(spark, data_dir, "example_messages"))
    )
    examples = examples.withColumn(
        "training_batch", when(col("is_train"), col("batch_id"))
    )
    summaries = summarise(examples, EXAMPLE_COLUMNS, ["training_batch"])
    param_grid = [
        struct(
            lit(step_size).alias("step_size"), lit(n_iterations).alias("n_iterations")
        )
        for step_size, n_iterations in product(STEP_SIZES, ITERATION_COUNTS)
    ]
    return fold_in_order(
        summaries.select("*", inline(array(*param_grid))),
        by=["step_size", "n_iterations"],
        order=asc_nulls_last("training_batch"),
        fold=_replay_training,
        schema={"diverged": "boolean", "intercept": "double", "test_mse": "double"},
    )


def _replay_training(
    setting: dict[str, Any], frames: Iterator[pd.DataFrame]
) -> Iterator[dict[str, Any]]:
    settings = LearnerSettings(
        setting["step_size"],
        setting["n_iterations"],
        standardise=True,
        weight_limit=REPLAY_LIMIT,
    )
    learner = Learner.start(settings)
    test_moments = None
    try:
        for pdf in frames:
            for batch_id, moments in zip(
                pdf["training_batch"], Moments.from_frame(pdf)
            ):
                if pd.isna(batch_id):
                    test_moments = moments
                else:
                    learner, _ = learner.learn(batch_id, train=moments, test=None)
    except DivergenceError:
        yield {"diverged": True}
        return
    if learner.scaling is not None:
        test_mse = (
            None
            if test_moments is None
            else learner.model.mse(learner.scaling.apply(test_moments))
        )
        yield {
            "diverged": False,
            "intercept": learner.model.intercept,
            "test_mse": test_mse,
        }
