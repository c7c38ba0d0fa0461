"""Test linear models fitted from aggregated moments against reference fits on the raw rows."""

import math
from itertools import product

import numpy as np
import pytest

from lateline.plans import linear_fits, saved_models, tuning
from lateline.sources.tables import read_table
from tests import brute_force
from tests.brute_force import (
    read_archive_examples,
    compute_gradient,
    group_rows,
    extract_labels,
    mse,
    coefficients_to_dict,
    select_columns,
    fit_ridge,
    split_train_test,
    make_standardised_design,
)
from tests.support import (
    make_messages,
    assert_same_rows,
    make_example_payload,
    read_table_rows,
    write_table,
)


def test_least_squares_returns_minimum_norm_solution(spark, data_dir):
    train, test = split_train_test(read_archive_examples(data_dir))
    expected = []
    if train:
        design = make_standardised_design(train)
        solution = np.linalg.lstsq(design(train), extract_labels(train), rcond=1e-9)[0]
        intercept, *unit_preds = (
            design([{"x": x} for x in np.eye(10, 9, -1)]) @ solution
        )
        errors = {
            "train_mse": mse(solution, design, train),
            "test_mse": mse(solution, design, test),
        }
        expected = [
            {
                "n_train": len(train),
                "n_test": len(test),
                **coefficients_to_dict([intercept, *(unit_preds - intercept)]),
                **errors,
            }
        ]
    assert_same_rows(linear_fits.least_squares_fit(spark, data_dir), expected)


@pytest.mark.parametrize(
    "fit", [linear_fits.least_squares_fit, linear_fits.gradient_descent_fit]
)
def test_saved_fit_is_readable_as_model_table(spark, awkward_dir, tmp_path, fit):
    train = split_train_test(read_archive_examples(awkward_dir))[0]
    data_dir = write_table(tmp_path, "delay_records", train)

    report = fit(spark, data_dir, f"{data_dir}/linear_models.parquet").collect()[-1]

    assert report.test_mse is None
    assert saved_models.linear_model_leaderboard(
        spark, data_dir
    ).first().mse == pytest.approx(report.train_mse)
    saved_model = read_table(spark, data_dir, "linear_models").first()
    assert (saved_model.batch_id, saved_model.n_train) == (
        max(row["batch_id"] for row in train),
        len(train),
    )


def test_gradient_descent_curve_matches_reference(spark, data_dir):
    train, test = split_train_test(read_archive_examples(data_dir))
    expected = []
    if train:
        design = make_standardised_design(train)
        coefficients = np.zeros(10)
        z, y = design(train), extract_labels(train)
        for step_no in range(1, 501):
            coefficients = coefficients - 0.01 * z.T @ (z @ coefficients - y) / len(y)
            if step_no % 50 == 0:
                errors = {
                    "train_mse": mse(coefficients, design, train),
                    "test_mse": mse(coefficients, design, test),
                }
                expected.append(
                    {"step_no": step_no, **coefficients_to_dict(coefficients), **errors}
                )
    assert_same_rows(linear_fits.gradient_descent_fit(spark, data_dir), expected)


def test_backtest_trains_on_earlier_weeks_only(spark, data_dir):
    weeks = group_rows(
        [
            {**row, "week": row["batch_id"] // 604_800}
            for row in read_archive_examples(data_dir)
        ],
        "week",
    )
    expected, train = [], []
    for week_no, week_rows in sorted(weeks.items()):
        if train:
            design = make_standardised_design(train)
            baseline_mse = float(
                np.mean((extract_labels(week_rows) - extract_labels(train).mean()) ** 2)
            )
            errors = {
                "test_mse": mse(fit_ridge(design, train), design, week_rows),
                "baseline_mse": baseline_mse,
            }
            expected.append(
                {
                    "week_no": week_no,
                    "n_train": len(train),
                    "n_test": len(week_rows),
                    **errors,
                }
            )
        train += week_rows
    assert_same_rows(linear_fits.linear_forward_backtest(spark, data_dir), expected)


def test_fits_one_ridge_model_per_route(spark, data_dir):
    train, test = split_train_test(read_archive_examples(data_dir))
    train_by_route = group_rows(train, "route_no")
    expected = []
    design = make_standardised_design(train, first_feature=2) if train else None
    for route_no, rows in group_rows(test, "route_no").items():
        route_train = train_by_route[route_no]
        predictions = (
            (design(rows) @ fit_ridge(design, route_train)).tolist()
            if route_train
            else [None] * len(rows)
        )
        expected += [
            {**row, "n_train": len(route_train), "prediction": value}
            for row, value in zip(rows, predictions)
        ]
    result_df = linear_fits.per_route_regression(spark, data_dir)
    assert_same_rows(result_df, select_columns(expected, result_df.columns))


def test_per_route_online_models_train_in_batch_order(spark, data_dir):
    examples = read_archive_examples(data_dir)
    expected = []
    design = make_standardised_design(examples, first_feature=2) if examples else None
    for route_no, rows in group_rows(examples, "route_no").items():
        batches = group_rows(rows, "batch_id")
        coefficients = np.zeros(8)
        sse = 0.0
        for _, batch in sorted(batches.items()):
            sse += len(batch) * mse(coefficients, design, batch)
            coefficients = coefficients - 0.01 * compute_gradient(
                coefficients, design, batch
            )
        counts = {"n_records": len(rows), "n_batches": len(batches)}
        expected.append(
            {
                "route_no": route_no,
                **counts,
                **coefficients_to_dict(coefficients),
                "mse": sse / len(rows),
            }
        )
    assert_same_rows(linear_fits.per_route_online_models(spark, data_dir), expected)


def test_diverged_route_model_reports_only_counts(spark, awkward_dir):
    models_df = linear_fits.per_route_online_models(spark, awkward_dir, step_size=1e3)
    models_by_route = {row.route_no: row for row in models_df.collect()}
    assert (
        models_by_route[50].intercept,
        models_by_route[50].w0,
        models_by_route[50].mse,
    ) == (None, None, None)
    assert models_by_route[50].n_records == len(
        group_rows(read_archive_examples(awkward_dir), "route_no")[50]
    )
    assert all(
        row.mse is not None for row in models_by_route.values() if row.n_batches < 10
    )


def test_delay_risk_matches_regularised_logistic_regression(spark, data_dir):
    records = [
        row
        for row in read_table_rows(data_dir, "delay_records")
        if abs(row["label"]) < 1_500_000
    ]
    train, test = split_train_test(
        [
            {**brute_force.as_example(row), "is_delayed": row["label"] > 0}
            for row in records
        ]
    )
    expected = []
    if train:
        design = make_standardised_design(train)
        coefficients = np.zeros(10)
        penalty = np.diag([0] + [1] * 9)
        z, y = design(train), extract_labels(train) > 0
        for _ in range(30):
            p = 1 / (1 + np.exp(-z @ coefficients))
            hessian = z.T * (p * (1 - p)) @ z + penalty
            coefficients = coefficients - np.linalg.solve(
                hessian, z.T @ (p - y) + penalty @ coefficients
            )
        probabilities = 1 / (1 + np.exp(-design(test) @ coefficients))
        expected = [
            {**row, "probability": float(probability)}
            for row, probability in zip(test, probabilities)
        ]
    result_df = linear_fits.delay_risk_classifier(spark, data_dir)
    assert_same_rows(
        result_df, select_columns(expected, result_df.columns), tolerance=1e-8
    )


def test_delay_risk_is_null_with_single_class(spark, awkward_dir, tmp_path):
    data_dir = write_table(
        tmp_path, "delay_records", read_archive_examples(awkward_dir)
    )
    assert {
        row.probability
        for row in linear_fits.delay_risk_classifier(spark, data_dir).collect()
    } == {None}


def test_stable_step_size_matches_eigenvalue_bound(spark, data_dir):
    examples = read_archive_examples(data_dir)
    expected = []
    if examples:
        matrices = {
            "raw": brute_force.raw_design(examples)[:, 1:],
            "standardised": make_standardised_design(examples)(examples),
        }
        for scaling, x in matrices.items():
            lambda_max = float(np.linalg.eigvalsh(x.T @ x / len(x)).max())
            limits = {
                "top_eigenvalue": lambda_max,
                "max_step": 2 / lambda_max,
                "default_stable": lambda_max < 200,
            }
            expected.append({"scaling": scaling, "n_records": len(x), **limits})
    assert_same_rows(tuning.stable_step_size(spark, data_dir), expected)


def run_reference_sweep(messages):
    train, test = split_train_test(brute_force.decode_example_messages(messages))
    batches = [batch for _, batch in sorted(group_rows(train, "batch_id").items())]
    for step_size, n_iterations in (
        product((0.001, 0.01, 0.1, 0.3), (1, 2, 10)) if batches else ()
    ):
        design = make_standardised_design(batches[0])
        coefficients = np.zeros(10)
        for batch, k in product(batches, range(1, n_iterations + 1)):
            coefficients = coefficients - step_size / math.sqrt(k) * compute_gradient(
                coefficients, design, batch
            )
            if np.abs(coefficients).max() > 1e100:
                outcome = {"diverged": True, "intercept": None, "test_mse": None}
                break
        else:
            outcome = {
                "diverged": False,
                "intercept": coefficients[0],
                "test_mse": mse(coefficients, design, test),
            }
        yield {"step_size": step_size, "n_iterations": n_iterations, **outcome}


def test_hyperparameter_sweep_matches_reference(spark, data_dir):
    assert_same_rows(
        tuning.online_settings_sweep(spark, data_dir),
        run_reference_sweep(read_table_rows(data_dir, "example_messages")),
    )


def test_hyperparameter_sweep_flags_divergence(spark, tmp_path):
    inliers = [(0, make_example_payload(5 + x, [x])) for x in range(10)]
    outliers = [
        (batch_id, make_example_payload(5, [1e4 + x]))
        for batch_id in (1, 2)
        for x in range(10)
    ]
    messages = make_messages(inliers + outliers)
    expected = list(run_reference_sweep(messages))
    assert {row["diverged"] for row in expected} == {True, False}
    assert_same_rows(
        tuning.online_settings_sweep(
            spark, write_table(tmp_path, "example_messages", messages)
        ),
        expected,
    )


def test_overflowing_models_tie_with_infinite_mse(spark, awkward_dir, tmp_path):
    huge_weights = [1e160 * (-1) ** i for i in range(9)]
    models = [
        {"batch_id": i, "weights": w, "intercept": 0.0}
        for i, w in enumerate([huge_weights, [0.0] * 9, huge_weights])
    ]
    write_table(tmp_path, "linear_models", models)
    data_dir = write_table(
        tmp_path, "delay_records", read_table_rows(awkward_dir, "delay_records")
    )

    leaderboard = (
        saved_models.linear_model_leaderboard(spark, data_dir)
        .orderBy("place")
        .collect()
    )

    assert [(row.model_batch_id, row.mse == math.inf) for row in leaderboard] == [
        (1, False),
        (2, True),
        (0, True),
    ]
