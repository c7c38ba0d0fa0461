"""Jobs that fit linear delay models on the archive, plus a baseline for comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lateline.functions.delays import is_plausible
from lateline.functions.features import LINEAR_FEATURES, ROUTE_FEATURES
from lateline.functions.numbers import floor_div
from lateline.functions.splits import is_train_by_visit
from lateline.models.baseline import predict_from_means
from lateline.models.linear import (
    MODEL_FIELDS,
    SAVED_MODELS,
    STEP_SIZE,
    LinearModel,
    Scaling,
    linear_prediction,
    weight_columns,
)
from lateline.models.per_route import fit_per_route, replay_per_route
from lateline.models.risk import fit_risk_model, probability
from lateline.operators.joins import join_lookup
from lateline.operators.moments import compute_moments_by_key
from lateline.plans.inputs import delayed_records, split_records
from lateline.schemas import LINEAR_MODELS, Schema
from lateline.sources.tables import VersionedTable, read_table
from lateline.sources.workspace import resolve_output_folder, create_dataframe

WEEK_SECONDS = 7 * 86400

_COLUMNS = (*LINEAR_FEATURES, "label")
_WEIGHTS = [f"w{position}" for position in range(len(LINEAR_FEATURES))]
_FIT_REPORT_SCHEMA = dict.fromkeys(
    ["intercept", *_WEIGHTS, "train_mse", "test_mse"], "double"
)


class _TrainTestMoments:
    """Moments of the archive's training and test sets, standardised using training set statistics."""

    def __init__(self, records: DataFrame):
        self._records = records
        split_moments = compute_moments_by_key(records, _COLUMNS, "is_train")
        self.scaling = (
            Scaling.standard(split_moments[True])
            if True in split_moments
            else Scaling.none(len(LINEAR_FEATURES))
        )
        self.train, self.test = (
            (
                self.scaling.apply(split_moments[is_train])
                if is_train in split_moments
                else None
            )
            for is_train in (True, False)
        )

    def report(self, model: LinearModel, shown: LinearModel) -> dict[str, float | None]:
        """Return the coefficients of ``shown`` and the train and test MSE of ``model``."""
        errors = [
            None if moments is None else model.mse(moments)
            for moments in (self.train, self.test)
        ]
        return dict(zip(_FIT_REPORT_SCHEMA, [shown.intercept, *shown.weights, *errors]))

    def save(self, model: LinearModel, output: str | None, schema: Schema) -> None:
        """Save the model, tagged with the archive's latest batch id."""
        spark = self._records.sparkSession
        latest_batch_id = self._records.agg(F.max("batch_id")).first()[0]
        record = {
            **model.to_record(self.scaling),
            "batch_id": latest_batch_id,
            "n_train": int(self.train.n),
        }
        VersionedTable(resolve_output_folder(spark, output)).replace(
            create_dataframe(spark, [record], schema)
        )


def least_squares_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a least-squares model, used as a benchmark and warm start for the online learner."""
    moments = _TrainTestMoments(split_records(spark, data_dir))
    rows = []
    if moments.train is not None:
        model = LinearModel.fit(moments.train)
        moments.save(model, output, LINEAR_MODELS)
        split_sizes = {
            "n_train": int(moments.train.n),
            "n_test": 0 if moments.test is None else int(moments.test.n),
        }
        rows.append(
            {
                **split_sizes,
                **moments.report(model, shown=model.unscaled(moments.scaling)),
            }
        )
    return create_dataframe(
        spark, rows, {"n_train": "bigint", "n_test": "bigint", **_FIT_REPORT_SCHEMA}
    )


def gradient_descent_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    steps: int = 500,
    step_size: float = STEP_SIZE,
    report_every: int = 50,
) -> DataFrame:
    """Run full-batch gradient descent on standardised features, save the model and return its learning curve.

    Every step uses precomputed moments of the full training set, so additional steps do not rescan the data.
    """
    moments = _TrainTestMoments(split_records(spark, data_dir))
    learning_curve = []
    if moments.train is not None:
        model = LinearModel.zero(len(LINEAR_FEATURES))
        for step_no in range(1, steps + 1):
            model = model.step(moments.train, step_size)
            if step_no % report_every == 0:
                learning_curve.append(
                    {"step_no": step_no, **moments.report(model, shown=model)}
                )
        moments.save(model, output, SAVED_MODELS)
    return create_dataframe(
        spark, learning_curve, {"step_no": "int", **_FIT_REPORT_SCHEMA}
    )


def linear_forward_backtest(
    spark: SparkSession, data_dir: str, *, penalty: float = 1.0
) -> DataFrame:
    """Run a walk-forward backtest, evaluating each week with a ridge model fitted on all previous weeks.

    Weekly moments are computed once. Each week is used as a test set and then merged into the training moments.
    """
    records = delayed_records(spark, data_dir).withColumn(
        "week_no", floor_div("batch_id", WEEK_SECONDS)
    )
    results, train_moments = [], None
    for week_no, week_moments in sorted(
        compute_moments_by_key(records, _COLUMNS, "week_no").items()
    ):
        if train_moments is not None:
            scaling = Scaling.standard(train_moments)
            model = LinearModel.fit(scaling.apply(train_moments), penalty)
            baseline_model = LinearModel(0 * model.weights, train_moments.mean[-1])
            results.append(
                {
                    "week_no": week_no,
                    "n_train": int(train_moments.n),
                    "n_test": int(week_moments.n),
                    "test_mse": model.mse(scaling.apply(week_moments)),
                    "baseline_mse": baseline_model.mse(week_moments),
                }
            )
        train_moments = (
            week_moments if train_moments is None else train_moments + week_moments
        )
    bigint_fields = dict.fromkeys(["week_no", "n_train", "n_test"], "bigint")
    return create_dataframe(
        spark,
        results,
        {**bigint_fields, "test_mse": "double", "baseline_mse": "double"},
    )


def per_route_regression(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit and save one ridge model per route, and return predictions for the held-out records."""
    records = split_records(spark, data_dir)
    models = VersionedTable(resolve_output_folder(spark, output)).replace(
        fit_per_route(records.filter("is_train"), penalty)
    )
    test_df = join_lookup(
        records.filter(~col("is_train")),
        models,
        ["route_no"],
        "left",
        table_rows=models.count(),
    )
    return test_df.fillna(0, "n_train").select(
        "record_id", "route_no", "label", "n_train", linear_prediction(ROUTE_FEATURES)
    )


def per_route_online_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    step_size: float = STEP_SIZE,
) -> DataFrame:
    """Replay the archive through one online model per route, evaluating on each batch before training on it."""
    trained_models = replay_per_route(delayed_records(spark, data_dir), step_size)
    models = VersionedTable(resolve_output_folder(spark, output)).replace(
        trained_models
    )
    weights = weight_columns(len(ROUTE_FEATURES), "scaled.weights")
    return models.select(
        "route_no", "n_records", "n_batches", "scaled.intercept", *weights, "mse"
    )


def mean_delay_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out delay from historical means by route, stop and hour."""
    predictions = predict_from_means(split_records(spark, data_dir))
    return predictions.select("record_id", "label", "basis", "n_basis", "prediction")


def delay_risk_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a late-departure classifier, and return the delay probability for each held-out record.

    The regression models cannot estimate this because they are trained only on delayed records.
    """
    records = read_table(spark, data_dir, "delay_records").filter(is_plausible())
    records = records.withColumns(
        {"is_delayed": col("label") > 0, "is_train": is_train_by_visit()}
    )
    model_record = fit_risk_model(records.filter("is_train"))
    delay_probability = lit(None).cast("double")
    if model_record is not None:
        VersionedTable(resolve_output_folder(spark, output)).replace(
            create_dataframe(spark, [model_record], MODEL_FIELDS)
        )
        delay_probability = probability(LinearModel.from_record(model_record))
    return records.filter(~col("is_train")).select(
        "record_id", "is_delayed", delay_probability.alias("probability")
    )
