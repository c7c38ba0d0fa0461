"""Test each report on a small synthetic dataset against hand-calculated results."""

import math

import pytest

from lateline.cli import table_jobs
from lateline.models.baseline import predict_from_means
from lateline.schemas import DELAY_RECORDS
from tests.support import DEFAULT_REPORT, write_table

ROUTE, BAD_ROUTE = "OP_0050", "OP"
A, B, C = "OP_F1", "OP_F2", "OP_12"
DAY = 86_400

REPORTS = [
    *[{"batch_id": 0, "stop_id": A, "departure_diff": 30.0, "arrival_diff": 5.0}] * 2,
    {"batch_id": 70, "stop_id": A, "departure_diff": -100.0, "temperature": None},
    {
        "batch_id": 0,
        "stop_id": B,
        "departure_diff": 90.0,
        "last_update_time": 2000,
        "alert": 2,
    },
    {"batch_id": 1, "stop_id": C, "departure_diff": 0.0, "last_update_time": 4000},
    {
        "batch_id": 1,
        "stop_id": A,
        "departure_diff": 10.0,
        "route_id": BAD_ROUTE,
        "trip_id": "T2",
    },
    {"batch_id": 1, "stop_id": A, "departure_diff": math.nan},
]
RECORD_FIELDS = ("record_id", "batch_id", "month_no", "hour_no", "rain", "label")
RECORDS = [(1, 5, 1, 8, 0, 20), (2, 10, 1, 8, 2, 40)]
RECORDS += [(3, DAY, 2, 17, 0, 60), (4, DAY, 2, 17, 2, 120), (5, DAY, 2, 17, 0, -5)]
# The first model always predicts 50; the second predicts 10 + 2 * hour.
MODELS = [
    {"batch_id": 10, "intercept": 50.0, "weights": [0.0] * 9},
    {"batch_id": 100, "intercept": 10.0, "weights": [0, 0, 0, 0, 2.0, 0, 0, 0, 0]},
]
# The tree predicts 20 when hour <= 12 and 100 otherwise.
NODES = [
    {
        "node_id": 1,
        "left_child": 2,
        "right_child": 3,
        "feature_index": 4,
        "threshold": 12.0,
        "prediction": 55.0,
    },
    {"node_id": 2, "prediction": 20.0},
    {"node_id": 3, "prediction": 100.0},
]

# Report name -> (columns to select with an optional "where" filter, expected rows).
EXPECTED = {
    "rollup_observations": (
        "batch_id stop_id n_reports temperature departure_diff",
        [
            (0, A, 2, 10, 60),
            (70, A, 1, 0, -100),
            (0, B, 1, 10, 90),
            (1, C, 1, 10, 0),
            (1, A, 1, 10, 10),
        ],
    ),
    "refine_backfill": (
        "batch_id stop_no label",
        [(0, 1, 60), (70, 1, -100), (0, 2, 90), (1, 2, 0)],
    ),
    "gated_refined_records": ("batch_id stop_no label", [(0, 1, 60), (0, 2, 90)]),
    "delayed_departures": ("route_no stop_no alert label", [(50, 2, 2, 90)]),
    "arrival_delay_examples": ("batch_id label f0 f1 f7", [(0, 10, 50, 1, 1)]),
    "route_level_records": ("route_no n_reports temperature alert", [(50, 5, 8, 2)]),
    "route_hour_delay_profile": (
        "route_id n_visits delayed_share mean_delay max_delay",
        [(ROUTE, 4, 0.5, 75, 90), (BAD_ROUTE, 1, 1, 10, 10)],
    ),
    "worst_stops_per_route": (
        "route_id place stop_id total_delay route_share",
        [(ROUTE, 1, B, 90, 0.6), (ROUTE, 2, A, 60, 0.4), (BAD_ROUTE, 1, A, 10, 1)],
    ),
    "segment_delay_growth": (
        "from_stop to_stop n_runs n_worse mean_growth",
        [(A, B, 1, 1, 60), (B, C, 1, 0, -90)],
    ),
    "parse_ids": (
        "raw_id id_no n_reports n_sharing",
        [
            (ROUTE, 50, 6, 1),
            (BAD_ROUTE, None, 1, 0),
            (A, 1, 5, 1),
            (B, 2, 1, 2),
            (C, 2, 1, 2),
        ],
    ),
    "batch_gate_report": (
        "batch_id n_reports n_refined n_trainable n_withheld",
        [(0, 3, 2, 2, 0), (1, 3, 1, 0, 1), (70, 1, 1, 0, 1)],
    ),
    "label_filter_funnel": (
        "route_id n_bad_id n_early n_on_time n_trainable",
        [(ROUTE, 0, 1, 1, 2), (BAD_ROUTE, 1, 0, 0, 0)],
    ),
    "repeat_label_inflation": (
        "stop_id n_reports n_distinct label label_once flipped",
        [(A, 2, 1, 60, 30, False)],
    ),
    "batch_interval_sensitivity": (
        "interval_s n_visits n_split n_delayed mean_delay",
        [
            (1, 5, 1, 3, 160 / 3),
            (60, 5, 1, 3, 160 / 3),
            (3600, 4, 0, 2, 50),
            (DAY, 4, 0, 2, 50),
        ],
    ),
    "zero_fill_bias": (
        "field_name n_reports mean_filled mean_present where n_missing > 0",
        [("temperature", 6, 50 / 6, 10)],
    ),
    "stream_merge_late_reports": (
        "route_id stop_id n_reports first_batch_id last_batch_id label",
        [
            (ROUTE, A, 3, 0, 70, -40),
            (ROUTE, B, 1, 0, 0, 90),
            (ROUTE, C, 1, 1, 1, 0),
            (BAD_ROUTE, A, 1, 1, 1, 10),
        ],
    ),
    "stream_route_windows": (
        f"window_start n_reports n_delayed n_alerts mean_delay where route_id = '{ROUTE}'",
        [
            (-1800, 3, 2, 0, -40 / 3),
            (0, 4, 3, 1, 12.5),
            (1800, 2, 1, 1, 45),
            (3600, 1, 0, 0, 0),
        ],
    ),
    "stream_trip_status": (
        "trip_id stop_id departure_diff",
        [("T1", C, 0), ("T2", A, 10)],
    ),
    "stream_drop_repeats": (
        f"departure_diff where stop_id = '{A}' AND departure_diff < 99",
        [(-100,), (10,), (30,)],
    ),
    "stream_score_visits": (
        "label prediction",
        [(60, 26), (-100, 26), (90, 26), (0, 26)],
    ),
    "batch_preview": (
        "batch_id slot record_id",
        [(5, 1, 1), (10, 1, 2), (DAY, 1, 3), (DAY, 2, 4)],
    ),
    "feature_statistics": (
        "feature n_records n_zero mean_value std_value where max_value > 2 OR feature = 'precipitation'",
        [
            ("hour_no", 4, 0, 12.5, 4.5),
            ("label", 4, 0, 60, 1400**0.5),
            ("precipitation", 4, 2, 1, 1),
        ],
    ),
    "feature_correlations": (
        "feature_a correlation where feature_b = 'label' AND correlation IS NOT NULL",
        [
            ("month_no", 30 / 1400**0.5),
            ("hour_no", 30 / 1400**0.5),
            ("rain", 20 / 1400**0.5),
        ],
    ),
    "feature_drift": (
        "month_no feature n_rest drift where drift > 0",
        [(1, "label", 2, 1), (2, "label", 2, 1)],
    ),
    "weather_and_alert_effects": (
        "factor n_records n_matched mean_delay calm_delay",
        [("rain", 2, 2, 80, 40)],
    ),
    "score_saved_linear": (
        "record_id model_batch_id prediction",
        [(1, None, None), (2, 10, 50), (3, 100, 44), (4, 100, 44), (5, 100, 44)],
    ),
    "score_saved_tree": (
        "record_id prediction",
        [(1, 20), (2, 20), (3, 100), (4, 100), (5, 100)],
    ),
    "linear_model_leaderboard": (
        "place model_batch_id mse mean_prediction",
        [(1, 10, 1500, 50), (2, 100, 1566, 35)],
    ),
    "model_errors_by_route": (
        "model_name mse mae exact_match_error",
        [("linear", 1566, 28, 1), ("tree", 600, 20, 0.75)],
    ),
    "prediction_calibration": (
        "decile mean_prediction mean_label",
        [(1, 20, 20), (3, 20, 40), (6, 100, 60), (8, 100, 120)],
    ),
    "saved_tree_refresh": (
        "node_id n_records new_prediction",
        [(1, 4, 60), (2, 2, 30), (3, 2, 90)],
    ),
    "tree_feature_importance": (
        "feature n_splits gain importance where gain > 0",
        [("hour_no", 1, 3600, 1)],
    ),
    "stream_error_monitor": (
        "day_no n_records mse n_so_far mse_so_far",
        [(0, 1, 100, 1, 100), (1, 2, 3016, 3, 2044)],
    ),
}


@pytest.fixture(scope="module")
def paper_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("paper")
    records = [
        {**dict.fromkeys(DELAY_RECORDS, 0), **dict(zip(RECORD_FIELDS, values))}
        for values in RECORDS
    ]
    write_table(
        data_dir,
        "observations",
        [{**DEFAULT_REPORT, **overrides} for overrides in REPORTS],
    )
    write_table(data_dir, "delay_records", records)
    write_table(data_dir, "linear_models", MODELS)
    return write_table(data_dir, "tree_nodes", NODES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, paper_dir, name):
    query, expected = EXPECTED[name]
    columns, _, condition = query.partition(" where ")
    rows = (
        table_jobs()[name](spark, paper_dir)
        .filter(condition or "true")
        .select(columns.split())
        .collect()
    )
    assert sorted(map(tuple, rows)) == [pytest.approx(row) for row in sorted(expected)]


def test_envelope_backfill_derives_hour_and_arrival_delay(spark, awkward_dir):
    reports_df = (
        table_jobs()["envelope_backfill"](spark, awkward_dir)
        .filter("envelope_id < 6")
        .orderBy("envelope_id")
    )
    expected = [(23, 17), (0, 42), (1, 17), (23, -12.5), (22, None), (None, None)]
    assert reports_df.select("hour_no", "arrival_diff").collect() == expected


def test_baseline_uses_most_specific_available_mean(spark):
    train = [
        (1, 1, 8, 10.0),
        (1, 1, 8, 20.0),
        (1, 2, 8, 60.0),
        (1, 1, 9, 110.0),
        (2, 1, 8, 300.0),
    ]
    test = [(1, 1, 8, 1.0), (1, 3, 8, 2.0), (1, 1, 7, 3.0), (3, 1, 8, 4.0)]
    rows = [(*row, row in train) for row in train + test]
    records_df = spark.createDataFrame(
        rows, "route_no int, stop_no int, hour_no int, label double, is_train boolean"
    )
    predictions = (
        predict_from_means(records_df)
        .orderBy("label")
        .select("basis", "n_basis", "prediction")
        .collect()
    )
    assert predictions == [
        ("route_stop_hour", 2, 15),
        ("route_hour", 3, 30),
        ("route", 4, 50),
        ("all", 5, 100),
    ]
