"""Test helpers for building small tables and comparing results regardless of row order."""

import json
import math
import os
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lateline.schemas import TABLES, json_name

_ARROW_TYPES = {
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<double>": pa.list_(pa.float64()),
}

DEFAULT_REPORT = {
    "month_no": 11,
    "day_of_week": 2,
    "hour_no": 8,
    "last_update_time": 1000,
    "route_id": "OP_0050",
    "trip_id": "T1",
    "stop_id": "OP_F01234",
    "vehicle_model": "bus",
    "temperature": 10.0,
    "humidity": 80.0,
    "pressure": 1010.0,
    "snow": 0.0,
    "rain": 1.0,
    "visibility": 9000.0,
    "departure_diff": 45.0,
    "arrival_diff": 0.0,
    "alert": 0,
    "feed_value": 1.0,
}


def make_report_payload(**overrides):
    """Build a JSON vehicle report from `DEFAULT_REPORT` and the given overrides. Fields set to None are omitted."""
    report = {**DEFAULT_REPORT, **overrides}
    return json.dumps(
        {json_name(name): value for name, value in report.items() if value is not None}
    )


def make_example_payload(label, features):
    return json.dumps(
        {
            "label": label,
            "features": {"values": [*features, *[0] * (9 - len(features))]},
        }
    )


def make_messages(batches_and_payloads, first_id=0):
    return [
        {"message_id": message_id, "batch_id": batch_id, "payload": payload}
        for message_id, (batch_id, payload) in enumerate(batches_and_payloads, first_id)
    ]


def add_file(folder, rows, schema, mtime=None):
    """Add a Parquet file that, by default, a file stream reads after those already in the folder."""
    folder = Path(str(folder))
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.glob("*.parquet")))
    temp_path = folder / f".part-{file_index}"
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), temp_path)
    os.utime(temp_path, (mtime or 1_700_000_000 + file_index,) * 2)
    temp_path.rename(folder / f"part-{file_index}.parquet")


def write_table(data_dir, name, rows, n_files=1):
    for part in range(n_files):
        add_file(f"{data_dir}/{name}.parquet", rows[part::n_files], TABLES[name])
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def _sort_key(row, columns):
    values = [row[name] for name in columns]
    non_float_keys = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.5e}" for value in values if isinstance(value, float)
    ]


def _is_close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = sorted(expected[0]) if expected else []
    assert all(
        sorted(row) == columns for row in actual[:1]
    ), f"{sorted(actual[0])} instead of {columns}"
    for actual_row, expected_row in zip(
        *(
            sorted(rows, key=lambda row: _sort_key(row, columns))
            for rows in (actual, expected)
        )
    ):
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in columns
        ), f"{actual_row} instead of {expected_row}"


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
