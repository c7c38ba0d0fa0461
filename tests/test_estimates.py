"""Test approximate reports against exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col

from lateline.functions.features import TREE_FEATURES
from lateline.operators import sketches
from lateline.plans import features, punctuality
from lateline.plans.inputs_sql import IS_DELAYED, VISITS
from tests.brute_force import read_archive_examples, group_rows
from tests.support import assert_same_rows, get_executed_plan, collect_rows, run_sql

TRIP_COUNTS_SQL = """
SELECT route_id, month_no, count(*) AS n_reports, count(DISTINCT trip_id) AS n_trips,
       count(DISTINCT trip_id) FILTER (departure_diff > 0 AND departure_diff < 1500000) AS n_delayed_trips
FROM (SELECT * REPLACE (coalesce(month_no, 0) AS month_no) FROM observations)
WHERE route_id IS NOT NULL AND trip_id IS NOT NULL
GROUP BY ROLLUP (route_id, month_no)
"""


def assert_quantile(value, sorted_values, quantile, relative_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_delay_percentiles_are_within_rank_tolerance(spark, data_dir):
    routes = group_rows(
        run_sql(data_dir, f"SELECT route_id, label FROM {VISITS} WHERE {IS_DELAYED}"),
        "route_id",
    )
    report = collect_rows(punctuality.delay_percentiles(spark, data_dir))
    assert {row["route_id"]: row["n_delayed"] for row in report} == {
        name: len(rows) for name, rows in routes.items()
    }
    for row in report:
        for name, quantile in punctuality.PERCENTILES.items():
            assert_quantile(
                row[name],
                sorted(visit["label"] for visit in routes[row["route_id"]]),
                quantile,
                0.001,
            )


def test_merged_quantile_sketches_stay_within_error_bound(spark, monkeypatch):
    monkeypatch.setattr(sketches, "BUNDLE_PARTITIONS", 2)
    df = (
        spark.range(0, 60_000, numPartitions=12)
        .filter("id < 20000 OR id % 7 = 0")
        .selectExpr("id % 2 AS side", "id")
    )

    quantiles_df = sketches.quantile_grids(df, "side", [col("id").cast("double")], 200)

    assert "Coalesce" not in get_executed_plan(quantiles_df)
    for parity, n_rows, (grid,) in quantiles_df.collect():
        sorted_values = [
            number
            for number in range(parity, 60_000, 2)
            if number < 20_000 or number % 7 == 0
        ]
        assert n_rows == len(sorted_values)
        for i, value in enumerate(grid):
            assert_quantile(value, sorted_values, i / 200, 2 / 200)


def assert_trip_estimates(spark, data_dir):
    exact_counts = {
        (row["route_id"], row["month_no"]): row
        for row in run_sql(data_dir, TRIP_COUNTS_SQL)
    }
    report = collect_rows(punctuality.distinct_delayed_trips(spark, data_dir))
    assert len(report) == len(exact_counts)
    for row in report:
        key = row["route_id"], row["month_no"]
        assert row["grain"] == ("route_month", "route", "all")[key.count(None)]
        assert row.pop("n_reports") == exact_counts[key]["n_reports"]
        for column in ("n_trips", "n_delayed_trips"):
            assert row[column] == pytest.approx(exact_counts[key][column], rel=0.05)
    return report


def test_trip_estimates_are_close_to_exact_counts(spark, data_dir):
    assert_trip_estimates(spark, data_dir)


def test_large_trip_estimates_ignore_duplicates_and_row_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sketches, "BUNDLE_PARTITIONS", 2)
    reports_df = spark.range(200_000).selectExpr(
        "'R' AS route_id",
        "string(id) AS trip_id",
        "int(id % 2) AS month_no",
        "double(id % 3) AS departure_diff",
    )
    reports_df.coalesce(1).write.parquet(f"{tmp_path}/once/observations.parquet")
    reports_df.union(reports_df).repartition(7).write.parquet(
        f"{tmp_path}/twice/observations.parquet"
    )
    assert_same_rows(
        *(
            assert_trip_estimates(spark, f"{tmp_path}/{name}")
            for name in ("once", "twice")
        )
    )


def test_bin_edges_are_within_rank_tolerance_with_exact_counts(spark, data_dir):
    records = read_archive_examples(data_dir)
    report = group_rows(
        collect_rows(features.tree_bin_borders(spark, data_dir).orderBy("border_no")),
        "feature",
    )
    assert set(report) == (set(TREE_FEATURES) if records else set())
    for feature, bin_edges in report.items():
        sorted_values = sorted(record[feature] for record in records)
        cumulative_count = 0
        assert [row["border_no"] for row in bin_edges] == list(range(1, 32))
        for row in bin_edges:
            assert_quantile(row["border"], sorted_values, row["border_no"] / 32, 0.005)
            cumulative_count += row["n_records"]
            assert cumulative_count == bisect_right(sorted_values, row["border"])
