"""Test that streaming output tables are unaffected by micro-batch boundaries and replays."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lateline.operators import joins
from lateline.schemas import LINEAR_MODELS, OBSERVATIONS
from lateline.sources.feeds import StoredFeed
from lateline.sources.stores import AppendTable, UpsertTable
from lateline.sources.tables import table_path
from lateline.streaming import (
    monitors,
    monitors_sql,
    repeats,
    repeats_sql,
    scoring,
    scoring_sql,
)
from lateline.streaming.repeats import DeduplicationJob
from tests.support import (
    DEFAULT_REPORT,
    add_file,
    assert_same_rows,
    run_sql,
    read_table_rows,
)


def make_file_per_trigger_feed(data_dir, table):
    return replace(StoredFeed.of_table(data_dir, table), files_per_trigger=1)


def run_with_crash_and_restart(make_job):
    """Fail after the second micro-batch is written but before it is committed to the checkpoint, then restart."""
    job = make_job()
    original_process = job.process

    def process_then_fail(batch_df, epoch):
        original_process(batch_df, epoch)
        if epoch == 1:
            raise OSError("lost the cluster")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        job.catch_up()
    make_job().catch_up()


@pytest.mark.parametrize(
    ("monitor", "statement"),
    [
        pytest.param(monitors.VisitTable, monitors_sql.MERGED_VISITS, id="visits"),
        pytest.param(monitors.RouteWindows, monitors_sql.ROUTE_WINDOWS, id="windows"),
        pytest.param(monitors.TripStatus, monitors_sql.TRIP_STATUS, id="trips"),
    ],
)
def test_observation_tables_match_sql_after_restart(
    awkward_dir, folder, monitor, statement
):
    feed = make_file_per_trigger_feed(awkward_dir, "observations")
    run_with_crash_and_restart(
        lambda: monitor(folder / "table").job(feed, folder / "checkpoint")
    )
    assert_same_rows(monitor(folder / "table").read(), run_sql(awkward_dir, statement))


@pytest.mark.parametrize("time_ranges", [joins.TIME_RANGES, 2])
def test_model_error_matches_sql_after_restart(
    awkward_dir, folder, monkeypatch, time_ranges
):
    monkeypatch.setattr(joins, "TIME_RANGES", time_ranges)
    feed = make_file_per_trigger_feed(awkward_dir, "delay_records")
    models = table_path(awkward_dir, "linear_models")
    run_with_crash_and_restart(
        lambda: monitors.ModelError(folder / "table", models).job(
            feed, folder / "checkpoint"
        )
    )
    expected = run_sql(awkward_dir, monitors_sql.DAILY_MODEL_ERROR)
    assert_same_rows(monitors.ModelError(folder / "table", models).read(), expected)


def test_scored_visits_match_sql_after_restart(awkward_dir, folder):
    feed = make_file_per_trigger_feed(awkward_dir, "observations")
    models = table_path(awkward_dir, "linear_models")
    run_with_crash_and_restart(
        lambda: scoring.score_visits_job(
            feed, folder / "table", folder / "checkpoint", models
        )
    )
    predictions_df = AppendTable(folder / "table", scoring.VISIT_PREDICTIONS).read()
    assert_same_rows(predictions_df, run_sql(awkward_dir, scoring_sql.SCORED_VISITS))


def test_scoring_uses_newly_saved_model(folder):
    feed = StoredFeed(f"{folder}/in", OBSERVATIONS)
    job = scoring.score_visits_job(
        feed, folder / "table", folder / "checkpoint", f"{folder}/models"
    )
    for i in (1, 2):
        add_file(
            folder / "models",
            [{"batch_id": i, "weights": [0] * 9, "intercept": 10 * i}],
            LINEAR_MODELS,
        )
        add_file(feed.path, [{"batch_id": i, **DEFAULT_REPORT}], OBSERVATIONS)
        job.catch_up()
    predictions_df = AppendTable(folder / "table", scoring.VISIT_PREDICTIONS).read()
    assert sorted(predictions_df.select("batch_id", "prediction").collect()) == [
        (1, 10),
        (2, 20),
    ]


def test_deduplication_state_persists_across_restarts(awkward_dir, folder):
    rows = read_table_rows(awkward_dir, "observations")
    feed = StoredFeed(f"{folder}/in", OBSERVATIONS, files_per_trigger=1)
    for batch in (rows[:300], rows[300:], rows):
        add_file(feed.path, batch, OBSERVATIONS)

    def make_job():
        return DeduplicationJob(feed, folder / "table", folder / "checkpoint")

    run_with_crash_and_restart(make_job)

    assert_same_rows(
        make_job().reports.read(), run_sql(awkward_dir, repeats_sql.DISTINCT_REPORTS)
    )
    assert "RocksDB" in Path(folder.path, "checkpoint/progress/offsets/0").read_text()


@pytest.mark.parametrize(("n_files", "tasks_per_file"), [(3, 6), (1, 20)])
def test_state_partition_count_scales_with_backlog_size(
    spark, folder, monkeypatch, n_files, tasks_per_file
):
    table_dir = Path(folder.path, "observations.parquet")
    for batch_id in range(n_files):
        rows = [
            {**DEFAULT_REPORT, "batch_id": batch_id, "trip_id": f"T{50 * batch_id + n}"}
            for n in range(100)
        ]
        add_file(table_dir, rows, OBSERVATIONS)
    bytes_per_task = (
        min(file.stat().st_size for file in table_dir.iterdir()) // tasks_per_file
    )
    monkeypatch.setattr(repeats, "STORED_BYTES_PER_TASK", bytes_per_task, raising=False)
    original_conf = spark.conf.getAll

    deduplicated_df = repeats.stream_drop_repeats(spark, folder.path, f"{folder}/out")

    assert_same_rows(
        deduplicated_df, run_sql(folder.path, repeats_sql.DISTINCT_REPORTS)
    )
    changelog_files = list(
        Path(folder.path, "out/checkpoint/progress/state").rglob("*.changelog")
    )
    assert len(changelog_files) >= n_files * tasks_per_file
    assert spark.conf.getAll == original_conf


def test_merge_skips_rewriting_much_larger_span_and_bounds_span_count(spark, folder):
    def open_table():
        return UpsertTable(
            folder,
            {"key": "bigint", "n": "bigint"},
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
            always_rewrite_bytes=0,
        )

    open_table().merge(spark.range(5000).selectExpr("id AS key", "1L AS n"), 0)
    for epoch in (*range(1, 10), 9):
        open_table().merge(
            spark.range(4998, 5001).selectExpr("id AS key", "1L AS n"), epoch
        )

    table = open_table()
    assert table.live_spans()[0] == (0, 0) and len(table.live_spans()) <= 5
    assert len(table.superseded()) == 10 - len(table.live_spans())
    assert table.read().count() == 5001
    assert sorted(table.read().filter("n > 1").collect()) == [
        (4998, 10),
        (4999, 10),
        (5000, 9),
    ]
