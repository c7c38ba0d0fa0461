"""Tests for the refine job and backfills, using hand-computed expected values."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lateline.functions.ids import route_number, stop_number
from lateline.plans import archive
from lateline.schemas import OBSERVATIONS, WEATHER
from lateline.sources.feeds import StoredFeed
from lateline.sources.stores import ReloadableTables
from lateline.sources.workspace import create_dataframe
from lateline.streaming.refine import RefineOutputs, RefineSettings, refine_job
from tests import brute_force
from tests.support import (
    DEFAULT_REPORT,
    make_messages,
    assert_same_rows,
    make_report_payload,
    collect_rows,
    read_table_rows,
    write_table,
)

ID_CASES = [
    ("OP_0050", 50, 50),
    ("OP_F01234", None, 1234),
    ("OP_101234", 101234, 1234),
    ("OP_12_9", 12, 2),
    ("OP_-5", -5, 5),
    ("OP_ 12", None, 12),
    ("OP_12\n", None, None),
    ("OP_1.5", None, None),
    ("OP_CSF01234", None, None),
    ("OP_2147483648", None, 147483648),
    ("OP_99999999999", None, None),
    ("OP__12", None, None),
    ("OP_F", None, None),
    ("OP_", None, None),
    ("OP", None, None),
    (None, None, None),
]

SECOND_READING = dict(
    temperature=12,
    humidity=70,
    pressure=1012,
    snow=0.5,
    rain=2,
    visibility=7000,
    alert=1,
)
OTHER_STOP = dict(route_id="OP_3040", stop_id="OP_108591")
SMALL_STOP = dict(route_id="OP_0007", stop_id="OP_F00002", departure_diff=5)
MESSAGES = [
    (0, make_report_payload(departure_diff=120, arrival_diff=50)),
    (
        0,
        make_report_payload(
            departure_diff=-30, arrival_diff=10, vehicle_model="tram", **SECOND_READING
        ),
    ),
    (0, make_report_payload(last_update_time=1001)),
    (0, make_report_payload(trip_id="T2")),
    (0, make_report_payload(trip_id="T3", departure_diff=0, **OTHER_STOP)),
    (0, make_report_payload(trip_id="T4", departure_diff=1_500_000, **OTHER_STOP)),
    (0, make_report_payload(trip_id="T5", departure_diff=1_499_999, **OTHER_STOP)),
    (0, make_report_payload(**SMALL_STOP)),
    (0, make_report_payload(**SMALL_STOP, **dict.fromkeys(WEATHER))),
    (1, make_report_payload(departure_diff=15)),
    (2, make_report_payload(departure_diff=-5)),
]


def parse_id_numbers(spark, raw_ids):
    ids_df = create_dataframe(
        spark, [{"id": raw_id} for raw_id in raw_ids], {"id": "string"}
    )
    return [
        tuple(row)
        for row in ids_df.select("id", route_number("id"), stop_number("id")).collect()
    ]


def test_parses_route_and_stop_numbers(spark):
    assert parse_id_numbers(spark, [raw_id for raw_id, _, _ in ID_CASES]) == ID_CASES


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("__00179+- \nF٣🚌", max_size=14), min_size=50, max_size=100))
def test_id_parsing_matches_reference(spark, raw_ids):
    expected = [
        (
            raw,
            brute_force.parse_id_number(raw),
            brute_force.parse_id_number(raw, skip=1),
        )
        for raw in raw_ids
    ]
    assert parse_id_numbers(spark, raw_ids) == expected


def run_refine(folder, messages=MESSAGES, **options):
    write_table(folder, "observation_messages", make_messages(messages))
    feed = StoredFeed.of_table(folder.path, "observation_messages")
    outputs = RefineOutputs.under(folder / "out")
    refine_job(
        feed, outputs, folder / "checkpoint", RefineSettings(**options)
    ).catch_up()
    return outputs


def read_batch_labels(table):
    return sorted(
        (row["batch_id"], json.loads(row["payload"])["label"])
        for row in collect_rows(table.read())
    )


def test_sums_labels_per_batch_and_gate_drops_batches_without_delay(folder):
    outputs = run_refine(folder)

    trainable = [(0, 10), (0, 45), (0, 45), (0, 90), (0, 1_499_999), (1, 15)]
    assert read_batch_labels(outputs.examples) == trainable
    assert read_batch_labels(outputs.refined) == sorted(
        [*trainable, (0, 0), (0, 1_500_000)]
    )

    refined = dict(outputs.refined.read().select("message_id", "payload").collect())
    examples = dict(outputs.examples.read().select("message_id", "payload").collect())
    assert refined[0] == (
        '{"month":11,"dayOfWeek":2,"hour":8,"routeId":50,"stopId":1234,"temperature":11.0,"humidity":75.0,'
        '"pressure":1011.0,"snow":0.25,"rain":1.5,"visibility":8000.0,"alert":1,"label":90.0}'
    )
    assert (
        examples[0]
        == '{"label":90.0,"features":{"values":[50.0,1234.0,11.0,2.0,8.0,1.0,11.0,1.75,8000.0]}}'
    )
    assert json.loads(refined[7])["pressure"] == 505


def test_gate_can_be_disabled(folder):
    assert (2, -5) in read_batch_labels(run_refine(folder, gate=False).refined)


def test_supports_arrival_delay_label_and_preview(folder, capsys):
    assert read_batch_labels(
        run_refine(folder, label="arrival_diff", preview_rows=10).examples
    ) == [(0, 60)]
    assert "|60.0 |" in capsys.readouterr().out


def test_strict_mode_fails_on_invalid_id(folder):
    with pytest.raises(Exception, match="message 0 of batch 3: the stop id"):
        run_refine(folder, [(3, make_report_payload(stop_id="OP_F"))], strict=True)


def test_backfill_overwrites_only_reloaded_batches(spark, folder):
    def run_backfill(*overrides):
        observations = create_dataframe(
            spark, [{**DEFAULT_REPORT, **row} for row in overrides], OBSERVATIONS
        )
        tables = archive.backfill(observations, folder)
        refined = tables.read("refined")
        quarantine = tables.read("quarantine")
        return (
            sorted(refined.select("batch_id", "label").collect()),
            quarantine.select("batch_id", "stage").collect(),
        )

    initial = [
        {"batch_id": 1},
        {"batch_id": 2},
        {"batch_id": 3},
        {"batch_id": 4, "route_id": "OP"},
    ]
    assert (
        run_backfill(*initial)
        == run_backfill(*initial)
        == ([(1, 45), (2, 45), (3, 45)], [(4, "route")])
    )

    corrected = [
        {"batch_id": 2, "departure_diff": 7.0},
        {"batch_id": 3, "snow": math.inf},
        {"batch_id": 4},
    ]
    assert run_backfill(*corrected) == ([(1, 45), (2, 7), (4, 45)], [(3, "measure")])
    assert len(ReloadableTables(folder, archive.BACKFILL_TABLES).superseded()) == 1


def test_envelopes_without_a_vehicle_are_quarantined_once(spark, awkward_dir, tmp_path):
    archive.envelope_backfill(spark, awkward_dir, str(tmp_path))
    assert [
        row.envelope_id
        for row in spark.read.parquet(f"{tmp_path}/quarantine/version-*").collect()
    ] == [99]


def test_backfill_of_converted_envelopes_is_idempotent(spark, sample_dir, folder):
    archive.envelope_backfill(spark, sample_dir).write.parquet(
        f"{folder}/observations.parquet"
    )
    first, second = (
        collect_rows(archive.refine_backfill(spark, folder.path, f"{folder}/refined"))
        for _ in range(2)
    )
    assert first
    assert_same_rows(second, first)


def test_train_test_split_is_complete_proportional_and_independent_of_file_layout(
    spark, sample_dir, tmp_path
):
    records = read_table_rows(sample_dir, "delay_records")
    delayed = list(filter(brute_force.is_delayed, records))

    split_rows = collect_rows(archive.split_delay_records(spark, sample_dir))

    assert sorted(row["record_id"] for row in split_rows) == sorted(
        row["record_id"] for row in delayed
    )
    train_ids = {row["record_id"] for row in split_rows if row["is_train"]}
    by_route, by_month = (
        brute_force.group_rows(delayed, column).values()
        for column in ("route_no", "month_no")
    )
    for group in [delayed, *by_route, *by_month]:
        n_train = sum(row["record_id"] in train_ids for row in group)
        assert abs(n_train - 0.7 * len(group)) <= 5 * math.sqrt(0.21 * len(group)) + 1
    reordered_dir = write_table(tmp_path, "delay_records", records[::-1], n_files=5)
    assert_same_rows(archive.split_delay_records(spark, reordered_dir), split_rows)
