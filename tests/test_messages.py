import json
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lateline.operators import decode, encode
from lateline.plans import messages
from lateline.schemas import DELAY_RECORDS, MESSAGES, REPORT, json_name
from lateline.sources.workspace import create_dataframe
from tests import brute_force
from tests.support import (
    make_messages,
    assert_same_rows,
    make_example_payload,
    make_report_payload,
    collect_rows,
    read_table_rows,
    write_table,
)

REFINED_JSON_NAMES = "month dayOfWeek hour routeId stopId temperature humidity pressure snow rain visibility alert label"


def test_vehicle_messages_are_decoded_or_quarantined(spark, data_dir, tmp_path):
    raw_rows = read_table_rows(data_dir, "observation_messages")
    expected = [
        {**row, **report}
        for row in raw_rows
        if (report := brute_force.decode_report(row["payload"]))
    ]

    decoded_df = messages.decode_observations(spark, data_dir, str(tmp_path))

    assert_same_rows(
        decoded_df,
        brute_force.select_columns(expected, ["message_id", "batch_id", *REPORT]),
    )
    if raw_rows:
        quarantined_df = spark.read.parquet(f"{tmp_path}/*/outcome=quarantined").filter(
            "length(reason) > 0"
        )
        assert quarantined_df.count() == len(raw_rows) - len(expected)


def test_rejected_messages_include_first_failed_stage_and_payload(spark, data_dir):
    raw_rows = read_table_rows(data_dir, "observation_messages")
    expected = [
        {**row, "stage": stage}
        for row in raw_rows
        if (stage := brute_force.get_rejection_stage(row["payload"]))
    ]

    rejected_df = messages.rejected_observations(spark, data_dir)

    assert_same_rows(
        rejected_df.drop("reason"),
        brute_force.select_columns(
            expected, ["message_id", "batch_id", "payload", "stage"]
        ),
    )
    assert all(row["reason"] for row in collect_rows(rejected_df))


def test_rejection_reason_identifies_invalid_field(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "observation_messages",
        make_messages([(1, make_report_payload(day_of_week=2.5))]),
    )
    assert (
        messages.rejected_observations(spark, data_dir).first().reason
        == "dayOfWeek is not a valid int"
    )


def test_strict_mode_raises_only_on_rejected_messages(spark, awkward_dir, tmp_path):
    with pytest.raises(decode.RejectedMessageError):
        messages.rejected_observations(spark, awkward_dir, strict=True)
    clean_dir = write_table(
        tmp_path, "observation_messages", make_messages([(1, make_report_payload())])
    )
    assert messages.rejected_observations(spark, clean_dir, strict=True).isEmpty()


def test_every_example_message_is_marked_accepted_or_rejected(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "example_messages"):
        label, x = brute_force.decode_example(row["payload"]) or (None, [None] * 9)
        features = {f"f{i}": value for i, value in enumerate(x)}
        expected.append(
            {**row, "accepted": label is not None, "label": label, **features}
        )

    decoded_df = messages.decode_examples(spark, data_dir)

    assert_same_rows(
        decoded_df, brute_force.select_columns(expected, decoded_df.columns)
    )


def test_audit_counts_top_level_fields_once_per_message(spark, data_dir):
    ids_by_batch_and_field = defaultdict(list)
    for row in read_table_rows(data_dir, "observation_messages"):
        for name in brute_force.parse_object(row["payload"]) or ():
            ids_by_batch_and_field[row["batch_id"], name].append(row["message_id"])
    known = set(map(json_name, REPORT))
    expected = [
        dict(
            batch_id=batch_id,
            field_name=name,
            n_messages=len(ids),
            is_known=name in known,
            first_message_id=min(ids),
        )
        for (batch_id, name), ids in ids_by_batch_and_field.items()
    ]
    assert_same_rows(messages.payload_field_audit(spark, data_dir), expected)


def test_refined_messages_round_trip(spark, data_dir):
    records = {
        row.pop("record_id"): row for row in read_table_rows(data_dir, "delay_records")
    }

    exported = collect_rows(messages.export_refined_messages(spark, data_dir))

    assert sorted(row["record_id"] for row in exported) == sorted(records)
    for row in exported:
        fields = json.loads(row["payload"])
        assert list(fields) == REFINED_JSON_NAMES.split()
        assert repr([row["batch_id"], *fields.values()]) == repr(
            list(records[row["record_id"]].values())
        )


def test_example_messages_round_trip(spark, data_dir):
    expected = {
        row["record_id"]: (
            row["batch_id"],
            row["label"],
            {"label": row["label"], "features": {"values": row["x"]}},
        )
        for row in brute_force.read_archive_examples(data_dir)
    }

    exported = collect_rows(messages.export_example_messages(spark, data_dir))

    assert len(exported) == len(expected)
    parsed = {
        row["record_id"]: (row["batch_id"], row["label"], json.loads(row["payload"]))
        for row in exported
    }
    assert parsed == expected


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=50, max_size=100
    )
)
def test_refined_message_round_trip_preserves_finite_floats(spark, numbers):
    df = create_dataframe(
        spark,
        [{**dict.fromkeys(DELAY_RECORDS, 1), "label": x} for x in numbers],
        DELAY_RECORDS,
    )
    decoded_df = decode.decode_refined_messages(
        encode.encode_refined_messages(df, "record_id")
    )
    assert [row.label for row in decoded_df.collect()] == numbers


def make_corrupted_messages(payload):
    """Generate fuzzed messages by truncating the payload or inserting, replacing or deleting a character."""
    rng = random.Random(4)
    variants = [payload[:length] for length in range(len(payload))]
    for _ in range(3000):
        pos = rng.randrange(len(payload) + 1)
        variants.append(
            payload[:pos]
            + rng.choice(["", *'{}[]:,"e.-0 '])
            + payload[pos + rng.randrange(2) :]
        )
    return make_messages((0, variant) for variant in variants)


def test_decoding_corrupted_vehicle_messages_matches_reference(spark):
    raw_rows = make_corrupted_messages(make_report_payload())
    expected = [
        {**row, **report}
        for row in raw_rows
        if (report := brute_force.decode_report(row["payload"]))
    ]
    decoded_df = decode.filter_accepted(
        decode.decode_reports(create_dataframe(spark, raw_rows, MESSAGES))
    )
    assert_same_rows(
        decoded_df, brute_force.select_columns(expected, decoded_df.columns)
    )


def test_decoding_corrupted_example_messages_matches_reference(spark):
    raw_rows = make_corrupted_messages(
        make_example_payload(90.5, [50, 1234.0, 11, 2, 8])
    )
    decoded_df = decode.filter_accepted(
        decode.decode_example_messages(create_dataframe(spark, raw_rows, MESSAGES))
    )
    expected = [
        (row["message_id"], 0, row["label"], *row["x"])
        for row in brute_force.decode_example_messages(raw_rows)
    ]
    assert sorted(decoded_df.collect()) == expected
