"""Test the refine and learning jobs against row-by-row reference implementations, including incremental runs and restarts."""

import json
from dataclasses import replace

import pytest
from lateline.operators.decode import decode_refined_messages, extract_label
from lateline.plans.messages import export_example_messages
from lateline.schemas import MESSAGES
from lateline.sources.feeds import StoredFeed
from lateline.streaming import chain, refine
from tests import brute_force
from tests.brute_force import learn_online, decode_example_messages, select_columns
from tests.support import (
    add_file,
    make_messages,
    assert_same_rows,
    make_report_payload,
    read_table_rows,
)


def expected_refined_records(data_dir):
    return brute_force.refine_messages(
        read_table_rows(data_dir, "observation_messages")
    )


def expected_refined_examples(data_dir):
    return [
        brute_force.as_example(record)
        for record in expected_refined_records(data_dir)
        if brute_force.is_delayed(record)
    ]


def read_stored_examples(data_dir):
    return decode_example_messages(read_table_rows(data_dir, "example_messages"))


def assert_matches(result_df, expected):
    assert_same_rows(
        result_df, select_columns(expected, result_df.columns), tolerance=1e-8
    )


def test_refined_output_matches_reference(spark, data_dir):
    assert_same_rows(
        refine.refine_stream(spark, data_dir), expected_refined_records(data_dir)
    )


def test_example_output_matches_reference(spark, awkward_dir):
    expected = [
        {**row, **{f"f{i}": x for i, x in enumerate(row["x"])}}
        for row in expected_refined_examples(awkward_dir)
    ]
    assert_matches(refine.refine_stream_examples(spark, awkward_dir), expected)


def test_late_message_is_aggregated_into_its_original_batch(folder):
    outputs = refine.RefineOutputs.under(folder / "out")
    for delays, is_final in (
        ([(0, 7), (1, 10), (2, 100)], False),
        ([(1, 5), (0, -8)], True),
    ):
        add_file(
            folder / "in",
            make_messages(
                (batch_id, make_report_payload(departure_diff=delay))
                for batch_id, delay in delays
            ),
            MESSAGES,
        )
        refine.refine_job(
            StoredFeed(f"{folder}/in"), outputs, folder / "checkpoint"
        ).catch_up(is_final)

    for table in (outputs.refined, outputs.examples):
        assert sorted(table.read().select("batch_id", extract_label()).collect()) == [
            (1, 15),
            (2, 100),
        ]


def test_chained_refine_and_learn_matches_reference(spark, data_dir):
    assert_matches(
        chain.refine_and_learn_stream(spark, data_dir),
        learn_online(expected_refined_examples(data_dir))[0],
    )


def find_batch_ids_for_split(is_train, *feature_lists):
    """Return the batch ids below 100 that assign all the given examples to the requested split (train or test)."""
    padded = [[*features, 0, 0, 0, 0] for features in feature_lists]
    return [
        batch_id
        for batch_id in range(100)
        if all(brute_force.is_in_train_split(batch_id, x) == is_train for x in padded)
    ]
