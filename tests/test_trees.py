import json
import pickle
import random
from itertools import combinations

import numpy as np
import pytest

from lateline.functions.features import TREE_FEATURES
from lateline.models.tree import scoring, structure
from lateline.models.tree.borders import pick_thresholds
from lateline.models.tree.growth import grow_trees
from lateline.models.tree.scoring import score
from lateline.models.tree.settings import TreeSettings
from lateline.models.tree.spark_ml import MAX_DEPTH, build_estimator
from lateline.models.tree.store import TreeStore, held_out_errors
from lateline.models.tree.structure import BLOCK_HEIGHT, with_single_tree_id, node_paths
from lateline.plans import saved_models, tree_fits
from lateline.plans.inputs import delayed_records, split_records
from lateline.schemas import MESSAGES, TREE_NODES
from lateline.sources.feeds import StoredFeed
from lateline.sources.tables import VersionedTable, read_table
from lateline.sources.workspace import materialise, create_dataframe
from lateline.streaming import trees
from tests import brute_force
from tests.brute_force import (
    read_archive_examples,
    index_nodes_by_id,
    group_rows,
    is_leaf,
    extract_labels,
    select_columns,
    group_records_by_node,
    split_train_test,
)
from tests.support import (
    add_file,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    read_table_rows,
    write_table,
)

RECORD_SCHEMA = dict.fromkeys([*TREE_FEATURES, "label"], "double")


def make_records_df(spark, rows):
    return create_dataframe(
        spark,
        [{**dict.fromkeys(RECORD_SCHEMA, 1.0), **row} for row in rows],
        RECORD_SCHEMA,
    )


def mean_squared_error(rows):
    return np.mean([(row["label"] - row["prediction"]) ** 2 for row in rows])


def assert_leaves_fit(rows, train_rows):
    """Assert that leaves have disjoint bounding boxes and each predicts the mean label of its training rows.

    Each leaf must contain at least five of ``train_rows``, or all of them if there are fewer.
    """
    rows_by_leaf = group_rows(rows, "leaf_id")
    train_by_leaf = group_rows(train_rows, "leaf_id")
    bounding_boxes = []
    for leaf_id, leaf_rows in rows_by_leaf.items():
        assert len(train_by_leaf[leaf_id]) >= min(5, len(train_rows))
        assert np.allclose(
            [row["prediction"] for row in leaf_rows],
            extract_labels(train_by_leaf[leaf_id]).mean(),
            rtol=1e-12,
        )
        features = np.array(
            [[row[name] for name in TREE_FEATURES] for row in leaf_rows]
        )
        bounding_boxes.append((features.min(axis=0), features.max(axis=0)))
    assert all(
        ((a[1] < b[0]) | (b[1] < a[0])).any()
        for a, b in combinations(bounding_boxes, 2)
    )


@pytest.mark.parametrize(
    ("n_late", "threshold", "n_nodes", "error"), [(5, 12.5, 3, 0.0), (4, None, 1, 1.0)]
)
def test_split_requires_five_rows_per_child(spark, n_late, threshold, n_nodes, error):
    records = make_records_df(
        spark,
        [{"hour_no": 8, "label": 60}] * 5 + [{"hour_no": 17, "label": 180}] * n_late,
    )
    nodes = grow_trees(records)
    assert (nodes.orderBy("node_id").first().threshold, nodes.count()) == (
        threshold,
        n_nodes,
    )
    scored = score(records, nodes).selectExpr("*", "false AS is_train")
    assert held_out_errors(scored).first().exact_match_error == error


@pytest.mark.parametrize("task_rows", [10, 1000])
def test_floating_point_error_does_not_split_constant_labels(spark, task_rows):
    records = make_records_df(
        spark, [{"hour_no": i % 24, "label": 0.1} for i in range(300)]
    )
    assert grow_trees(records, task_rows=task_rows).count() == 1


@pytest.mark.parametrize(
    ("settings", "task_rows"), [(TreeSettings(), 15), (TreeSettings(max_depth=2), 30)]
)
def test_distributed_and_task_local_training_produce_same_trees(
    spark, awkward_dir, settings, task_rows
):
    records = delayed_records(spark, awkward_dir)
    task_local_nodes = grow_trees(records, settings, by="month_no")
    assert_same_rows(
        grow_trees(records, settings, by="month_no", task_rows=task_rows),
        task_local_nodes,
    )


def test_splits_match_spark_ml_when_every_value_has_its_own_bin(spark):
    rng = random.Random(3)
    rows = [{name: rng.randrange(20) for name in TREE_FEATURES} for _ in range(800)]
    records = make_records_df(
        spark,
        [
            {**row, "label": row["rain"] * row["hour_no"] + rng.gauss(0, 9)}
            for row in rows
        ],
    )

    expected = build_estimator(TreeSettings()).fit(records).transform(records)

    scored = score(records, grow_trees(records, task_rows=300))
    assert_same_rows(
        scored.select("label", "prediction"), expected.select("label", "prediction")
    )


@pytest.mark.parametrize("frequent", [0, 20, 59])
def test_skewed_values_yield_full_set_of_distinct_thresholds(frequent):
    thresholds = pick_thresholds(
        np.array([*range(60), *[frequent] * 900], dtype=float), n_bins=32
    )
    assert len(thresholds) == 31 and (np.diff(thresholds) > 0).all()
    assert {frequent - 0.5, frequent + 0.5} - {-0.5, 59.5} <= set(thresholds)


@pytest.mark.parametrize("limit", [0, 100])
def test_scores_match_when_tree_exceeds_broadcast_limit(
    spark, awkward_dir, monkeypatch, limit
):
    monkeypatch.setattr(scoring, "_RECORDS_PER_TASK", 50)
    records = read_table(spark, awkward_dir, "delay_records")
    nodes = read_table(spark, awkward_dir, "tree_nodes")
    forest = nodes.selectExpr("*", "explode(array(1L, 2L)) AS tree_id")
    expected = score(records, forest, by="month_no")
    assert not expected.filter(f"n_splits > {BLOCK_HEIGHT}").isEmpty()
    assert_same_rows(
        score(records, forest, by="month_no", broadcast_nodes=limit), expected
    )


def make_full_tree(spark, depth):
    """Build a full binary tree where internal nodes route hours after 12 right and each node predicts its own id."""
    split_exprs = {
        "left_child": "2 * id",
        "right_child": "2 * id + 1",
        "feature_index": "4",
        "threshold": "12D",
    }
    columns = [
        f"if(id < {2**depth}, {expr}, NULL) AS {name}"
        for name, expr in split_exprs.items()
    ]
    return spark.range(1, 2 ** (depth + 1)).selectExpr(
        "id AS node_id", *columns, "double(id) AS prediction"
    )


def test_filtering_scored_records_evaluates_udf_once(spark):
    records = make_records_df(spark, [{"hour_no": 8}, {"hour_no": 17}])
    scored = score(records, make_full_tree(spark, 2)).dropna(subset="leaf_id")
    assert get_executed_plan(scored).count("ArrowEvalPython") == 1
    assert sorted(scored.select("hour_no", "leaf_id", "prediction").collect()) == [
        (8, 4, 4),
        (17, 7, 7),
    ]


def test_broadcast_tree_uses_at_most_25_bytes_per_node(spark):
    nodes = with_single_tree_id(make_full_tree(spark, 15)).toArrow()
    assert len(pickle.dumps(vars(scoring._Forest.of(nodes)))) <= 25 * len(nodes)


def test_chunked_traversal_assigns_correct_leaves(spark, monkeypatch):
    monkeypatch.setattr(scoring, "_RECORDS_PER_WALK", 5)
    scored = score(
        make_records_df(spark, [{"hour_no": hour} for hour in range(24)]),
        make_full_tree(spark, 2),
        broadcast_nodes=0,
    )
    assert sorted(scored.select("hour_no", "leaf_id").collect()) == list(
        enumerate([4] * 13 + [7] * 11)
    )


def test_large_trained_trees_are_scored_without_computing_node_paths(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(scoring, "BLOCK_HEIGHT", 5)
    records = delayed_records(spark, awkward_dir)
    nodes = materialise(grow_trees(records, by="month_no"))
    expected = score(records, nodes, by="month_no")
    monkeypatch.delattr(structure, "node_paths")
    assert not expected.filter("n_splits > 5").isEmpty()
    assert_same_rows(score(records, nodes, by="month_no", broadcast_nodes=0), expected)


def test_join_based_node_paths_match_in_memory_paths(spark, awkward_dir):
    nodes = with_single_tree_id(read_table(spark, awkward_dir, "tree_nodes"))
    assert_same_rows(node_paths(nodes, in_memory_nodes=0), node_paths(nodes))


def test_tree_beats_mean_baseline_on_held_out_records(spark, sample_dir, folder):
    records_by_id = {row["record_id"]: row for row in read_archive_examples(sample_dir)}

    scored = tree_fits.tree_train_and_score(spark, sample_dir, folder.path)

    assert_same_rows(
        scored.select("record_id", "is_train"),
        select_columns(records_by_id.values(), ["record_id", "is_train"]),
    )
    train, test = split_train_test(
        [{**records_by_id[row["record_id"]], **row} for row in collect_rows(scored)]
    )
    assert_leaves_fit(train + test, train)
    assert (
        mean_squared_error(train) < extract_labels(train).var() / 2
        and mean_squared_error(test) < extract_labels(test).var()
    )
    errors = VersionedTable(folder / "errors").read({"mse": "double"})
    assert errors.first().mse == pytest.approx(mean_squared_error(test))


def test_saved_tree_is_reused_only_on_request(spark, awkward_dir, tmp_path):
    def count_leaves(**options):
        scored = tree_fits.tree_train_and_score(
            spark, awkward_dir, str(tmp_path), **options
        )
        return scored.select("leaf_id").distinct().count()

    assert (
        count_leaves(reuse=True, settings=TreeSettings(max_depth=1))
        == count_leaves(reuse=True)
        == 2
    )
    assert count_leaves() > 2
    assert (
        json.loads(max(tmp_path.glob("model/*/settings.json")).read_text())["growth"][
            "max_depth"
        ]
        == 30
    )


def test_exported_node_statistics_match_routed_records(spark, data_dir):
    nodes = index_nodes_by_id(collect_rows(tree_fits.tree_node_export(spark, data_dir)))
    records_by_node = group_records_by_node(nodes, read_archive_examples(data_dir))
    assert set(records_by_node) == set(nodes)
    for node_id, node in nodes.items():
        assert node["n_rows"] == len(records_by_node[node_id]) >= 5 and node_id < 2**31
        assert node["prediction"] == pytest.approx(
            extract_labels(records_by_node[node_id]).mean()
        )


def test_spark_ml_predictions_match_node_table_predictions(spark, awkward_dir, folder):
    scored = tree_fits.spark_ml_tree_scores(spark, awkward_dir, folder.path)
    nodes = VersionedTable(folder / "nodes").read(TREE_NODES)
    assert_same_rows(
        scored, score(split_records(spark, awkward_dir), nodes).select(scored.columns)
    )
    with pytest.raises(ValueError, match="at most 12 deep"):
        tree_fits.spark_ml_tree_scores(
            spark, awkward_dir, settings=TreeSettings(max_depth=MAX_DEPTH + 1)
        )


def test_depth_search_matches_fitting_each_depth(spark, awkward_dir, folder):
    trials = sorted(
        tree_fits.tree_depth_search(spark, awkward_dir, folder.path).collect()
    )

    assert [trial.max_depth for trial in trials] == [5, 10, 20, 30]
    for trial in trials:
        settings = TreeSettings(max_depth=trial.max_depth)
        train, test = split_train_test(
            collect_rows(
                tree_fits.tree_train_and_score(spark, awkward_dir, settings=settings)
            )
        )
        assert (trial.n_train, trial.n_test, trial.n_leaves) == (
            len(train),
            len(test),
            len(group_rows(train, "leaf_id")),
        )
        assert (trial.train_mse, trial.test_mse) == pytest.approx(
            (mean_squared_error(train), mean_squared_error(test))
        )
        assert trial.baseline_mse == pytest.approx(
            np.mean((extract_labels(test) - extract_labels(train).mean()) ** 2)
        )
    [best_trial] = [trial for trial in trials if trial.is_best]
    assert best_trial == min(trials, key=lambda trial: round(trial.test_mse, 6))
    saved_tree = TreeStore(folder).load()
    assert saved_tree.settings.max_depth == best_trial.max_depth
    assert saved_tree.nodes.filter("left_child IS NULL").count() == best_trial.n_leaves


@pytest.mark.parametrize(
    "job",
    [
        tree_fits.tree_train_and_score,
        tree_fits.tree_depth_search,
        tree_fits.spark_ml_tree_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def prune_recursively(nodes, records):
    records_by_node = group_records_by_node(nodes, records)

    def prune(node):
        rows = records_by_node[node["node_id"]]
        as_leaf = {"node_id": node["node_id"], "is_leaf": True, "n_records": len(rows)}
        as_leaf["best_error"] = float(
            ((extract_labels(rows) - node["prediction"]) ** 2).sum()
        )
        if is_leaf(node):
            return [as_leaf]
        left = prune(nodes[node["left_child"]])
        right = prune(nodes[node["right_child"]])
        subtree_error = left[0]["best_error"] + right[0]["best_error"]
        return (
            [as_leaf]
            if as_leaf["best_error"] <= subtree_error
            else [
                {**as_leaf, "is_leaf": False, "best_error": subtree_error},
                *left,
                *right,
            ]
        )

    return prune(next(iter(nodes.values())))


def test_pruning_matches_reference(spark, data_dir):
    expected = prune_recursively(
        index_nodes_by_id(read_table_rows(data_dir, "tree_nodes")),
        read_archive_examples(data_dir),
    )
    assert_same_rows(saved_models.saved_tree_prune(spark, data_dir), expected)


def test_pruning_is_idempotent(spark, sample_dir, tmp_path):
    pruned = saved_models.saved_tree_prune(
        spark, sample_dir, f"{tmp_path}/tree_nodes.parquet"
    )
    data_dir = write_table(
        tmp_path, "delay_records", read_table_rows(sample_dir, "delay_records")
    )
    assert_same_rows(saved_models.saved_tree_prune(spark, data_dir), pruned)


def assert_matches_trainable_records(rows, data_dir):
    records = brute_force.refine_messages(
        read_table_rows(data_dir, "observation_messages")
    )
    expected = map(brute_force.as_example, filter(brute_force.is_delayed, records))
    columns = ["batch_id", *TREE_FEATURES, "label", "is_train"]
    assert_same_rows(select_columns(rows, columns), select_columns(expected, columns))


def test_stream_fits_one_tree_on_first_training_batch(spark, data_dir):
    rows = collect_rows(trees.tree_stream(spark, data_dir))
    assert_matches_trainable_records(rows, data_dir)
    if rows:
        assert_leaves_fit(
            rows, min(group_rows(split_train_test(rows)[0], "batch_id").items())[1]
        )


def test_stream_can_retrain_per_batch(spark, data_dir, folder):
    rows = collect_rows(trees.tree_stream_retrain(spark, data_dir, folder.path))

    assert_matches_trainable_records(rows, data_dir)
    expected_errors, fitted_batch_ids = [], []
    for batch_id, batch in group_rows(rows, "batch_id").items():
        train, test = split_train_test(batch)
        if not train:
            assert {(row["leaf_id"], row["prediction"]) for row in batch} == {
                (None, None)
            }
            continue
        assert_leaves_fit(batch, train)
        fitted_batch_ids.append(batch_id)
        expected_errors += (
            [{"batch_id": batch_id, "mse": mean_squared_error(test)}] if test else []
        )
    outputs = trees.TreeOutputs.under(folder)
    assert_same_rows(outputs.errors.read().select("batch_id", "mse"), expected_errors)
    assert not rows or {
        node.tree_id for node in outputs.model.load().nodes.collect()
    } == {max(fitted_batch_ids)}


def test_restarted_stream_reuses_tree_and_leaves_earlier_batches_unscored(
    awkward_dir, folder
):
    def is_training_message(message):
        return any(
            brute_force.as_example(record)["is_train"]
            for record in brute_force.refine_messages([message])
        )

    batches = group_rows(
        read_table_rows(awkward_dir, "observation_messages"), "batch_id"
    )
    outputs = trees.TreeOutputs.under(folder / "out")
    for messages in (
        [row for row in batches[11] if not is_training_message(row)] + batches[12],
        batches[14],
    ):
        add_file(folder / "in", messages, MESSAGES)
        trees.tree_job(
            StoredFeed(f"{folder}/in"), outputs, folder / "checkpoint"
        ).catch_up()

    scored_by_batch = group_rows(collect_rows(outputs.predictions.read()), "batch_id")
    assert {row["prediction"] for row in scored_by_batch[11]} == {None}
    assert_leaves_fit(
        scored_by_batch[12] + scored_by_batch[14],
        split_train_test(scored_by_batch[12])[0],
    )
