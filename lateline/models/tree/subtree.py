"""Grow a node's subtree in memory once its training rows fit in a single task."""

import numpy as np
import pyarrow as pa

from lateline.models.tree.settings import MEAN_TOLERANCE, TreeSettings
from lateline.schemas import Schema

# Rows with bin <= ``split_bin`` go left. ``split_bin`` and ``feature_index`` are null for leaves.
BINNED_NODES: Schema = {
    "tree_id": "bigint",
    "node_id": "bigint",
    "n_rows": "bigint",
    "prediction": "double",
    "feature_index": "int",
    "split_bin": "int",
}

_NO_SPLIT = -1


def grow_subtree(rows: pa.Table, settings: TreeSettings) -> pa.Table:
    """Grow the subtree rooted at one node and return it with the `BINNED_NODES` schema.

    ``rows`` holds that node's training rows, with columns ``tree_id``, ``node_id``, ``bins`` and ``label``.
    """
    tree_id = rows["tree_id"][0].as_py()
    node_ids = rows["node_id"][:1].to_numpy()
    labels = rows["label"].to_numpy()
    bins = rows["bins"].combine_chunks().flatten().to_numpy().reshape(len(labels), -1)
    # Each row's index into ``node_ids``, which holds the nodes of the current level.
    node_idx = np.zeros(len(labels), dtype=np.int64)

    levels = []
    while len(node_ids):
        n_rows = np.bincount(node_idx)
        features, split_bins = np.full((2, len(node_ids)), _NO_SPLIT, dtype=np.int32)
        if int(node_ids[0]).bit_length() <= settings.max_depth:
            features, split_bins = _best_splits(
                node_idx, len(node_ids), bins, labels, settings
            )
        is_leaf = features == _NO_SPLIT
        columns = (
            np.full(len(node_ids), tree_id),
            node_ids,
            n_rows,
            np.bincount(node_idx, labels) / n_rows,
            pa.array(features, mask=is_leaf),
            pa.array(split_bins, mask=is_leaf),
        )
        levels.append(pa.table(dict(zip(BINNED_NODES, columns))))

        is_active = ~is_leaf[node_idx]
        node_idx = node_idx[is_active]
        bins = bins[is_active]
        labels = labels[is_active]
        goes_right = (
            bins[np.arange(len(node_idx)), features[node_idx]] > split_bins[node_idx]
        )
        node_idx = 2 * (np.cumsum(~is_leaf) - 1)[node_idx] + goes_right
        node_ids = (2 * node_ids[~is_leaf, None] + [0, 1]).ravel()
    return pa.concat_tables(levels)


def _best_splits(
    node_idx: np.ndarray,
    n_nodes: int,
    bins: np.ndarray,
    labels: np.ndarray,
    settings: TreeSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain feature and bin. Ties are broken by lowest feature index, then lowest bin."""
    features, split_bins = np.full((2, n_nodes), _NO_SPLIT, dtype=np.int32)
    best_gain = np.zeros(n_nodes)
    for feature_idx in range(bins.shape[1]):
        histogram_idx = node_idx * settings.max_bins + bins[:, feature_idx]
        n_left, sum_left = (
            np.bincount(histogram_idx, weights, n_nodes * settings.max_bins)
            .reshape(n_nodes, -1)
            .cumsum(axis=1)
            for weights in (None, labels)
        )
        n_right = n_left[:, -1:] - n_left
        mean_left = sum_left / np.maximum(n_left, 1)
        mean_right = (sum_left[:, -1:] - sum_left) / np.maximum(n_right, 1)
        mean_diff = np.abs(mean_left - mean_right)
        is_valid = (np.minimum(n_left, n_right) >= settings.min_rows) & (
            mean_diff > MEAN_TOLERANCE * np.abs(mean_left)
        )
        gains = np.where(is_valid, mean_diff * mean_diff * n_left * n_right, 0.0)
        gain = gains.max(axis=1)
        improved = gain > best_gain
        best_gain[improved], features[improved], split_bins[improved] = (
            gain[improved],
            feature_idx,
            gains.argmax(axis=1)[improved],
        )
    return features, split_bins
