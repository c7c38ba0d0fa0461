"""Decision tree hyperparameters and the schema of a fitted tree."""

from dataclasses import dataclass

from lateline.schemas import TREE_NODES, Schema

# Fitted trees use binary heap numbering: the children of node n are 2n and 2n + 1.
ROOT = 1

# Multiple trees (e.g. one per batch) can share a table. ``n_rows`` is the node's training row count.
FITTED_NODES: Schema = {"tree_id": "bigint", **TREE_NODES, "n_rows": "bigint"}

# Relative tolerance for comparing mean labels. Smaller differences are treated as floating-point error.
MEAN_TOLERANCE = 1e-11


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. Each split maximises label variance reduction; a node with no gain becomes a leaf.

    Attributes:
        max_depth: Maximum number of splits between the root and a leaf.
        max_bins: Number of bins per feature. The bin edges are the candidate thresholds.
        min_rows: Minimum number of training rows in each child.
    """

    max_depth: int = 30
    max_bins: int = 32
    min_rows: int = 5

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_depth <= 60
            and 2 <= self.max_bins <= 128
            and self.min_rows >= 1
        ):
            raise ValueError(
                f"need max_depth in 0..60, max_bins in 2..128 and min_rows above 0, not {self}"
            )
