"""Vectorized decision tree inference for batches of feature vectors.

This module is serialized with the tasks, so it must not import the rest of the package.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

LEAF = -1

# A tree is an array of nodes with the root at index 0. ``share`` is the node's class 1 probability.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("low", "i4"),
        ("high", "i4"),
        ("share", "f8"),
    ],
    align=True,
)


def to_feature_matrix(vectors: pa.ListArray, num_features: int) -> np.ndarray:
    """Convert the non-null vectors to a matrix with one row per feature."""
    return np.ascontiguousarray(
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_features).T
    )


def mean_shares(
    trees: Sequence[np.ndarray],
    vectors: pa.ListArray,
    num_features: int,
    cuts: Sequence[tuple[float, int]],
) -> pa.ListArray:
    """Return the mean class 1 probability for each vector and ``(depth, num_trees)`` cut.

    A cut uses the first ``num_trees`` trees, truncated at ``depth``. Each tree is traversed once for all cuts.
    Null vectors produce null.
    """
    means = predict_proba_by_cut(
        trees, to_feature_matrix(vectors, num_features), cuts
    ).T
    offsets = np.concatenate(
        [[0], np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False))]
    ) * len(cuts)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), means.ravel(), mask=vectors.is_null()
    )


def predict_proba_by_cut(
    trees: Sequence[np.ndarray], features: np.ndarray, cuts: Sequence[tuple[float, int]]
) -> np.ndarray:
    """Compute :func:`mean_shares` for a matrix with one row per feature, returning one row per cut."""
    totals = np.zeros((len(cuts), features.shape[1]))
    for tree_index, tree in enumerate(trees):
        depths = sorted({depth for depth, num_trees in cuts if tree_index < num_trees})
        proba_by_depth = dict(
            zip(depths, _descend(tree, features, depths), strict=True)
        )
        for cut_index, (depth, num_trees) in enumerate(cuts):
            if tree_index < num_trees:
                totals[cut_index] += proba_by_depth[depth]
    return totals / [[num_trees] for _, num_trees in cuts]


def _descend(
    tree: np.ndarray, features: np.ndarray, depths: Sequence[float]
) -> Iterator[np.ndarray]:
    """Yield every vector's class 1 probability at each of ``depths``, which must be ascending.

    Leaves point to themselves, so each step is branchless and vectors that have reached a leaf only need to be
    removed from the active set periodically.
    """
    num_rows = features.shape[1]
    is_leaf = tree["feature"] == LEAF
    feature_offsets = np.maximum(tree["feature"], 0, dtype=np.intp) * num_rows
    thresholds = tree["threshold"].copy()
    probabilities = tree["share"].copy()
    children = np.empty(2 * len(tree), np.intp)
    leaf_ids = np.flatnonzero(is_leaf)
    children[0::2], children[1::2] = tree["high"], tree["low"]
    children[2 * leaf_ids] = children[2 * leaf_ids + 1] = leaf_ids

    node_ids = np.zeros(num_rows, np.intp)
    active_rows = np.arange(num_rows)
    level = 0
    active_nodes = node_ids.copy()
    for depth in depths:
        while len(active_rows) and level < depth:
            goes_low = features.take(
                feature_offsets.take(active_nodes) + active_rows
            ) <= thresholds.take(active_nodes)
            active_nodes = children.take(active_nodes + active_nodes + goes_low)
            level += 1
            if level % 2 == 0 and 3 * np.count_nonzero(
                at_leaf := is_leaf.take(active_nodes)
            ) > len(active_nodes):
                node_ids[active_rows] = active_nodes
                remaining = np.flatnonzero(~at_leaf)
                active_rows = active_rows.take(remaining)
                active_nodes = active_nodes.take(remaining)
        node_ids[active_rows] = active_nodes
        yield probabilities.take(node_ids)
