"""Scores a batch of vectors unchanged, and with each input in turn swapped for its value in a donor batch.

Vectors are passed as matrices with one row per feature, and ``inputs`` maps each feature to its input index. Scores
have a baseline row for the unchanged vectors followed by one row per input. The summation order is fixed, so equal
vectors get identical scores. This module is shipped to executors, so it must only import package modules that are
also shipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate

import numpy as np

from txnscore.models.leaf_masks import (
    LeafMasks,
    intersect_leaf_masks,
    masks_to_leaf_indices,
)
from txnscore.models.tree_walk import LEAF

# Maps a batch of vectors and a stack of donor batches to one score matrix per donor batch.
Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Sized so that one input's masks for all donors fit in a CPU core's cache.
_WORDS_PER_BATCH = 100_000


def make_forest_scorer(trees: Sequence[np.ndarray], inputs: np.ndarray) -> Scorer:
    """Build a scorer that uses leaf masks for small trees and traversal for large ones. Both give identical scores."""
    if LeafMasks.suit(trees):
        return partial(_score_with_leaf_masks, LeafMasks(trees, len(inputs)), inputs)
    return lambda own, donors: np.array(
        [mean_shares(trees, inputs, own, donor) for donor in donors]
    )


def dot_products(
    weights: np.ndarray, inputs: np.ndarray, own: np.ndarray, donor: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of the features for the baseline and each swap."""
    totals = np.zeros((inputs.max() + 2, own.shape[1]))
    for weight, swap_index, own_values, donor_values in zip(
        weights, inputs + 1, own, donor, strict=True
    ):
        swapped = totals[swap_index] + weight * donor_values
        totals += weight * own_values
        totals[swap_index] = swapped
    return totals


def mean_shares(
    trees: Sequence[np.ndarray], inputs: np.ndarray, own: np.ndarray, donor: np.ndarray
) -> np.ndarray:
    """Return the mean leaf probability across trees for the baseline and each swap."""
    totals = np.zeros((inputs.max() + 2, own.shape[1]))
    values = np.stack([own, donor])
    for tree in trees:
        _accumulate_tree_scores(totals, tree, inputs, values)
    return totals / len(trees)


def _score_with_leaf_masks(
    forest: LeafMasks, inputs: np.ndarray, own: np.ndarray, donors: np.ndarray
) -> np.ndarray:
    """Score each swap by combining the unchanged inputs' leaf masks once, then intersecting with each donor's mask."""
    values = np.concatenate([own[None], donors]).swapaxes(0, 1)
    lookups = [
        forest.lookups(np.flatnonzero(inputs == input_index), values)
        for input_index in range(inputs.max() + 1)
    ]
    scores = np.empty((len(donors), len(lookups) + 1, own.shape[1]))
    batch_size = max(1, _WORDS_PER_BATCH // (len(donors) * math.prod(forest.shape)))
    full_mask = ~np.uint64(0)
    for start in range(0, own.shape[1], batch_size):
        rows = slice(start, start + batch_size)
        input_masks = [
            intersect_leaf_masks(lookup, np.s_[0, rows]) for lookup in lookups
        ]
        prefix_masks = list(accumulate(input_masks, np.bitwise_and, initial=full_mask))
        suffix_mask = full_mask
        leaves = np.empty((forest.shape[1], *scores[..., rows].shape), np.uint16)
        leaves[:, :, 0] = masks_to_leaf_indices(prefix_masks.pop())[:, None]
        for input_index in reversed(range(len(lookups))):
            masks = intersect_leaf_masks(lookups[input_index], np.s_[1:, rows])
            masks &= prefix_masks.pop() & suffix_mask
            leaves[:, :, input_index + 1] = masks_to_leaf_indices(masks)
            suffix_mask &= input_masks.pop()
        scores[..., rows] = forest.mean_shares(leaves)
    return scores


def _accumulate_tree_scores(
    totals: np.ndarray, tree: np.ndarray, inputs: np.ndarray, values: np.ndarray
) -> None:
    """Add a tree's scores to ``totals``. Traverse each baseline path once, and each swap only from where it diverges."""
    row_count, is_leaf, (own, donor) = totals.shape[1], tree["feature"] == LEAF, values
    features = np.maximum(tree["feature"], 0, dtype=np.intp)
    feature_offsets = features * row_count
    swap_offsets = (inputs.take(features) + 1) * row_count
    thresholds = np.where(is_leaf, np.inf, tree["threshold"])
    probabilities = tree["share"].copy()
    children = np.where(
        is_leaf, np.arange(len(tree)), [tree["high"], tree["low"]]
    ).T.ravel()

    rows = np.arange(row_count)
    base_node = np.zeros(row_count, np.intp)
    on_path = np.ones(totals.size, bool)
    divergences = []
    while not is_leaf.take(base_node).all():
        value_indices = feature_offsets.take(base_node) + rows
        node_thresholds = thresholds.take(base_node)
        goes_low = own.take(value_indices) <= node_thresholds
        diverging = np.flatnonzero(
            goes_low != (donor.take(value_indices) <= node_thresholds)
        )
        score_indices = swap_offsets.take(base_node.take(diverging)) + diverging
        first = np.flatnonzero(on_path.take(score_indices))
        diverging = diverging.take(first)
        score_indices = score_indices.take(first)
        branch = base_node + base_node + goes_low
        on_path[score_indices] = False
        divergences.append(
            (diverging, score_indices, children.take(branch.take(diverging) ^ 1))
        )
        base_node = children.take(branch)

    updates = []
    for rows, score_indices, node in divergences:
        swap_offset = score_indices - rows
        while not is_leaf.take(node).all():
            value_indices = (
                feature_offsets.take(node)
                + rows
                + (swap_offsets.take(node) == swap_offset) * own.size
            )
            node = children.take(
                node + node + (values.take(value_indices) <= thresholds.take(node))
            )
        updates.append(
            (score_indices, totals.take(score_indices) + probabilities.take(node))
        )
    totals += probabilities.take(base_node)
    for score_indices, sums in updates:
        totals.ravel()[score_indices] = sums
