"""Finds each vector's exit leaves without traversing the trees, as in QuickScorer (Lucchese et al., 2015).

Each leaf is assigned a bit. A feature value maps to a bitmask of the leaves it can reach, so ANDing the masks of all
features leaves exactly one bit set per tree. Swapping one input then takes a single lookup for the whole forest.
This module is pickled by value, so its only import from the package may be ``tree_walk``, also pickled by value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import iand

import numpy as np

from txnscore.models.tree_walk import LEAF

_BITS = 64
# Mask size scales with leaf count and traversal only with depth, so traversal suits larger trees and forests better.
_MAX_LEAVES = 512
_MAX_TABLE_WORDS = 8_000_000
_MAX_COMBINATIONS = 256

# A table of masks, and each vector's index into it.
Lookup = tuple[np.ndarray, np.ndarray]


class LeafMasks:
    """Leaf bitmasks for each feature and bin between its thresholds. A mask has one column of 64-bit words per tree."""

    def __init__(self, trees: Sequence[np.ndarray], n_features: int):
        self.shape = (-(-max(map(_leaf_count, trees)) // _BITS), len(trees))
        nodes = np.concatenate(list(trees))
        self._thresholds = [
            np.unique(nodes["threshold"][nodes["feature"] == feature])
            for feature in range(n_features)
        ]
        self._tables = [
            np.empty((len(thresholds) + 1, *self.shape), np.uint64)
            for thresholds in self._thresholds
        ]
        self._shares = np.zeros((len(trees), self.shape[0] * _BITS))
        for tree_idx, tree in enumerate(trees):
            min_bins, max_bins = self._reach(tree_idx, tree)
            for feature, table in enumerate(self._tables):
                bins = np.arange(len(table))[:, None]
                reachable = (min_bins[:, feature] <= bins) & (
                    bins <= max_bins[:, feature]
                )
                table[:, :, tree_idx] = np.packbits(
                    reachable, axis=1, bitorder="little"
                ).view("<u8")

    @staticmethod
    def suit(trees: Sequence[np.ndarray]) -> bool:
        """Return whether the forest is small enough for bitmask scoring and has no NaN thresholds."""
        leaf_counts = []
        for tree in trees:
            leaf_counts.append(_leaf_count(tree))
            if leaf_counts[-1] > _MAX_LEAVES or np.isnan(tree["threshold"]).any():
                return False
        return (
            sum(leaf_counts) * len(trees) * -(-max(leaf_counts) // _BITS)
            <= _MAX_TABLE_WORDS
        )

    def lookups(self, features: np.ndarray, values: np.ndarray) -> list[Lookup]:
        """Return the mask lookups for the given features. The first axis of ``values`` is indexed by feature.

        Features with few thresholds, such as one-hot indicators, share a single table of their bin combinations.
        """
        mask_lookups = []
        for feature in features:
            table = self._tables[feature]
            indices = np.searchsorted(self._thresholds[feature], values[feature])
            if (
                mask_lookups
                and len(mask_lookups[-1][0]) * len(table) <= _MAX_COMBINATIONS
            ):
                prev_table, prev_indices = mask_lookups.pop()
                table, indices = (prev_table[:, None] & table).reshape(
                    -1, *self.shape
                ), prev_indices * len(table) + indices
            mask_lookups.append((table, indices))
        return mask_lookups

    def mean_shares(self, leaf_indices: np.ndarray) -> np.ndarray:
        """Average the leaf probabilities, summing in tree order. The first axis of ``leaf_indices`` is the tree."""
        totals = np.zeros(leaf_indices.shape[1:])
        for probabilities, exit_leaves in zip(self._shares, leaf_indices, strict=True):
            totals += probabilities.take(exit_leaves)
        return totals / len(self._shares)

    def _reach(self, tree_idx: int, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Store a tree's leaf probabilities, and return the inclusive bin range per feature that reaches each leaf."""
        min_bins = np.zeros((self._shares.shape[1], len(self._tables)), np.intp)
        max_bins = min_bins - 1
        nodes = tree.tolist()
        leaf_idx = 0
        stack = [
            (
                0,
                [0] * len(self._tables),
                [len(thresholds) for thresholds in self._thresholds],
            )
        ]
        while stack:
            node_idx, lower, upper = stack.pop()
            feature, threshold, left, right, probability = nodes[node_idx]
            if feature == LEAF:
                (
                    min_bins[leaf_idx],
                    max_bins[leaf_idx],
                    self._shares[tree_idx, leaf_idx],
                ) = (lower, upper, probability)
                leaf_idx += 1
                continue
            split_bin = int(self._thresholds[feature].searchsorted(threshold))
            left_upper = upper.copy()
            right_lower = lower.copy()
            left_upper[feature], right_lower[feature] = min(
                upper[feature], split_bin
            ), max(lower[feature], split_bin + 1)
            stack += [(left, lower, left_upper), (right, right_lower, upper)]
        return min_bins, max_bins


def intersect_leaf_masks(lookups: Sequence[Lookup], selection: tuple) -> np.ndarray:
    """Return the bitwise AND of the masks from all lookups, for each vector indexed by ``selection``."""
    return reduce(
        iand, (table.take(indices[selection], axis=0) for table, indices in lookups)
    )


def masks_to_leaf_indices(masks: np.ndarray) -> np.ndarray:
    """Return the index of the single set bit for each tree and vector. Overwrites ``masks`` in place."""
    masks -= np.uint64(1)
    *lower_word_counts, leaf_indices = np.moveaxis(
        np.bitwise_count(masks), -2, 0
    ).astype(np.uint16, order="C")
    for bit_count in reversed(lower_word_counts):
        leaf_indices *= bit_count == _BITS
        leaf_indices += bit_count
    return np.moveaxis(leaf_indices, -1, 0)


def _leaf_count(tree: np.ndarray) -> int:
    return np.count_nonzero(tree["feature"] == LEAF)
