"""Executor-side random forest training: binning batches of rows and growing trees on the binned rows.

This module is shipped to executors, so it must only import package modules that are also shipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from txnscore.models.packed_trees import pack
from txnscore.models.tree_walk import LEAF, NODE_DTYPE, to_feature_matrix

BINS = 32


def compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return approximately equal-frequency bin thresholds, midway between adjacent values and padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    gaps = np.arange(len(distinct) - 1)
    if len(distinct) > BINS:
        quantile_indices = np.searchsorted(
            counts.cumsum(), np.arange(1, BINS) * len(values) / BINS
        )
        # Give a value that is frequent enough to fill a bin its own bin, as long as unused bins remain.
        cuts = np.intersect1d(gaps, quantile_indices)
        extra_cuts = np.setdiff1d(
            np.intersect1d(
                gaps,
                quantile_indices[counts[quantile_indices] * BINS >= len(values)] - 1,
            ),
            cuts,
        )
        gaps = np.union1d(
            cuts,
            extra_cuts[np.argsort(-counts[extra_cuts + 1], kind="stable")][
                : BINS - 1 - len(cuts)
            ],
        )
    lower, upper = distinct[gaps], distinct[gaps + 1]
    midpoints = lower / 2 + upper / 2
    return np.pad(
        np.where(midpoints < upper, midpoints, lower),
        (0, BINS - len(gaps)),
        constant_values=np.inf,
    )


def binned_blocks(
    thresholds: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each batch of ``lot``, ``label`` and ``features`` as a binary ``block``, binning each feature to one byte."""
    for batch in batches:
        rows = np.empty(len(batch), _binned_row_dtype(len(thresholds)))
        rows["lot"], rows["label"] = batch["lot"].to_numpy(), batch["label"].to_numpy()
        for feature, values in enumerate(
            to_feature_matrix(batch["features"], len(thresholds))
        ):
            rows["bins"][:, feature] = np.searchsorted(thresholds[feature], values)
        yield pa.record_batch({"block": [rows.tobytes()]})


def grow_grove(
    thresholds: np.ndarray,
    depth: int,
    min_leaf: int,
    seed: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Grow the ``trees`` assigned to a partition. Each is deterministic given the rows, the seed and its tree ID."""
    blocks = [row for batch in batches for row in batch.to_pylist()]
    rows = np.frombuffer(
        b"".join(block["block"] for block in blocks), _binned_row_dtype(len(thresholds))
    )
    rows = rows[np.lexsort([*rows["bins"].T, rows["lot"], rows["label"]])]
    bins = np.ascontiguousarray(rows["bins"].T)
    negative_count = np.count_nonzero(rows["label"] == 0)
    for tree_id in blocks[0]["trees"] if blocks else ():
        tree = _grow_tree(
            bins,
            negative_count,
            thresholds,
            depth,
            min_leaf,
            np.random.default_rng([seed, tree_id]),
        )
        yield pa.record_batch({"tree": [tree_id], "nodes": [pack(tree)]})


def _binned_row_dtype(feature_count: int) -> np.dtype:
    return np.dtype([("lot", "i8"), ("label", "u1"), ("bins", "u1", (feature_count,))])


def _grow_tree(
    bins: np.ndarray,
    negative_count: int,
    thresholds: np.ndarray,
    depth: int,
    min_leaf: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Grow one tree level by level on a bootstrap sample. The first ``negative_count`` rows belong to class 0."""
    feature_count, row_count = bins.shape
    bootstrap_counts = np.bincount(
        rng.integers(row_count, size=row_count), minlength=row_count
    )
    rows = np.flatnonzero(bootstrap_counts)
    weights = bootstrap_counts[rows].astype(float)
    node = np.zeros(len(rows), np.intp)
    sizes = np.array([float(row_count)])
    positives = np.array([float(bootstrap_counts[negative_count:].sum())])
    tree = np.zeros(2 * len(rows), NODE_DTYPE)
    offset = 0
    for level in range(depth + 1):
        nodes = tree[offset : offset + len(sizes)]
        offset += len(sizes)
        nodes["feature"] = nodes["low"] = nodes["high"] = LEAF
        nodes["share"] = positives / sizes
        splittable = np.flatnonzero(
            (0 < positives) & (positives < sizes) & (sizes >= 2 * min_leaf)
        )
        if level == depth or not len(splittable):
            break
        # The extra slot is a sentinel for rows whose node found no split on the previous level.
        node_mapping = np.full(len(sizes) + 1, -1)
        node_mapping[splittable] = np.arange(len(splittable))
        node = node_mapping.take(node)
        active = np.flatnonzero(node >= 0)
        rows = rows.take(active)
        weights = weights.take(active)
        node = node.take(active)
        sizes = sizes[splittable]
        positives = positives[splittable]

        feature, best = _find_best_splits(
            bins, negative_count, rows, weights, node, sizes, positives, min_leaf, rng
        )
        # The sampled features may be constant within a node while others are not, so resample once on zero gain.
        if len(retry_nodes := np.flatnonzero(best[0] == 0)):
            retry_rows = np.flatnonzero((best[0] == 0).take(node))
            retry_args = (
                rows[retry_rows],
                weights[retry_rows],
                np.searchsorted(retry_nodes, node[retry_rows]),
                sizes[retry_nodes],
                positives[retry_nodes],
            )
            feature[retry_nodes], best[:, retry_nodes] = _find_best_splits(
                bins, negative_count, *retry_args, min_leaf, rng
            )
        gain, split_bin, low_size, low_positives = best

        split = np.flatnonzero(gain > 0)
        split_bin = np.where(gain > 0, split_bin, BINS).astype(np.uint8)
        low_child = np.full(len(splittable), 2 * len(split))
        low_child[split] = 2 * np.arange(len(split))
        parents = splittable[split]
        nodes["feature"][parents], nodes["threshold"][parents] = (
            feature[split],
            thresholds[feature[split], split_bin[split]],
        )
        nodes["low"][parents], nodes["high"][parents] = (
            offset + low_child[split],
            offset + low_child[split] + 1,
        )
        node = low_child.take(node) + (
            bins.take((feature * row_count).take(node) + rows) > split_bin.take(node)
        )
        sizes = np.column_stack([low_size, sizes - low_size])[split].ravel()
        positives = np.column_stack([low_positives, positives - low_positives])[
            split
        ].ravel()
    return tree[:offset]


def _find_best_splits(
    bins: np.ndarray,
    negative_count: int,
    rows: np.ndarray,
    weights: np.ndarray,
    node: np.ndarray,
    sizes: np.ndarray,
    positives: np.ndarray,
    min_leaf: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample features for each node and return the best one with its :func:`_find_best_split_bins` statistics."""
    (feature_count, row_count), class_boundary = bins.shape, np.searchsorted(
        rows, negative_count
    )
    features = _sample_features(feature_count, len(sizes), rng)
    splits = []
    node_offsets = node * BINS
    for feature in features:
        bin_indices = node_offsets + bins.take((feature * row_count).take(node) + rows)
        class_slices = slice(class_boundary), slice(class_boundary, None)
        histograms = [
            np.bincount(
                bin_indices[class_slice], weights[class_slice], len(sizes) * BINS
            )
            for class_slice in class_slices
        ]
        splits.append(_find_best_split_bins(histograms, sizes, positives, min_leaf))
    splits = np.array(splits)
    node_indices = np.arange(len(sizes))
    best = splits[:, 0].argmax(axis=0)
    return features[best, node_indices], splits[best, :, node_indices].T


def _sample_features(
    feature_count: int, nodes: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ceil(sqrt(feature_count)) features without replacement (Floyd's algorithm), with one column per node."""
    sampled = np.empty((math.ceil(math.sqrt(feature_count)), nodes), np.intp)
    for i, max_index in enumerate(range(feature_count - len(sampled), feature_count)):
        candidate = rng.integers(max_index + 1, size=nodes)
        sampled[i] = np.where(
            (sampled[:i] == candidate).any(axis=0), max_index, candidate
        )
    return sampled


def _find_best_split_bins(
    histograms: Sequence[np.ndarray],
    sizes: np.ndarray,
    positives: np.ndarray,
    min_leaf: int,
) -> list:
    """Return each node's best Gini gain, last low-side bin and low-side counts, given per-class histograms.

    The gain is scaled by a factor that depends only on the node. Deep nodes fill few bins, so empty ones are skipped.
    """
    totals = histograms[0] + histograms[1]
    nonempty_bins = np.flatnonzero(totals > 0)
    node = nonempty_bins // BINS
    low_size = totals.take(nonempty_bins).cumsum() - (sizes.cumsum() - sizes).take(node)
    low_positives = histograms[1].take(nonempty_bins).cumsum() - (
        positives.cumsum() - positives
    ).take(node)
    size = sizes.take(node)
    high_size = size - low_size
    gain = np.square(
        low_positives * size - positives.take(node) * low_size
    ) / np.maximum(low_size * high_size, 1)
    gain *= np.minimum(low_size, high_size) >= min_leaf
    node_offsets = np.append(0, np.flatnonzero(high_size == 0)[:-1] + 1)
    max_gain = np.maximum.reduceat(gain, node_offsets)
    max_gain_indices = np.flatnonzero(gain == max_gain.take(node))
    best = max_gain_indices[np.searchsorted(max_gain_indices, node_offsets)]
    midpoints = (
        nonempty_bins[best] + nonempty_bins.take(best + 1, mode="clip") - 1
    ) // 2
    return [max_gain, midpoints % BINS, low_size[best], low_positives[best]]
