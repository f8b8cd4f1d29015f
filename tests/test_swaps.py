"""Feature-swap scores match scoring each perturbed vector directly. Models and vectors are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from txnscore.models import swaps
from txnscore.models.tree_walk import LEAF, NODE_DTYPE, predict_proba_by_cut

INPUTS = np.array([0, 1, 2, 2, 1])


def random_tree(rng: np.random.Generator, num_splits: int) -> np.ndarray:
    nodes = [(LEAF, 0, LEAF, LEAF, rng.random())]
    for _ in range(num_splits):
        leaf_index = rng.choice([i for i, node in enumerate(nodes) if node[0] == LEAF])
        nodes[leaf_index] = (
            rng.integers(len(INPUTS)),
            rng.integers(4),
            len(nodes),
            len(nodes) + 1,
            0.5,
        )
        nodes += [(LEAF, 0, LEAF, LEAF, rng.random()) for _ in range(2)]
    return np.array(nodes, NODE_DTYPE)


def test_swap_scores_match_direct_scoring_of_perturbed_vectors():
    rng = np.random.default_rng(5)
    original, donor = rng.integers(5, size=(2, len(INPUTS), 500)).astype(float)
    trees = [random_tree(rng, num_splits) for num_splits in (0, 1, 8, 90)]
    weights = rng.normal(size=len(INPUTS))
    tree_scores = swaps.mean_shares(trees, INPUTS, original, donor)
    linear_scores = swaps.dot_products(weights, INPUTS, original, donor)
    for swap_index in range(4):
        perturbed = np.where((INPUTS == swap_index - 1)[:, None], donor, original)
        assert np.array_equal(
            tree_scores[swap_index],
            predict_proba_by_cut(trees, perturbed, [(np.inf, len(trees))])[0],
        )
        assert np.array_equal(
            linear_scores[swap_index],
            swaps.dot_products(weights, INPUTS, perturbed, original)[0],
        )
        assert linear_scores[swap_index] == pytest.approx(weights @ perturbed)
