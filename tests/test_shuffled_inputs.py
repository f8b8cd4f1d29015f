"""Tests for row permutations, leaf masks and permutation importance. All models and rows are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests import brute_force
from tests.samples import collect_by_key
from tests.test_swaps import INPUTS, random_tree
from txnscore.models import swaps
from txnscore.models.examples import Examples
from txnscore.models.forest import ForestModel
from txnscore.models.leaf_masks import LeafMasks
from txnscore.models.registry import SavedModel
from txnscore.models.tree_walk import predict_proba_by_cut
from txnscore.operators.joins import SLICE_SETTING
from txnscore.operators.lot_blocks import iter_aligned_batches
from txnscore.operators.permutations import generate_permutations, with_serial_numbers
from txnscore.operators.preprocessor import Preprocessor
from txnscore.runtime import create_small_dataframe
from txnscore.schemas import DEFAULT_SEED, LABEL_COLUMN
from txnscore.validation.importance import compute_permutation_importance

ROWS_DDL = f"row_id long, {LABEL_COLUMN} int, features array<double>"


def sort_by_shuffle_key(
    df, permutation_id: int, *tie_breakers: str
) -> tuple[np.ndarray, np.ndarray]:
    sorted_rows = df.orderBy(
        xxhash64(lit(DEFAULT_SEED), lit(permutation_id), "row_id"), *tie_breakers
    ).collect()
    return (
        np.array([row[LABEL_COLUMN] for row in sorted_rows]),
        np.array([row["features"] for row in sorted_rows]).T,
    )


@pytest.mark.parametrize("values", [4, 400])
@pytest.mark.parametrize(
    "sizes", [(0,), (0, 1, 63), (64, 8, 127), (128, 511), (3, 512)], ids=str
)
def test_leaf_mask_scores_match_tree_traversal_for_small_trees(sizes, values):
    rng = np.random.default_rng(7)
    features, *replacements = rng.integers(
        values + 1, size=(3, len(INPUTS), 2000)
    ).astype(float)
    trees = [random_tree(rng, num_splits) for num_splits in sizes]
    for tree in trees:
        tree["threshold"] = rng.integers(values, size=len(tree))
    assert LeafMasks.suit(trees) == (max(sizes) < 512)
    expected = [
        swaps.mean_shares(trees, INPUTS, features, replacement)
        for replacement in replacements
    ]
    assert np.array_equal(
        swaps.make_forest_scorer(trees, INPUTS)(features, np.array(replacements)),
        expected,
    )


@pytest.mark.parametrize(
    "ids",
    [[5], range(203), [*range(60), *[7] * 90, *[None] * 53]],
    ids=["one", "unique", "tied"],
)
def test_batches_align_full_permutations_even_with_duplicate_ids(
    spark, as_if_large, ids
):
    rows = [(row_id, i % 2, [float(i), -1.0]) for i, row_id in enumerate(ids)]
    numbered_df = with_serial_numbers(
        create_small_dataframe(spark, rows, ROWS_DDL).repartition(3)
    )
    batches = list(
        iter_aligned_batches(
            3,
            2,
            generate_permutations(numbered_df, 2, 3, DEFAULT_SEED)
            .toArrow()
            .to_batches(),
        )
    )
    labels, vectors = zip(
        *(
            sort_by_shuffle_key(numbered_df, permutation_id, "serial")
            for permutation_id in range(3)
        ),
        strict=True,
    )
    assert max(len(batch_labels) for batch_labels, _ in batches) <= 20
    assert np.array_equal(
        np.concatenate([batch_labels for batch_labels, _ in batches]), labels[0]
    )
    assert np.array_equal(
        np.concatenate([batch_vectors for _, batch_vectors in batches], axis=2), vectors
    )


def test_importance_is_exact_without_materializing_rows_per_repeat(
    spark, configure, monkeypatch
):
    configure({SLICE_SETTING: 120})
    monkeypatch.setattr(
        "txnscore.operators.ranking.materialize",
        lambda _: pytest.fail("the copies were stored"),
    )
    rng = np.random.default_rng(11)
    trees = [random_tree(rng, num_splits) for num_splits in (5, 70)]
    feature_names = tuple("abcde")
    rows = [
        (row_id, int(rng.integers(2)), rng.integers(5, size=5).astype(float).tolist())
        for row_id in range(300)
    ]
    df = create_small_dataframe(spark, rows, ROWS_DDL)
    model = SavedModel(1, ForestModel(trees, 5), Preprocessor())
    actual = collect_by_key(
        compute_permutation_importance(Examples(df, feature_names), [model], repeats=2),
        "column_name",
    )

    (labels, features), *permutations = (
        sort_by_shuffle_key(df, permutation_id) for permutation_id in range(3)
    )

    def compute_auc(vectors: np.ndarray) -> float:
        return brute_force.roc_auc(
            labels, predict_proba_by_cut(trees, vectors, [(np.inf, len(trees))])[0]
        )

    for feature_index, name in enumerate(feature_names):
        permuted_auc = np.mean(
            [
                compute_auc(
                    np.where(np.arange(5)[:, None] == feature_index, permuted, features)
                )
                for _, permuted in permutations
            ]
        )
        assert actual[name][3:] == pytest.approx(
            (compute_auc(features), compute_auc(features) - permuted_auc), abs=1e-12
        )
