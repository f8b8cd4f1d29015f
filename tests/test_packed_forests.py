"""Tests for broadcasting, saving and loading packed forests. All rows are synthetic."""

from __future__ import annotations

import pickle

import numpy as np
import pytest

from txnscore.models import forest as forests
from txnscore.models.examples import Examples
from txnscore.models.forest import ForestModel, ForestSettings
from txnscore.models.registry import ModelRegistry
from txnscore.models.tree_walk import LEAF
from txnscore.operators.preprocessor import Preprocessor
from txnscore.schemas import LABEL_COLUMN


@pytest.fixture(scope="module")
def examples(spark):
    feature_exprs = [f"double(pmod(xxhash64(id, {i}), 1000)) AS x{i}" for i in range(4)]
    label_expr = f"int(pmod(xxhash64(id), 2)) AS {LABEL_COLUMN}"
    return Examples.from_table(
        spark.range(0, 3000, 1, 3).selectExpr(
            "id AS row_id", *feature_exprs, label_expr
        )
    )


@pytest.fixture(scope="module")
def forest(examples):
    return ForestSettings(trees=12).fit(examples)


def test_broadcast_payload_is_under_half_the_unpacked_forest_size(
    spark, forest, monkeypatch
):
    payloads = []
    monkeypatch.setattr(spark.sparkContext, "broadcast", payloads.append)
    ForestModel(forest.trees, 4).probability()
    assert 2 * len(pickle.dumps(payloads[0])) < sum(
        tree.nbytes for tree in forest.trees
    )


@pytest.mark.parametrize("files", [1, 5])
def test_saved_trees_share_files_and_round_trip_in_order(
    spark, forest, tmp_path, monkeypatch, files
):
    monkeypatch.setattr(
        forests,
        "_NODES_PER_FILE",
        sum(map(len, forest.trees)) // files + 1,
        raising=False,
    )
    registry = ModelRegistry(spark, str(tmp_path))
    loaded_forest = registry.load(
        registry.register(forest, Preprocessor(), run_id=1)
    ).classifier
    assert len(list(tmp_path.rglob("*.parquet"))) == files
    for original_tree, loaded_tree in zip(
        forest.trees, loaded_forest.trees, strict=True
    ):
        is_leaf = original_tree["feature"] == LEAF
        split_fields = ["feature", "threshold", "low", "high"]
        assert np.array_equal(loaded_tree["feature"] == LEAF, is_leaf)
        assert np.array_equal(
            loaded_tree["share"][is_leaf], original_tree["share"][is_leaf]
        )
        assert (
            loaded_tree[split_fields][~is_leaf].tolist()
            == original_tree[split_fields][~is_leaf].tolist()
        )
