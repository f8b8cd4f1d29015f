"""Random forests that are trained in parallel, stored as flat node tables and scored in batches.

MLlib shuffles a histogram for every open node and builds each node on the driver, which is too slow for the millions
of nodes in a deep forest. This module distributes trees across tasks and shuffles the binned rows to them once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from txnscore.functions.columns import nested_literal
from txnscore.models import leaf_masks, packed_trees, swaps, tree_growth, tree_walk
from txnscore.models.examples import Examples
from txnscore.models.packed_trees import PACKED_DDL, STORED_DDL, PackedTrees
from txnscore.models.tree_walk import to_feature_matrix, mean_shares
from txnscore.operators.splits import ROW_ID, stratified_sample, with_row_id
from txnscore.runtime import materialize
from txnscore.schemas import DEFAULT_SEED, LABEL_COLUMN

cloudpickle.register_pickle_by_value(leaf_masks)
cloudpickle.register_pickle_by_value(packed_trees)
cloudpickle.register_pickle_by_value(swaps)
cloudpickle.register_pickle_by_value(tree_growth)
cloudpickle.register_pickle_by_value(tree_walk)

# Size limit for a forest that is held in memory and broadcast. A packed node takes about 10 bytes.
MAX_NODES = 20_000_000

_MAX_DEPTH = 30
# Bin thresholds are quantiles of a sample of this many training rows.
_THRESHOLD_SAMPLE_ROWS = 10_000
_NODES_PER_FILE = 250_000


@dataclass(frozen=True, eq=False)
class ForestModel:
    family: ClassVar[str] = "forest"

    trees: Sequence[np.ndarray]
    feature_count: int

    def __post_init__(self) -> None:
        if not isinstance(self.trees, PackedTrees):
            object.__setattr__(
                self, "trees", PackedTrees(map(packed_trees.pack, self.trees))
            )
        if not 0 < self.trees.nodes <= MAX_NODES:
            raise ValueError(
                f"a forest must have from 1 to {MAX_NODES} nodes, not {self.trees.nodes}"
            )

    @classmethod
    def from_rows(cls, rows: DataFrame, feature_count: int) -> ForestModel:
        """Load a forest from the ``trees`` column of saved rows, ordered by ``part_no`` if present."""
        part_no = col("part_no") if "part_no" in rows.columns else lit(0)
        packed_df = rows.select(coalesce(part_no, lit(0)), "trees").mapInArrow(
            packed_trees.from_stored, PACKED_DDL
        )
        return cls(
            PackedTrees(packed_df.toArrow().sort_by("tree")["nodes"].to_pylist()),
            feature_count,
        )

    def to_rows(self, metadata_df: DataFrame) -> DataFrame:
        """Expand a single row to one per tree, adding ``part_no`` and ``trees``. Only executors unpack the nodes."""
        broadcast_trees = self._shipped
        n_trees = len(self.trees)

        @arrow_udf(STORED_DDL)
        def serialize_trees(tree_indices: pa.Array) -> pa.Array:
            trees = PackedTrees(broadcast_trees.value)
            return packed_trees.to_storage_format(
                [trees[i] for i in tree_indices.to_pylist()]
            )

        n_partitions = min(n_trees, math.ceil(self.trees.nodes / _NODES_PER_FILE))
        exploded_df = metadata_df.withColumn(
            "part_no", explode(sequence(lit(0), lit(n_trees - 1)))
        )
        return exploded_df.repartitionById(n_partitions, "part_no").withColumn(
            "trees", serialize_trees("part_no")
        )

    def probability(self, features: str = "features") -> Column:
        """Return the class 1 probability averaged over all trees, or null for a null feature vector."""
        return self._shares([(math.inf, len(self.trees))], features)[0]

    def probabilities(
        self, candidates: Sequence[ForestSettings], features: str = "features"
    ) -> Column:
        """Return an array with one probability per candidate sub-forest of a freshly trained forest."""
        return self._shares(
            [(candidate.depth, candidate.trees) for candidate in candidates], features
        )

    def swap_scorer(self, input_indices: Sequence[int]) -> Callable[[], swaps.Scorer]:
        """Return a scorer factory to call once per task.

        The scorer evaluates vectors both unchanged and with each input's features swapped in from donor rows.
        """
        broadcast_trees = self._shipped
        feature_to_input = np.array(input_indices)
        return lambda: swaps.make_forest_scorer(
            PackedTrees(broadcast_trees.value), feature_to_input
        )

    def release(self) -> None:
        """Destroy the tree broadcast. Columns built from this forest can no longer be evaluated afterwards."""
        if "_shipped" in vars(self):
            vars(self).pop("_shipped").destroy()

    @cached_property
    def _shipped(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(self.trees.parts)

    def _shares(
        self, subforest_limits: list[tuple[float, int]], features: str
    ) -> Column:
        broadcast_trees = self._shipped
        n_features = self.feature_count

        @arrow_udf("array<double>")
        def predict_probabilities(vectors: pa.Array) -> pa.Array:
            return mean_shares(
                PackedTrees(broadcast_trees.value),
                vectors,
                n_features,
                subforest_limits,
            )

        return predict_probabilities(features)


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a forest using bootstrap samples, Gini impurity and sqrt(n_features) features per split.

    Tree size grows with the training set and would eventually exceed the memory available for scoring. Training
    therefore uses a seeded stratified sample of at most ``max_training_rows`` rows. The other settings apply
    unchanged at any data size, and evaluation and scoring cover every row. Exceeding ``MAX_NODES`` raises an
    error. The same rows and seed produce the same forest on any cluster.
    """

    family: ClassVar[str] = ForestModel.family
    # Grid search keeps one forest in memory at a time.
    fits_at_once: ClassVar[int] = 1

    max_depth: int | None = None
    min_leaf: int = 1
    trees: int = 100
    seed: int = DEFAULT_SEED
    max_training_rows: int = 300_000

    @property
    def depth(self) -> int:
        return _MAX_DEPTH if self.max_depth is None else min(self.max_depth, _MAX_DEPTH)

    def shared_fit(self, grid: Sequence[ForestSettings]) -> ForestSettings:
        """Return the settings of the largest forest in the grid that contains this one as a sub-forest.

        Trees are independent and built greedily from the root. Truncating the first trees of a forest to a given
        depth is therefore equivalent to training a forest of that size and depth, so no separate fit is needed.
        """
        compatible_settings = [
            other
            for other in grid
            if replace(other, max_depth=self.max_depth, trees=self.trees) == self
            and other.depth >= self.depth
            and other.trees >= self.trees
        ]
        return max(
            [self, *compatible_settings],
            key=lambda settings: (settings.depth, settings.trees),
        )

    def fit(self, examples: Examples) -> ForestModel:
        examples.require_both_classes()
        rows = with_row_id(examples.rows)
        n_features = len(examples.feature_names)
        if sum(examples.class_sizes) > self.max_training_rows:
            rows = stratified_sample(rows, self.max_training_rows, seed=self.seed)
        # Bootstrap sampling orders rows by this hash, so it does not depend on partitioning or input order.
        sort_key = xxhash64(ROW_ID).alias("lot")
        train_df = materialize(
            rows.select(sort_key, col(LABEL_COLUMN).alias("label"), "features")
        )
        return ForestModel(
            _train_trees(train_df, _thresholds(train_df, n_features), self), n_features
        )

    @staticmethod
    def fit_together(
        examples: Examples, fit_specs: Sequence[tuple[ForestSettings, int | None]]
    ) -> list[ForestModel]:
        """Fit one forest per ``(settings, held-out fold)`` pair."""
        return [
            settings.fit(examples.without_fold(fold)) for settings, fold in fit_specs
        ]


def _thresholds(train_df: DataFrame, n_features: int) -> np.ndarray:
    vectors = (
        train_df.orderBy("lot")
        .limit(_THRESHOLD_SAMPLE_ROWS)
        .toArrow()["features"]
        .combine_chunks()
    )
    return np.array(
        [
            tree_growth.compute_bin_thresholds(values)
            for values in to_feature_matrix(vectors, n_features)
        ]
    )


def _train_trees(
    train_df: DataFrame, thresholds: np.ndarray, settings: ForestSettings
) -> PackedTrees:
    """Train trees in parallel, giving each core a subset of the trees and a full copy of the binned rows."""
    n_partitions = min(
        settings.trees, train_df.sparkSession.sparkContext.defaultParallelism
    )
    tree_groups = nested_literal(
        [list(range(i, settings.trees, n_partitions)) for i in range(n_partitions)],
        "array<array<int>>",
    )
    blocks_df = train_df.mapInArrow(
        partial(tree_growth.binned_blocks, thresholds), "block binary"
    )
    replicated_df = blocks_df.select(
        "block", posexplode(tree_groups).alias("grove", "trees")
    ).repartitionById(n_partitions, "grove")
    train_partition = partial(
        tree_growth.grow_grove,
        thresholds,
        settings.depth,
        settings.min_leaf,
        settings.seed,
    )
    trees_by_index, n_nodes = {}, 0
    for tree_idx, packed_tree in materialize(
        replicated_df.mapInArrow(train_partition, PACKED_DDL)
    ).toLocalIterator(prefetchPartitions=True):
        trees_by_index[tree_idx] = packed_tree
        n_nodes += packed_trees.node_count(packed_tree)
        if n_nodes > MAX_NODES:
            raise ValueError(
                f"{settings} grows over {MAX_NODES} nodes: lower trees, max_depth or max_training_rows"
            )
    return PackedTrees(trees_by_index[tree_idx] for tree_idx in range(settings.trees))


FOREST_GRID = tuple(
    ForestSettings(max_depth, min_leaf, n_trees)
    for max_depth in (None, 10, 20)
    for min_leaf in (1, 5)
    for n_trees in (50, 100, 200)
)
