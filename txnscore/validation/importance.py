"""Model-agnostic permutation importance, measured as the drop in ROC-AUC when each input column is permuted."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, when

from txnscore.functions.columns import nested_literal, name_at
from txnscore.models.examples import Examples
from txnscore.models.registry import SavedModel
from txnscore.models.scoring import require_feature_count
from txnscore.operators import lot_blocks, score_blocks
from txnscore.operators.metrics import roc_auc_of_blocks
from txnscore.operators.permutations import generate_permutations, with_serial_numbers
from txnscore.runtime import materialize
from txnscore.schemas import CATEGORICAL_FEATURES, DEFAULT_SEED

_UNSHUFFLED = -1


def compute_permutation_importance(
    examples: Examples,
    models: Sequence[SavedModel],
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    repeats: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute ``baseline_auc`` and ``importance`` (mean AUC drop over independent permutations) per model and input.

    The one-hot features of a ``categorical`` input are permuted together. Permutations are uniform over all rows,
    regardless of partitioning, and are shared by all inputs, so rows are shuffled once per repeat rather than once
    per input. Models are not refitted. Raises an error if the examples contain only one class.
    """
    for model in models:
        require_feature_count(
            model.classifier, len(examples.feature_names), "the examples"
        )
    indexed = examples.with_rows(with_serial_numbers(examples.rows))
    indexed.require_both_classes()
    source_columns = [
        _get_source_column(name, categorical) for name in examples.feature_names
    ]
    inputs = list(dict.fromkeys(source_columns))

    stride = len(inputs) + 1
    position = col("position")
    auc_df = _compute_permuted_aucs(
        indexed.rows,
        models,
        [inputs.index(name) for name in source_columns],
        repeats,
        seed,
    )
    group_keys = (position / stride).cast("int").alias("model_no"), (
        position % stride + _UNSHUFFLED
    ).alias("input")
    mean_auc_df = auc_df.groupBy(*group_keys).agg(avg("roc_auc").alias("auc"))
    baseline_auc = F.max(when(col("input") == _UNSHUFFLED, col("auc"))).over(
        Window.partitionBy("model_no")
    )
    return (
        mean_auc_df.withColumn("baseline_auc", baseline_auc)
        .where(col("input") != _UNSHUFFLED)
        .select(
            get(
                nested_literal([model.version for model in models], "array<bigint>"),
                "model_no",
            ).alias("model_version"),
            name_at(
                [model.classifier.family for model in models], col("model_no")
            ).alias("model_family"),
            name_at(inputs, col("input")).alias("column_name"),
            "baseline_auc",
            (col("baseline_auc") - col("auc")).alias("importance"),
        )
    )


def _get_source_column(feature_name: str, categorical: Sequence[str]) -> str:
    matching_columns = [
        name for name in categorical if feature_name.startswith(f"cat__{name}_")
    ]
    return max(matching_columns, key=len, default=feature_name.removeprefix("num__"))


def _compute_permuted_aucs(
    indexed_df: DataFrame,
    models: Sequence[SavedModel],
    input_indices: Sequence[int],
    repeats: int,
    seed: int,
) -> DataFrame:
    """Compute ``roc_auc`` per repeat and ``position``.

    Positions are ordered by model: the unpermuted baseline first, then one position per permuted input.
    In each repeat, a row takes its replacement values from the row at the same index in another random ordering.
    """
    factories = [model.classifier.swap_scorer(input_indices) for model in models]
    num_features = len(input_indices)

    def score_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        scorers = [factory() for factory in factories]
        for labels, vectors in lot_blocks.iter_aligned_batches(
            repeats + 1, num_features, batches
        ):
            yield labels, np.concatenate(
                [scorer(vectors[0], vectors[1:]) for scorer in scorers], axis=1
            )

    def iter_flat_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, scores in score_batches(batches):
            yield pa.record_batch({"scores": [scores.swapaxes(1, 2).ravel()]})

    def score_sample(df: DataFrame) -> DataFrame:
        return generate_permutations(
            materialize(df), num_features, repeats + 1, seed
        ).mapInArrow(iter_flat_scores, "scores array<double>")

    def build_score_blocks(cut_points: np.ndarray) -> DataFrame:
        permuted_df = generate_permutations(indexed_df, num_features, repeats + 1, seed)
        return permuted_df.mapInArrow(
            lambda batches: score_blocks.pack_score_batches(
                cut_points, score_batches(batches)
            ),
            score_blocks.BLOCKS_DDL,
        )

    return roc_auc_of_blocks(
        indexed_df,
        score_sample,
        build_score_blocks,
        repeats,
        (max(input_indices) + 2) * len(models),
    )
