"""Labelled feature vectors for training and evaluating classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, posexplode

from txnscore.functions.columns import evaluate_once, to_double_array
from txnscore.functions.numbers import all_finite
from txnscore.operators.splits import CLASSES, ROW_ID, filter_labelled, with_row_id
from txnscore.runtime import materialize_columnar
from txnscore.schemas import LABEL_COLUMN, get_numeric_columns, require_columns


def feature_columns(df: DataFrame) -> list[str]:
    """Return all column names except ``row_id`` and the label. Raise ``ValueError`` if any is not numeric."""
    feature_names = [name for name in df.columns if name not in (ROW_ID, LABEL_COLUMN)]
    non_numeric_cols = sorted(set(feature_names) - set(get_numeric_columns(df)))
    if non_numeric_cols:
        raise ValueError(
            f"the training table has features that are not numbers: {', '.join(non_numeric_cols)}"
        )
    return feature_names


@dataclass(frozen=True, eq=False)
class Examples:
    """A DataFrame of 0/1 labels and finite ``features`` vectors, together with the feature names."""

    rows: DataFrame
    feature_names: tuple[str, ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> Examples:
        """Assemble examples from a table with one column per feature, keeping labelled rows with finite features."""
        require_columns(df, [LABEL_COLUMN], "the training table")
        feature_names = feature_columns(df)
        id_cols = [name for name in (ROW_ID,) if name in df.columns]
        # Block filter pushdown, which would make planning time exponential in the number of computed columns.
        features = evaluate_once(to_double_array(feature_names)).alias("features")
        labelled_df = filter_labelled(df).select(
            *id_cols, col(LABEL_COLUMN).cast("int"), features
        )
        return cls(labelled_df.where(all_finite(col("features"))), tuple(feature_names))

    def stored(self) -> Examples:
        """Return the examples with a ``row_id``, materialized because training scans them repeatedly."""
        return self.with_rows(materialize_columnar(with_row_id(self.rows)))

    def with_rows(self, df: DataFrame) -> Examples:
        return replace(self, rows=df)

    def where(self, condition: Column) -> Examples:
        return self.with_rows(self.rows.where(condition))

    def without_fold(self, fold: int | None) -> Examples:
        return self if fold is None else self.where(col("fold") != fold)

    @cached_property
    def class_sizes(self) -> tuple[int, ...]:
        counts = dict(self.rows.groupBy(LABEL_COLUMN).count().collect())
        return tuple(counts.get(label, 0) for label in CLASSES)

    def require_both_classes(self, min_rows: int = 1) -> None:
        if min(self.class_sizes) < min_rows:
            raise ValueError(
                f"training needs {min_rows} or more rows of both classes; found {self.class_sizes}"
            )

    def scored_by(
        self, probabilities: Sequence[Column], passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Explode the arrays into one row of label, ``model_no`` and ``probability`` per example and model."""
        scored_df = self.with_scores(probabilities)
        return scored_df.select(
            *passthrough_cols,
            LABEL_COLUMN,
            posexplode("scores").alias("model_no", "probability"),
        )

    def with_scores(self, probabilities: Sequence[Column]) -> DataFrame:
        """Add a ``scores`` column that concatenates the given probability arrays."""
        df = self.rows
        temp_cols = [f"_scores{i}" for i in range(len(probabilities))]
        # One projection per model keeps each generated method small enough for JIT compilation.
        for name, scores in zip(temp_cols, probabilities, strict=True):
            df = df.withColumn(name, evaluate_once(scores))
        return df.withColumn("scores", concat(*temp_cols)).drop(*temp_cols)

    def for_mllib(self) -> DataFrame:
        """Return ``label`` and ``features`` for MLlib, with metadata to avoid scanning for class and feature counts."""
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}
        features_metadata = {"ml_attr": {"num_attrs": len(self.feature_names)}}
        return self.rows.select(
            col(LABEL_COLUMN).cast("double").alias("label", metadata=label_metadata),
            array_to_vector(col("features")).alias(
                "features", metadata=features_metadata
            ),
        )
