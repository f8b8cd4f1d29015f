"""Regularized logistic regression, scored as a column expression."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    col,
    exp,
    explode,
    expr,
    lit,
    transform,
    when,
    zip_with,
)

from txnscore.functions.columns import nested_literal
from txnscore.models import leaf_masks, swaps, tree_walk
from txnscore.models.examples import Examples
from txnscore.models.newton import NewtonSolver, run_solvers, warm_start
from txnscore.runtime import create_small_dataframe
from txnscore.schemas import LABEL_COLUMN

cloudpickle.register_pickle_by_value(leaf_masks)
cloudpickle.register_pickle_by_value(swaps)
cloudpickle.register_pickle_by_value(tree_walk)

# Hessian size is quadratic in the feature count. Fall back to MLlib above this many features.
_MAX_NEWTON_WIDTH = 256
_MAX_MLLIB_ITERATIONS = 1000
_MLLIB_TOLERANCE = 1e-8

# Unroll the dot product up to this many features. This is much faster as long as the code can be JIT-compiled.
_MAX_UNROLLED = 48

# Weights are divided by this power of two and the dot product is scaled back up. This loses no precision,
# and prevents very large inputs from overflowing to opposite infinities that sum to NaN.
_HEADROOM = 2.0**64


@dataclass(frozen=True)
class LogisticModel:
    family: ClassVar[str] = "logistic"

    intercept: float
    weights: tuple[float, ...]

    @property
    def feature_count(self) -> int:
        return len(self.weights)

    def probability(self, features: str = "features") -> Column:
        """Return the class 1 probability, or null for a null feature vector."""
        scaled_weights = [float(weight) / _HEADROOM for weight in self.weights]
        if 0 < len(scaled_weights) <= _MAX_UNROLLED:
            dot = expr(
                " + ".join(
                    f"{weight!r}D * get(`{features}`, {i})"
                    for i, weight in enumerate(scaled_weights)
                )
            )
        else:
            products = zip_with(
                features,
                nested_literal(scaled_weights, "array<double>"),
                lambda value, weight: weight * value,
            )
            dot = aggregate(products, lit(0.0), lambda acc, x: acc + x)
        return 1 / (1 + exp(-(self.intercept + dot * _HEADROOM)))

    def probabilities(
        self, candidates: Sequence[LogisticSettings], features: str = "features"
    ) -> Column:
        """Return an array that repeats the probability for each candidate sharing this fit."""
        return array_repeat(self.probability(features), len(candidates))

    def swap_scorer(self, input_indices: Sequence[int]) -> Callable[[], swaps.Scorer]:
        """Return a scorer factory to call once per task.

        The scorer evaluates vectors both unchanged and with each input's features swapped in from donor rows.
        """
        intercept = self.intercept
        scaled_weights = np.array(self.weights) / _HEADROOM
        feature_to_input = np.array(input_indices)

        def score(original: np.ndarray, donors: np.ndarray) -> np.ndarray:
            with np.errstate(over="ignore"):
                dots = np.array(
                    [
                        swaps.dot_products(
                            scaled_weights, feature_to_input, original, donor
                        )
                        for donor in donors
                    ]
                )
                return 1 / (1 + np.exp(-(intercept + dots * _HEADROOM)))

        return lambda: score

    def release(self) -> None:
        """No-op: the weights are embedded in the query plan, so executors hold nothing to release."""

    def terms(self, spark: SparkSession, feature_names: Sequence[str]) -> DataFrame:
        """Return one row per feature weight, followed by a row for the intercept."""
        terms = zip(
            [*feature_names, "intercept"], [*self.weights, self.intercept], strict=True
        )
        rows = [(term_no, *term) for term_no, term in enumerate(terms)]
        return create_small_dataframe(
            spark, rows, "term_no int, term string, weight double"
        )


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters. Training minimizes the penalty plus ``c`` times the summed log loss.

    The penalty is the sum of absolute weights (``l1``) or half the sum of their squares (``l2``).
    The intercept is regularized like any other weight.
    """

    family: ClassVar[str] = LogisticModel.family
    # Grid search trains up to this many models in the same passes over the data.
    fits_at_once: ClassVar[int] = 64

    c: float = 1.0
    penalty: str = "l2"

    def __post_init__(self) -> None:
        if self.c <= 0 or self.penalty not in ("l1", "l2"):
            raise ValueError(f"c must be positive and penalty 'l1' or 'l2': {self}")

    def shared_fit(self, grid: Sequence[LogisticSettings]) -> LogisticSettings:
        """Return ``self``. Fits cannot be shared, because each regularization setting produces different weights."""
        return self

    def fit(self, examples: Examples) -> LogisticModel:
        return self.fit_together(examples, [(self, None)])[0]

    @staticmethod
    def fit_together(
        examples: Examples, fit_specs: Sequence[tuple[LogisticSettings, int | None]]
    ) -> list[LogisticModel]:
        """Fit one model per ``(settings, held-out fold)`` pair, sharing data scans unless falling back to MLlib."""
        examples.require_both_classes()
        n_features = len(examples.feature_names)
        if n_features > _MAX_NEWTON_WIDTH:
            return [
                settings._fit_wide(examples.without_fold(fold))
                for settings, fold in fit_specs
            ]
        solvers = [
            NewtonSolver(n_features, settings.c, settings.penalty == "l1", fold)
            for settings, fold in fit_specs
        ]
        fold = col("fold") if "fold" in examples.rows.columns else lit(0)
        train_df = examples.rows.select(
            "features", col(LABEL_COLUMN).alias("label"), fold.alias("fold")
        )
        warm_start(train_df, sum(examples.class_sizes), solvers)
        run_solvers(train_df, solvers)
        return [
            LogisticModel(float(solver.terms[-1]), tuple(solver.terms[:-1].tolist()))
            for solver in solvers
        ]

    def _fit_wide(self, examples: Examples) -> LogisticModel:
        """Minimize the same objective with MLlib, which needs no Hessian.

        MLlib averages the loss, so ``regParam`` is divided by the row count.

        MLlib does not regularize its intercept, and ignores constant features. To work around this, each row is
        duplicated with negated features and a flipped label, which has the same loss. An appended feature of ones
        is then no longer constant and acts as a regularized intercept.
        """
        sign = col("sign")
        augmented_df = examples.rows.withColumn(
            "sign", explode(array(lit(1), lit(-1)))
        ).select(
            transform(array_append("features", 1.0), lambda value: value * sign).alias(
                "features"
            ),
            when(sign > 0, col(LABEL_COLUMN))
            .otherwise(1 - col(LABEL_COLUMN))
            .alias(LABEL_COLUMN),
        )
        mllib_model = LogisticRegression(
            regParam=1 / (self.c * sum(examples.class_sizes)),
            elasticNetParam=1.0 if self.penalty == "l1" else 0.0,
            fitIntercept=False,
            standardization=False,
            maxIter=_MAX_MLLIB_ITERATIONS,
            tol=_MLLIB_TOLERANCE,
        ).fit(
            Examples(augmented_df, (*examples.feature_names, "intercept")).for_mllib()
        )
        *weights, intercept = mllib_model.coefficients.toArray().tolist()
        return LogisticModel(intercept, tuple(weights))


LOGISTIC_GRID = tuple(
    LogisticSettings(c, penalty) for c in (0.1, 1.0, 10.0) for penalty in ("l1", "l2")
)
