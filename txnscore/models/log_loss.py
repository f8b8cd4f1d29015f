"""Sums the log loss, gradient and Hessian of several logistic models over one partition.

This module is pickled by value for the executors, so it must not import the rest of the package.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def partition_sums(
    terms: np.ndarray, held_out: Sequence[int | None], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each model's loss, gradient and Hessian, flattened in model order into ``(position, value)`` rows.

    Each row of ``terms`` holds a model's weights followed by its intercept. Examples in a model's
    ``held_out`` fold are excluded from its sums.
    """
    n_models, n_terms = terms.shape
    loss = np.zeros((n_models, 1))
    gradient = np.zeros((n_models, n_terms))
    hessian = np.zeros((n_models, n_terms, n_terms))
    for batch in batches:
        features = (
            batch["features"].flatten().to_numpy().reshape(len(batch), n_terms - 1)
        )
        design_matrix = np.column_stack([features, np.ones(len(batch))])
        labels, folds = batch["label"].to_numpy(), batch["fold"].to_numpy()
        train_sets = {
            fold: (design_matrix[folds != fold], labels[folds != fold])
            for fold in set(held_out)
        }
        for model_idx, fold in enumerate(held_out):
            x_train, y_train = train_sets[fold]
            margin = x_train @ terms[model_idx]
            log_normalizer = np.logaddexp(0, margin)
            probability = np.exp(margin - log_normalizer)
            loss[model_idx] += (log_normalizer - y_train * margin).sum()
            gradient[model_idx] += (probability - y_train) @ x_train
            x_weighted = x_train * np.sqrt(probability * (1 - probability))[:, None]
            hessian[model_idx] += x_weighted.T @ x_weighted
    sums = np.hstack([loss, gradient, hessian.reshape(n_models, -1)]).ravel()
    yield pa.record_batch({"position": np.arange(len(sums)), "value": sums})
