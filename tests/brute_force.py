"""Single-machine reference implementations used to validate the distributed models."""

from __future__ import annotations

import numpy as np


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((score_diffs > 0) + 0.5 * (score_diffs == 0)))


def kmeans(
    points: np.ndarray, n_clusters: int = 3, n_restarts: int = 100
) -> tuple[float, np.ndarray]:
    """Return the best restart's cost and assignments, with clusters numbered by descending first coordinate."""
    rng = np.random.default_rng(0)
    best = (np.inf, None)
    for _ in range(n_restarts):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < n_clusters:
            sq_distances = (
                np.square(points[:, None] - centroids).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        assignments = None
        while True:
            nearest = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
            if np.array_equal(nearest, assignments):
                break
            assignments = nearest
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in range(n_clusters)
                ]
            )
        cost = np.square(points - centroids[assignments]).sum()
        if cost < best[0]:
            best = (cost, np.argsort(np.argsort(-centroids[:, 0]))[assignments])
    return best


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def logistic_objective(coefficients, features, labels, c: float, penalty: str) -> float:
    """Return the regularized log loss. ``coefficients`` holds the weights, then the intercept; both are penalized."""
    margin = features @ coefficients[:-1] + coefficients[-1]
    regularization = (
        np.abs(coefficients).sum()
        if penalty == "l1"
        else np.square(coefficients).sum() / 2
    )
    return float(regularization + c * (np.logaddexp(0, margin) - labels * margin).sum())


def logistic_terms(features, labels, c: float, penalty: str) -> np.ndarray:
    """Fit logistic regression with damped Newton steps, using a local quadratic approximation of the L1 penalty."""
    design = np.column_stack([features, np.ones(len(features))])
    coefficients = np.full(design.shape[1], 0.01)
    for _ in range(300):
        probs = sigmoid(design @ coefficients)
        penalty_weights = (
            1 / np.maximum(np.abs(coefficients), 1e-9)
            if penalty == "l1"
            else np.ones_like(coefficients)
        )
        gradient = c * design.T @ (probs - labels) + penalty_weights * coefficients
        step = np.linalg.solve(
            c * (design.T * probs * (1 - probs)) @ design + np.diag(penalty_weights),
            gradient,
        )
        candidates = [coefficients - step / 2**halvings for halvings in range(8)]
        coefficients = min(
            candidates,
            key=lambda candidate: logistic_objective(
                candidate, features, labels, c, penalty
            ),
        )
        if np.abs(step).max() < 1e-8:
            break
    return coefficients


def forest_probabilities(
    features, labels, test_features, n_trees: int, max_depth: int, min_leaf: int
) -> np.ndarray:
    """Fit an unpruned random forest with exact thresholds and predict probabilities for ``test_features``."""
    rng = np.random.default_rng(0)
    prob_sums = np.zeros(len(test_features))

    def grow_tree(rows: np.ndarray, test_rows: np.ndarray, depth: int) -> None:
        splits = []
        if (
            depth < max_depth
            and len(test_rows)
            and labels[rows].min() < labels[rows].max()
        ):
            for feature in rng.choice(
                features.shape[1], int(features.shape[1] ** 0.5), replace=False
            ):
                split = _best_split(features[rows, feature], labels[rows], min_leaf)
                splits += [(*split, feature)] if split else []
        if not splits:
            prob_sums[test_rows] += labels[rows].mean()
            return
        _, threshold, feature = min(splits)
        left_mask = features[rows, feature] <= threshold
        test_left_mask = test_features[test_rows, feature] <= threshold
        grow_tree(rows[left_mask], test_rows[test_left_mask], depth + 1)
        grow_tree(rows[~left_mask], test_rows[~test_left_mask], depth + 1)

    for _ in range(n_trees):
        grow_tree(
            rng.integers(len(features), size=len(features)),
            np.arange(len(test_features)),
            0,
        )
    return prob_sums / n_trees


def _best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float] | None:
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    n_left = np.arange(1, len(values))
    n_right = len(values) - n_left
    left_positives = cum_positives[:-1]
    right_positives = cum_positives[-1] - cum_positives[:-1]
    valid_splits = np.flatnonzero(
        (values[:-1] < values[1:]) & (n_left >= min_leaf) & (n_right >= min_leaf)
    )
    if not len(valid_splits):
        return None
    impurity = left_positives * (1 - left_positives / n_left) + right_positives * (
        1 - right_positives / n_right
    )
    best = valid_splits[impurity[valid_splits].argmin()]
    return impurity[best], (values[best] + values[best + 1]) / 2
