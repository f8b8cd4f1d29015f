"""Fits multiple logistic regressions with Newton's method, sharing each scan of the data.

MLlib scans the examples 50 to 500 times per fit, caches a copy of them for each fit, and cannot
regularize the intercept. With a few dozen features the Hessian is cheap, so here one scan aggregates the
derivatives of every candidate on every fold, and about ten Newton steps complete the whole search.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence
from contextlib import suppress
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.models import log_loss
from txnscore.runtime import materialize, cap_partitions

cloudpickle.register_pickle_by_value(log_loss)

_MAX_SCANS = 200
# Stop once a step's predicted relative decrease in the objective is below this; the remaining error is about its square.
_CONVERGENCE_TOLERANCE = 1e-6
# One-hot features are collinear. Damping by this fraction of its diagonal keeps the Hessian invertible.
_DAMPING = 1e-10
# Relative tolerance for floating-point sums, which vary from scan to scan even on identical inputs.
_NOISE_FLOOR = 1e-12
# Approximate warm-start sample size for tables with more than ``_LARGE_TABLE`` rows.
_HEAD_START_ROWS = 100_000
_LARGE_TABLE = 1_000_000


class NewtonSolver:
    """Minimizes ``c`` times the total log loss plus an L1 or L2 penalty on all coefficients."""

    def __init__(
        self, feature_count: int, c: float, use_l1: bool, held_out_fold: int | None
    ):
        self.held_out = held_out_fold
        self.terms = np.zeros(feature_count + 1)
        self.finished = False
        self._c, self._sparse = c, use_l1
        self._best_terms = self.terms
        self._best_objective = np.inf
        self._diagonal = 0.0
        self._worst_start = None

    def start_from(self, terms: np.ndarray, rows: int) -> None:
        """Warm-start from ``terms``, which are discarded if their loss exceeds an all-zero model's on ``rows`` rows."""
        self.terms, self._worst_start, self._diagonal = terms, rows * np.log(2), np.inf

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Given the derivatives at ``terms``, take a Newton step, or halve the last one if it overshot."""
        max_initial_loss, self._worst_start = self._worst_start, None
        if max_initial_loss is not None and not loss <= max_initial_loss:
            self.terms, self._diagonal = self._best_terms, 0.0
            return
        objective = self._c * loss + self._penalty(self.terms)
        if not objective <= self._best_objective * (1 + _NOISE_FLOOR):
            self.terms = (self.terms + self._best_terms) / 2
            return
        start = self._best_terms = self.terms
        self._best_objective = objective

        scaled_gradient = self._c * gradient
        damped_hessian = self._c * (
            hessian + _DAMPING * np.diag(1 + hessian.diagonal())
        )
        linear_term = damped_hessian @ start - scaled_gradient
        if self._sparse:
            self.terms = _solve_lasso_subproblem(damped_hessian, linear_term, start)
        else:
            self.terms = np.linalg.solve(
                damped_hessian + np.eye(len(start)), linear_term
            )
        decrease = (
            scaled_gradient @ (start - self.terms)
            + self._penalty(start)
            - self._penalty(self.terms)
        )
        # While an outlier dominates a feature's curvature, steps make little progress even far from the optimum.
        diagonal = 1 + damped_hessian.diagonal()
        self.finished = decrease <= _CONVERGENCE_TOLERANCE * objective and bool(
            np.all(2 * diagonal > self._diagonal)
        )
        self._diagonal = diagonal

    def _penalty(self, terms: np.ndarray) -> float:
        return np.abs(terms).sum() if self._sparse else terms @ terms / 2


def warm_start(rows: DataFrame, count: int, solvers: Sequence[NewtonSolver]) -> None:
    """For a large table, initialize the solvers from a fit on a sample to avoid most full scans.

    The objective is convex, so they still converge to the optimum over all ``count`` rows.
    """
    if count <= _LARGE_TABLE:
        return
    sample_solvers = copy.deepcopy(solvers)
    with suppress(ArithmeticError):
        run_solvers(
            materialize(rows.sample(_HEAD_START_ROWS / count, seed=0).repartition(2)),
            sample_solvers,
        )
    for solver, sample_solver in zip(solvers, sample_solvers, strict=True):
        if sample_solver.finished:
            solver.start_from(sample_solver.terms, count)


def run_solvers(rows: DataFrame, solvers: Sequence[NewtonSolver]) -> None:
    """Run all solvers to convergence on materialized rows of ``features``, ``label`` and ``fold``."""
    size = len(solvers[0].terms)
    rows = cap_partitions(rows)
    for _ in range(_MAX_SCANS):
        active = [solver for solver in solvers if not solver.finished]
        if not active:
            return
        terms = np.array([solver.terms for solver in active])
        held_out = [solver.held_out for solver in active]
        partial_sums = rows.mapInArrow(
            partial(log_loss.partition_sums, terms, held_out),
            "position bigint, value double",
        )
        sums = (
            partial_sums.groupBy("position")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("position")
        )
        for solver, totals in zip(
            active, sums["value"].to_numpy().reshape(len(active), -1), strict=True
        ):
            solver.advance(
                totals[0], totals[1 : 1 + size], totals[1 + size :].reshape(size, size)
            )
    raise ArithmeticError(
        f"logistic regression did not converge in {_MAX_SCANS} scans; are the features scaled?"
    )


def _solve_lasso_subproblem(
    hessian: np.ndarray, linear_term: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimize x'Hx / 2 - b'x + sum|x| by the active-set method of Osborne, Presnell and Turlach (2000).

    H is ``hessian`` and b is ``linear_term``. Coefficients outside the active set are exactly 0.
    """
    terms, signs = start.copy(), np.sign(start)
    for _ in range(20 * len(terms)):
        active = signs != 0
        target = np.zeros_like(terms)
        target[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (linear_term - signs)[active]
        )
        sign_changes = np.flatnonzero(target * signs < 0)
        if len(sign_changes):
            step_sizes = terms[sign_changes] / (
                terms[sign_changes] - target[sign_changes]
            )
            terms += step_sizes.min() * (target - terms)
            leaving_index = sign_changes[step_sizes.argmin()]
            terms[leaving_index] = signs[leaving_index] = 0
            continue
        terms = target
        residual = np.where(active, 0, linear_term - hessian @ terms)
        entering_index = np.abs(residual).argmax()
        if abs(residual[entering_index]) <= 1 + 1e-6:
            break
        signs[entering_index] = np.sign(residual[entering_index])
    return terms
