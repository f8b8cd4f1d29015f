"""Limited-memory BFGS (L-BFGS) optimizer, used to fit the two text classifiers on bounded training samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_MAX_HALVINGS = 40


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize an objective returning ``(value, gradient)``, stopping early if the relative decrease is within tolerance."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(_MAX_HALVINGS):
            new_value, new_gradient = objective(x + step)
            if new_value <= value + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        else:
            break
        grad_diff = new_gradient - gradient
        decrease = value - new_value
        if step @ grad_diff > 0:
            history.append((step, grad_diff, step @ grad_diff))
        x = x + step
        value = new_value
        gradient = new_gradient
        if decrease <= tolerance * abs(value):
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / (grad_diff @ grad_diff)
    for step, grad_diff, curvature in history:
        direction += (alphas.pop() - grad_diff @ direction / curvature) * step
    return direction
