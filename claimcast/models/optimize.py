"""L-BFGS optimizer for smooth convex losses, with memory linear in the number of coefficients."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

# Loss value, gradient and Hessian diagonal.
LossExpansion = tuple[float, np.ndarray, np.ndarray]

_LBFGS_HISTORY_SIZE = 20
_MAX_STEP_SIZE = 3.0
_ROUNDING_TOLERANCE = 1e-13


def minimize(
    objective: Callable[[np.ndarray], LossExpansion],
    coefficients: np.ndarray,
    tolerance: float,
    max_passes: int = 1000,
) -> np.ndarray:
    """Minimize ``objective`` with preconditioned L-BFGS, halving steps that increase the loss.

    Preconditioning with the Hessian diagonal lets coefficients with little data converge as fast
    as the rest. The search stops when every component of both the L-BFGS step and the
    coordinate-wise Newton step is smaller than ``tolerance`` in magnitude.

    Raises:
        ArithmeticError: If it does not converge within ``max_passes`` calls to ``objective``.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    best_loss = np.inf
    step = np.zeros_like(coefficients)
    prev_gradient = np.zeros_like(coefficients)
    for _ in range(max_passes):
        loss, gradient, hessian_diag = objective(coefficients + step)
        if not loss <= best_loss + _ROUNDING_TOLERANCE * abs(best_loss):
            step = step / 2
            continue
        if step @ (gradient - prev_gradient) > 0:
            history.append((step, gradient - prev_gradient))
        best_loss = loss
        coefficients = coefficients + step
        prev_gradient = gradient
        step = _compute_search_direction(gradient, hessian_diag, history)
        if max(np.abs(step).max(), np.abs(gradient / hessian_diag).max()) < tolerance:
            return coefficients + step
        step /= max(1, np.abs(step).max() / _MAX_STEP_SIZE)
    raise ArithmeticError(f"the model did not settle in {max_passes} passes")


def _compute_search_direction(
    gradient: np.ndarray, hessian_diag: np.ndarray, history: deque
) -> np.ndarray:
    """Compute the L-BFGS search direction with the two-loop recursion (Nocedal, 1980)."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    direction = direction / hessian_diag
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction
