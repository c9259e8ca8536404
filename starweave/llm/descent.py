"""Projected L-BFGS for minimising a smooth function of bounded parameters in few passes over the data."""

from collections import deque
from collections.abc import Callable

import numpy as np

# Maps parameters to (loss, gradient, positive estimate of the Hessian diagonal).
Objective = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]

_HISTORY_SIZE = 12
# Maximum change to any parameter in a single step.
_MAX_STEP = 2.0


def minimize(
    objective: Objective,
    x0: np.ndarray,
    lower_bounds: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Find a local minimum within ``lower_bounds``, stopping when a full step's relative gain is <= ``tolerance``."""
    x = x0
    history = deque(maxlen=_HISTORY_SIZE)
    step_size = 1.0
    loss, grad, hess_diag = objective(x)
    for _ in range(max_passes):
        is_free = (x > lower_bounds) | (grad < 0)
        direction = _lbfgs_direction(
            grad * is_free, hess_diag, [(s * is_free, y * is_free) for s, y in history]
        )
        trial_x = np.maximum(
            x + step_size * direction / max(1, np.abs(direction).max() / _MAX_STEP),
            lower_bounds,
        )
        trial_loss, trial_grad, trial_hess_diag = objective(trial_x)
        if trial_loss > loss:
            step_size /= 4
            if step_size < 0.01:
                history.clear()
            continue
        if step_size == 1 and loss - trial_loss <= tolerance * loss:
            return trial_x
        history.append((trial_x - x, trial_grad - grad))
        x = trial_x
        loss = trial_loss
        grad = trial_grad
        hess_diag = trial_hess_diag
        step_size = 1.0
    return x


def _lbfgs_direction(
    grad: np.ndarray,
    hess_diag: np.ndarray,
    history: list[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Compute the search direction with the two-loop recursion (Nocedal, 1980).

    ``history`` holds (s, y) pairs of steps and gradient changes. Pairs that fail the curvature condition are skipped.
    """
    pairs = [(s, y, sy) for s, y in history if (sy := s @ y) > 1e-12]
    direction, alphas = -grad, []
    for s, y, sy in reversed(pairs):
        alphas.append(s @ direction / sy)
        direction -= alphas[-1] * y
    direction /= hess_diag
    for _, y, sy in pairs[-1:]:
        direction *= sy / (y @ (y / hess_diag))
    for s, y, sy in pairs:
        direction += (alphas.pop() - y @ direction / sy) * s
    return direction
