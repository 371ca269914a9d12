"""Bounded nonlinear least squares, vectorized over the many short series in an Arrow batch."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from epiledger.session import register_module_by_value

register_module_by_value(__name__)

# Maps parameters (series, p) and times (series, n) to values (series, n) and their Jacobian
# with respect to the parameters (series, p, n).
Curve = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_MAX_PADDED_CELLS = 100_000


def padded_groups(*columns: pd.Series) -> Iterator[tuple[np.ndarray, ...]]:
    """Batch series by length; yield row indices, a mask and a zero-padded matrix per column."""
    lengths = columns[0].map(len).to_numpy()
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        width = lengths[remaining[0]]
        batch_size = min(
            np.sum(2 * lengths[remaining] > width), max(_MAX_PADDED_CELLS // width, 1)
        )
        rows = remaining[:batch_size]
        remaining = remaining[batch_size:]
        mask = np.arange(width) < lengths[rows, None]
        matrices = np.zeros((len(columns), *mask.shape))
        for matrix, column in zip(matrices, columns):
            matrix[mask] = np.concatenate(column.to_numpy()[rows])
        yield rows, mask, *matrices


def fit_curves(
    curve: Curve,
    initial_guess: np.ndarray,
    bounds: tuple[np.ndarray, np.ndarray],
    points: tuple[np.ndarray, np.ndarray, np.ndarray],
    tolerance: float = 1e-6,
    max_steps: int = 100,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit each series' parameters within their bounds using Levenberg-Marquardt.

    ``points`` holds times, values and weights, and a weight of 0 marks padding. Returns the
    parameters, the weighted sums of squared errors, and which fits converged in ``max_steps``.
    """
    times, values, weights = points
    lower, upper = (np.broadcast_to(bound, initial_guess.shape) for bound in bounds)
    params = np.clip(initial_guess, lower, upper)
    fitted, jacobian = curve(params, times)
    sse = np.sum(weights * (values - fitted) ** 2, axis=1)
    damping = np.full(len(params), 0.01)
    active = np.arange(len(params))
    for _ in range(max_steps):
        weighted_jacobian = jacobian[active] * weights[active, None]
        neg_gradient = np.einsum(
            "spn,sn->sp", weighted_jacobian, values[active] - fitted[active]
        )
        # Hold a parameter fixed for this step if it is at a bound and descent would cross it.
        is_free = np.where(
            neg_gradient > 0,
            params[active] < upper[active],
            params[active] > lower[active],
        )
        hessian = (
            weighted_jacobian
            @ jacobian[active].swapaxes(1, 2)
            * (is_free[:, None] & is_free[..., None])
        )
        hessian += np.eye(params.shape[1]) * (
            hessian * damping[active, None, None] + 1e-12
        )
        step = np.linalg.solve(hessian, (neg_gradient * is_free)[..., None])[..., 0]

        trial_params = np.clip(params[active] + step, lower[active], upper[active])
        trial_fitted, trial_jacobian = curve(trial_params, times[active])
        trial_sse = np.sum(
            weights[active] * (values[active] - trial_fitted) ** 2, axis=1
        )
        reduction = sse[active] - trial_sse
        is_better = reduction > 0
        improved = active[is_better]
        params[improved], sse[improved] = trial_params[is_better], trial_sse[is_better]
        fitted[improved], jacobian[improved] = (
            trial_fitted[is_better],
            trial_jacobian[is_better],
        )

        damping[active] = np.maximum(
            damping[active] * np.where(is_better, 0.3, 5), 1e-9
        )
        active = active[
            np.where(
                is_better, reduction > tolerance * trial_sse, damping[active] < 1e6
            )
        ]
        if not len(active):
            break
    return params, sse, ~np.isin(np.arange(len(params)), active)
