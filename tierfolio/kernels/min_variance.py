"""Minimize w'Cw subject to sum(w) = 1 and bounds, for a batch of small problems.

Uses the primal active-set method of Nocedal and Wright, "Numerical Optimization", chapter 16, which
terminates at the exact optimum. Each step advances all unconverged problems with one batched solve.
"""

import numpy as np

_MAX_STEPS = 200
_TOLERANCE = 1e-9


def _regularize(covariance: np.ndarray) -> np.ndarray:
    """Scale by the smallest positive variance and add a small ridge to avoid singular systems."""
    variance = np.einsum("nii->ni", covariance)
    min_variance = np.where(variance > 0, variance, np.inf).min(axis=1, keepdims=True)
    min_variance[np.isinf(min_variance)] = 1.0
    ridge = 1e-12 * np.maximum(variance, min_variance)
    return (covariance + ridge[:, :, None] * np.eye(variance.shape[1])) / min_variance[
        :, :, None
    ]


def _solve_free_weights(
    cov: np.ndarray, weights: np.ndarray, free: np.ndarray
) -> np.ndarray:
    """Optimize the `free` weights; return all weights, then the budget's Lagrange multiplier."""
    n_problems, n_assets = weights.shape
    kkt_matrix = np.zeros((n_problems, n_assets + 1, n_assets + 1))
    kkt_matrix[:, :n_assets, :n_assets] = np.where(
        free[:, :, None], cov, np.eye(n_assets)
    )
    kkt_matrix[:, :n_assets, n_assets] = np.where(free, -1.0, 0.0)
    kkt_matrix[:, n_assets, :n_assets] = 1.0
    rhs = np.column_stack([np.where(free, 0.0, weights), np.ones(n_problems)])
    return np.linalg.solve(kkt_matrix, rhs[:, :, None])[:, :, 0]


def _active_set_step(
    cov: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    weights: np.ndarray,
    active: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Step toward the subproblem optimum, then add a blocking bound or drop a suboptimal one.

    `active` is -1 at a lower bound, 1 at an upper bound and 0 for a free weight. Return the updated
    weights, the active set and a mask of converged problems (those whose active set is unchanged).
    """
    batch_idx = np.arange(len(weights))
    free = active == 0
    optimum = _solve_free_weights(cov, weights, free)
    # A single free weight is fully determined by the budget constraint.
    step = np.where(
        free & (free.sum(axis=1, keepdims=True) > 1), optimum[:, :-1] - weights, 0.0
    )
    slack = np.where(step > 0, upper, lower) - weights
    ratios = np.divide(
        slack, step, out=np.full_like(step, np.inf), where=np.abs(step) > 1e-15
    )
    bound_idx = ratios.argmin(axis=1)
    step_size = ratios[batch_idx, bound_idx].clip(0.0, 1.0)
    weights = weights + step_size[:, None] * step

    reduced_gradient = np.einsum("nij,nj->ni", cov, weights) - optimum[:, -1:]
    tol = _TOLERANCE * (
        np.einsum("nij,nj->ni", np.abs(cov), weights) + np.abs(optimum[:, -1:])
    )
    violation = np.where(lower < upper, active * reduced_gradient - tol, 0.0)
    worst_idx = violation.argmax(axis=1)
    blocked = step_size < 1.0
    released = ~blocked & (violation[batch_idx, worst_idx] > 0)
    active[batch_idx[blocked], bound_idx[blocked]] = np.sign(
        step[batch_idx, bound_idx]
    )[blocked]
    active[batch_idx[released], worst_idx[released]] = 0
    return weights, active, ~blocked & ~released


def solve(covariance: np.ndarray, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return optimal long-only weights, one row per problem; NaN where no solution is found."""
    lower = np.maximum(lower, 0.0)
    unallocated = 1.0 - lower.sum(axis=1)
    slack = (upper - lower).sum(axis=1)
    solvable = (
        np.isfinite(covariance).all(axis=(1, 2))
        & (lower <= upper).all(axis=1)
        & (unallocated >= -_TOLERANCE)
        & (unallocated <= slack + _TOLERANCE)
    )
    ratio = np.divide(
        unallocated, slack, out=np.zeros_like(unallocated), where=slack > 0
    ).clip(0.0, 1.0)
    weights = lower + ratio[:, None] * (upper - lower)
    cov = _regularize(covariance)
    active = np.zeros_like(weights)

    unconverged = np.flatnonzero(solvable)
    for _ in range(_MAX_STEPS):
        if not unconverged.size:
            break
        state = (array[unconverged] for array in (cov, lower, upper, weights, active))
        weights[unconverged], active[unconverged], converged = _active_set_step(*state)
        unconverged = unconverged[~converged]
    solvable[unconverged] = False

    weights = np.where(solvable[:, None], weights.clip(0.0, None), np.nan)
    return weights / weights.sum(axis=1, keepdims=True)
