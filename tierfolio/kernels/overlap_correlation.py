"""Pearson correlations for series with missing values, using pairwise-complete observations."""

import numpy as np

# Below this fraction of the raw sum of squares, one-pass variance has catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def overlap_correlations(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> np.ndarray:
    """Correlate rows of two matrices, ignoring NaNs; NaN for too few days or a constant series."""
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    has_x = 1.0 - np.isnan(left)
    has_y = 1.0 - np.isnan(right)
    n_days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_xx = (x * x) @ has_y.T
    sum_yy = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_xx - sum_x**2 / n_days
        sq_dev_y = sum_yy - sum_y**2 / n_days
        corr = (x @ y.T - sum_x * sum_y / n_days) / np.sqrt(sq_dev_x * sq_dev_y)

    valid = (n_days >= min_days) & (sum_xx > 0) & (sum_yy > 0)
    unstable = (sq_dev_x < _CANCELLATION_THRESHOLD * sum_xx) | (
        sq_dev_y < _CANCELLATION_THRESHOLD * sum_yy
    )
    for row, column in np.argwhere(valid & unstable):
        pair = np.array([left[row], right[column]])
        pair = pair[:, ~np.isnan(pair).any(axis=0)]
        has_variance = np.ptp(pair, axis=1).all()
        corr[row, column] = (
            np.corrcoef(pair - pair[:, :1])[0, 1] if has_variance else np.nan
        )
    return np.where(valid, corr.clip(-1, 1), np.nan)
