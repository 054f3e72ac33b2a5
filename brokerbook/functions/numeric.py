"""NumPy root finding and correlation, run on executors over batches that Spark has already grouped and size-limited."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BISECTION_STEPS = 64
# A variance below this fraction of the sum of squares is unreliable due to catastrophic cancellation.
_ILL_CONDITIONED_THRESHOLD = 1e-4


def solve_growth(
    years: pa.Array, amounts: pa.Array, lower_bound: float, upper_bound: float
) -> pa.Array:
    """Solve sum(amount * g ** years) = 0 for the growth factor g by bisection, for each pair of lists.

    The result is null unless the sum has opposite signs at the two bounds. Only the sign matters, so each sum is
    scaled by its largest term to avoid overflow and underflow over long time spans.
    """
    row_idx = pc.list_parent_indices(amounts).to_numpy()
    exponent, amount = (
        pc.list_flatten(years).to_numpy(),
        pc.list_flatten(amounts).to_numpy(),
    )
    row_idx, exponent, amount = (
        column[amount != 0] for column in (row_idx, exponent, amount)
    )
    sign = np.sign(amount)
    log_amount = np.log(np.abs(amount))

    def evaluate_sign(growth: np.ndarray) -> np.ndarray:
        log_terms = log_amount + exponent * np.log(growth)[row_idx]
        max_log_term = np.full(len(amounts), -np.inf)
        np.fmax.at(max_log_term, row_idx, log_terms)
        return np.sign(
            np.bincount(
                row_idx, sign * np.exp(log_terms - max_log_term[row_idx]), len(amounts)
            )
        )

    low = np.full(len(amounts), lower_bound)
    high = np.full(len(amounts), upper_bound)
    low_sign = evaluate_sign(low)
    not_bracketed = ~(low_sign * evaluate_sign(high) < 0)
    for _ in range(_BISECTION_STEPS):
        midpoint = (low + high) / 2
        relative_sign = evaluate_sign(midpoint) * low_sign
        low = np.where(relative_sign >= 0, midpoint, low)
        high = np.where(relative_sign <= 0, midpoint, high)
    return pa.array((low + high) / 2, mask=not_bracketed)


def correlate(
    left: pa.Table, right: pa.Table, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Correlate two blocks of series (list columns `days` and `returns`) pairwise over their overlapping days.

    Returns matrices of overlapping day counts and Pearson correlations. A correlation is NaN if the overlap is shorter
    than `min_days`, or if either series is constant over it.
    """
    calendar = np.unique(
        np.concatenate(
            [pc.list_flatten(block["days"]).to_numpy() for block in (left, right)]
        )
    )
    x = _align_to_calendar(left, calendar)
    y = _align_to_calendar(right, calendar)
    has_x = np.isfinite(x).astype(float)
    has_y = np.isfinite(y).astype(float)
    dx, dy = (
        np.nan_to_num(values - np.nanmedian(values, axis=1, keepdims=True))
        for values in (x, y)
    )

    n_days = has_x @ has_y.T
    sum_x, sum_y = dx @ has_y.T, has_x @ dy.T
    sum_sq_x = dx**2 @ has_y.T
    sum_sq_y = has_x @ (dy**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n_days
        sq_dev_y = sum_sq_y - sum_y**2 / n_days
        correlation = (dx @ dy.T - sum_x * sum_y / n_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    is_defined = (n_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    is_unstable = (sq_dev_x < _ILL_CONDITIONED_THRESHOLD * sum_sq_x) | (
        sq_dev_y < _ILL_CONDITIONED_THRESHOLD * sum_sq_y
    )
    for row, column in np.argwhere(is_defined & is_unstable):
        correlation[row, column] = _correlate_directly(x[row], y[column])
    return n_days.astype(np.int64), np.where(
        is_defined, np.clip(correlation, -1, 1), np.nan
    )


def min_connected_ids(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each node's connected component of a bipartite graph, left nodes first."""
    sentinel = np.iinfo(np.int64).max
    left, right = left_ids, right_ids
    while True:
        right = np.minimum(
            right,
            np.where(adjacency, left[:, None], sentinel).min(axis=0, initial=sentinel),
        )
        next_left = np.minimum(
            left, np.where(adjacency, right, sentinel).min(axis=1, initial=sentinel)
        )
        if np.array_equal(next_left, left):
            return np.concatenate([left, right])
        left = next_left


def _align_to_calendar(block: pa.Table, calendar: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per series and one column per day, using NaN for missing values."""
    values = np.full((block.num_rows, len(calendar)), np.nan)
    row_idx = pc.list_parent_indices(block["days"]).to_numpy()
    col_idx = np.searchsorted(calendar, pc.list_flatten(block["days"]).to_numpy())
    values[row_idx, col_idx] = pc.list_flatten(block["returns"]).to_numpy()
    return values


def _correlate_directly(x: np.ndarray, y: np.ndarray) -> float:
    overlap_mask = np.isfinite(x) & np.isfinite(y)
    x, y = x[overlap_mask], y[overlap_mask]
    return np.corrcoef(x - x[0], y - y[0])[0, 1] if np.ptp(x) and np.ptp(y) else np.nan
