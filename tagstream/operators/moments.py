"""NumPy helpers for computing mean and variance over overlapping ranges inside Spark tasks.

Spark recomputes a sliding frame for every row, and prefix-sum differences lose all precision after
one extreme value. Merging power-of-two blocks is fast, and values outside a range cannot affect its
result.
"""

import numpy as np


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply the Chan-Golub-LeVeque pairwise update. Equal values keep a variance of exactly 0."""
    count = left[0] + right[0]
    delta = right[1] - left[1]
    right_weight = right[0] / count
    m2 = left[2] + right[2] + left[0] * right_weight * delta * delta
    return np.stack([count, left[1] + delta * right_weight, m2])


def compute_range_moments(
    moments: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Merge the columns ``start[i]:stop[i]`` of ``moments`` for every i.

    Both ``moments`` and the result have three rows: count, mean and the sum of squared deviations
    from the mean (M2). An empty range has a count of 0.
    """
    result = np.zeros((3, len(start)))
    position = start.copy()
    length = stop - start
    blocks, block_size = moments, 1
    while block_size <= length.max(initial=0):
        range_indices = np.flatnonzero(length & block_size)
        result[:, range_indices] = _merge_moments(
            result[:, range_indices], blocks[:, position[range_indices]]
        )
        position[range_indices] += block_size
        blocks = _merge_moments(blocks[:, :-block_size], blocks[:, block_size:])
        block_size *= 2
    return result


def offset_times_by_group(
    group_ids: np.ndarray, times: np.ndarray, window_size: int
) -> np.ndarray:
    """Map sorted times onto one monotonic axis, with groups more than ``window_size`` apart.

    A single binary search can then find every row's window without crossing a group boundary.
    """
    deltas = np.diff(times, prepend=times[:1])
    return np.cumsum(
        np.where(np.diff(group_ids, prepend=group_ids[:1]) > 0, window_size + 1, deltas)
    )
