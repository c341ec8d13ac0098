"""Ragged arrays stored as a flat numpy array plus offsets. List i is `values[offsets[i]:offsets[i + 1]]`."""

from __future__ import annotations

import numpy as np


def offsets_from_sizes(sizes) -> np.ndarray:
    """Compute list offsets from list sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_from_parent_indices(parent_indices: np.ndarray, n_lists: int) -> np.ndarray:
    """Compute list offsets from each value's parent list index. The indices must be sorted ascending."""
    return np.searchsorted(parent_indices, np.arange(n_lists + 1))


def parent_indices_from_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def gather_list_indices(
    offsets: np.ndarray, list_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each value in the selected lists, return its list's position in `list_indices` and its flat index."""
    starts = offsets[list_indices]
    sizes = offsets[list_indices + 1] - starts
    parent_indices = np.repeat(np.arange(len(list_indices)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices))
        + (starts - np.cumsum(sizes) + sizes)[parent_indices],
    )


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Unsigned sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two columns of small non-negative integers, in ascending order."""
    radix = int(second.max(initial=0)) + 1
    packed_keys = np.sort(first.astype(np.int64) * radix + second)
    return np.divmod(packed_keys[run_starts(packed_keys)], radix)
