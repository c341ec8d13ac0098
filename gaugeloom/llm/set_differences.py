"""Shingle sets delta-encoded against a template, which is compact for a cluster of similar sets and still exact.

Sets of a and b shingles have a Jaccard similarity of at least p percent if their symmetric difference has at most
(a + b)(100 - p) / (100 + p) shingles. If they have d and e differences from a template, c of them shared, its size is
d + e - 2c. Defining a set's `excess` as (100 + p)d - (100 - p)a, two sets match if and only if their excesses sum to
at most 2(100 + p)c. This holds for any template, and a difference unique to one set can be dropped once it is counted.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd

from gaugeloom.llm.bottom_k import NearDuplicateSets
from gaugeloom.llm.ragged import (
    offsets_from_parent_indices,
    offsets_from_sizes,
    gather_list_indices,
    parent_indices_from_offsets,
)


def majority_template(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the shingles present in over half of the sets. This template minimises the total difference count."""
    shingles, counts = np.unique(values, return_counts=True)
    return shingles[2 * counts > len(bounds) - 1]


def symmetric_differences(
    template: np.ndarray, values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's symmetric difference with the template, as flat values and offsets."""
    diffs = [
        np.setxor1d(values[start:end], template, assume_unique=True)
        for start, end in pairwise(bounds.tolist())
    ]
    return np.concatenate([template[:0], *diffs]), offsets_from_sizes(
        [len(diff) for diff in diffs]
    )


def compute_excess(
    n_shingles: np.ndarray, n_differences: np.ndarray, percent: int
) -> np.ndarray:
    return (100 + percent) * n_differences - (100 - percent) * n_shingles


class DifferenceGroup(NearDuplicateSets):
    """Sets represented by their excesses and their symmetric differences with a shared template."""

    def __init__(
        self,
        differences: np.ndarray,
        bounds: np.ndarray,
        excesses: np.ndarray,
        percent: int,
    ):
        self._bounds = bounds
        self._sizes = np.diff(bounds)
        self._excesses = excesses
        self._worth = 2 * (100 + percent)
        self._differences, uniques = pd.factorize(differences)
        order = np.argsort(self._differences, kind="stable")
        self._listed = parent_indices_from_offsets(bounds)[order]
        self._list_bounds = offsets_from_parent_indices(
            self._differences[order], len(uniques)
        )
        self._list_sizes = np.diff(self._list_bounds)
        self._in_probe = np.zeros(len(uniques), bool)

    def __len__(self) -> int:
        return len(self._sizes)

    def _links(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        probe_diffs = self._differences[self._bounds[probe] : self._bounds[probe + 1]]
        excess_sums = self._excesses + self._excesses[probe]
        candidates = np.flatnonzero(
            eligible
            & (excess_sums <= self._worth * np.minimum(self._sizes, len(probe_diffs)))
        )
        return candidates[
            excess_sums[candidates]
            <= self._worth * self._in_common(probe_diffs, candidates)
        ]

    def _in_common(self, probe_diffs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the differences each candidate shares with the probe.

        Scans either the probe's posting lists or the candidate sets, whichever has fewer entries.
        """
        if self._list_sizes[probe_diffs].sum() < self._sizes[candidates].sum():
            return np.bincount(
                self._listed[gather_list_indices(self._list_bounds, probe_diffs)[1]],
                minlength=len(self),
            )[candidates]
        parent_indices, flat_indices = gather_list_indices(self._bounds, candidates)
        self._in_probe[probe_diffs] = True
        counts = np.bincount(
            parent_indices[self._in_probe[self._differences[flat_indices]]],
            minlength=len(candidates),
        )
        self._in_probe[probe_diffs] = False
        return counts
