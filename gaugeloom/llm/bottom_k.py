"""Bottom-k sketches (a set's k smallest values under one hash function) and in-memory near-duplicate clustering."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa

from gaugeloom.llm.ragged import (
    offsets_from_parent_indices,
    offsets_from_sizes,
    gather_list_indices,
    parent_indices_from_offsets,
)
from gaugeloom.llm.words import NOT_BLANK, Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent`. Sketches of `sketch_size` values reject such a pair with a probability of at most `miss_rate`.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )
        if self.min_shared < 1:
            raise ValueError(
                "the sketch is too small for this similarity and miss rate"
            )

    @cached_property
    def min_shared(self) -> int:
        """Minimum number of union sketch values that two near duplicates share, up to a `miss_rate` chance of error.

        The sketch is a sample without replacement, so the binomial tail is a conservative bound.
        """
        k, jaccard = self.sketch_size, self.percent / 100
        cdf = accumulate(
            math.comb(k, n) * jaccard**n * (1 - jaccard) ** (k - n)
            for n in range(k + 1)
        )
        return sum(probability <= self.miss_rate for probability in cdf)

    def shared_needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return `min_shared` adjusted for the given set sizes. A union that fits in a sketch is compared exactly."""
        return np.minimum(self.min_shared, -(-self.percent * sizes // 100))

    def sets_of(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted set of shingle hashes as (values, offsets)."""
        return Words.split(texts, NOT_BLANK).shingle_sets(self.shingle_words)

    def sketches_of(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bottom-k sketch of each sorted set as (values, offsets)."""
        in_sketch = (
            np.arange(len(values)) - offsets[parent_indices_from_offsets(offsets)]
            < self.sketch_size
        )
        return values[in_sketch], offsets_from_sizes(
            np.minimum(np.diff(offsets), self.sketch_size)
        )


class NearDuplicateSets(ABC):
    """Base class for clustering near-duplicate sets that fit in a single task's memory."""

    def components(self, probes: np.ndarray) -> np.ndarray:
        """Label each set with the lowest index in its connected component, using only edges incident to a probe.

        Sets that are already connected are not compared, so a group of duplicates takes one pass, not all pairs.
        """
        roots = np.arange(len(self))
        probed = np.zeros(len(self), bool)
        for probe in probes:
            probed[probe] = True
            eligible = ~probed & (roots != roots[probe])
            if eligible.any():
                merged_roots = np.append(
                    roots[self._links(probe, eligible)], roots[probe]
                )
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        return roots

    @abstractmethod
    def __len__(self) -> int:
        """Return the number of sets."""

    @abstractmethod
    def _links(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        """Return the indices of the probe's near duplicates among the eligible sets."""


class ShingleSetGroup(NearDuplicateSets):
    """In-memory shingle sets for a group of texts, with an inverted index over their sketch values."""

    def __init__(self, texts: pa.BinaryArray, similarity: SimilarityConfig):
        self._similarity = similarity
        values, self._bounds = similarity.sets_of(texts)
        self._sizes = np.diff(self._bounds)
        self._shingles, distinct = pd.factorize(values)
        self._retained, self._sketch_bounds = similarity.sketches_of(
            self._shingles, self._bounds
        )
        order = np.argsort(self._retained, kind="stable")
        self._listed = parent_indices_from_offsets(self._sketch_bounds)[order]
        self._list_bounds = offsets_from_parent_indices(
            self._retained[order], len(distinct)
        )
        self._rank_in_probe = np.zeros(len(distinct), np.int64)

    def __len__(self) -> int:
        return len(self._sizes)

    def _links(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        probe_set = self._shingles[self._bounds[probe] : self._bounds[probe + 1]]
        threshold = self._similarity.shared_needed(len(probe_set))
        _, postings = gather_list_indices(
            self._list_bounds, probe_set[: self._similarity.sketch_size]
        )
        set_ids = np.flatnonzero(
            eligible
            & (
                np.bincount(self._listed[postings], minlength=len(eligible))
                >= threshold
            )
        )
        self._rank_in_probe[probe_set] = np.arange(1, len(probe_set) + 1)
        set_ids = set_ids[self._shared_in_union_sketch(set_ids) >= threshold]
        parents, indices = gather_list_indices(self._bounds, set_ids)
        overlap = np.bincount(
            parents[self._rank_in_probe[self._shingles[indices]] > 0],
            minlength=len(set_ids),
        )
        self._rank_in_probe[probe_set] = 0
        return set_ids[
            100 * overlap
            >= self._similarity.percent
            * (len(probe_set) + self._sizes[set_ids] - overlap)
        ]

    def _shared_in_union_sketch(self, set_ids: np.ndarray) -> np.ndarray:
        """Count the values each candidate set shares with the probe among the k smallest of their union.

        Dividing the count by k estimates their Jaccard similarity.
        """
        parents, indices = gather_list_indices(self._sketch_bounds, set_ids)
        probe_rank = self._rank_in_probe[self._retained[indices]]
        candidate_rank = indices - self._sketch_bounds[set_ids][parents] + 1
        parents = parents[probe_rank > 0]
        ranks = (probe_rank + candidate_rank)[probe_rank > 0]
        cum_shared = np.arange(1, len(parents) + 1) - np.searchsorted(parents, parents)
        return np.bincount(
            parents[ranks - cum_shared <= self._similarity.sketch_size],
            minlength=len(set_ids),
        )
