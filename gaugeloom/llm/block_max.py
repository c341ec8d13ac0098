"""Exact top-k inner product search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gaugeloom.llm.ragged import offsets_from_parent_indices, gather_list_indices

# A posting list is long if its term occurs in at least this fraction of the examples.
_LONG_POSTINGS_FRACTION = 1 / 16
# Inner products that agree to this many decimal places are treated as ties.
_DECIMALS = 12


class SparseVectors(NamedTuple):
    """The positive entries of `n` sparse vectors in coordinate (COO) format."""

    n: int
    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """An inverted index over example vectors, with similar examples grouped into blocks.

    A query scans the short posting lists of its terms in full. They belong to rare terms and carry most of the weight.
    The long lists hold most of the postings and store their maximum weight per block. This gives an upper bound on
    every score in a block, so a block of the long lists is scanned only if its bound reaches the kth best score.
    """

    def __init__(self, examples: SparseVectors, n_terms: int, block_size: int = 128):
        doc_freqs = np.bincount(examples.terms, minlength=n_terms)
        is_long = doc_freqs >= max(examples.n * _LONG_POSTINGS_FRACTION, 2)
        self._line_of_term = np.where(is_long, is_long.cumsum() - 1, -1).astype(
            np.int32
        )
        # Cluster examples by their most frequent term, which usually groups them by language.
        max_doc_freq = np.zeros(examples.n, np.int64)
        np.maximum.at(max_doc_freq, examples.owners, doc_freqs[examples.terms])
        self._example_at = np.argsort(max_doc_freq, kind="stable")
        self._slot_of = np.argsort(self._example_at).astype(np.int32)

        slots = self._slot_of[examples.owners]
        in_long = is_long[examples.terms]
        self._long_lists = np.zeros(
            (examples.n // block_size + 1, is_long.sum(), block_size)
        )
        blocks, offsets = np.divmod(slots[in_long], block_size)
        self._long_lists[
            blocks, self._line_of_term[examples.terms[in_long]], offsets
        ] = examples.weights[in_long]
        self._block_max = self._long_lists.max(axis=2).T
        short_idx = np.flatnonzero(~in_long)[
            np.argsort(examples.terms[~in_long], kind="stable")
        ]
        self._list_bounds = offsets_from_parent_indices(
            examples.terms[short_idx], n_terms
        )
        self._slots = slots[short_idx]
        self._weights = examples.weights[short_idx]

    def nearest(
        self, queries: SparseVectors, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, example, product) for each query's top `k` positive inner products, in rank order.

        Ties are broken by the lowest example index.
        """
        scores = self.search(queries, k)[0]
        query_ids, slots = np.nonzero(
            (scores >= _top_k_thresholds(scores, k)) & (scores > 0)
        )
        examples = self._example_at[slots]
        products = scores[query_ids, slots]
        order = np.lexsort((examples, -products.round(_DECIMALS), query_ids))
        order = order[
            np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
        ]
        return query_ids[order], examples[order], products[order]

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return scores by query and slot, exact for all top-k candidates, and a mask of the scanned blocks."""
        scores, long_weights = self._short_list_scores(queries)
        long_upper_bounds = long_weights @ self._block_max
        upper_bounds = long_upper_bounds + scores.max(axis=2)
        is_top_block = upper_bounds == upper_bounds.max(axis=1, keepdims=True)
        self._add_blocks(scores, long_weights, is_top_block)
        is_candidate = (
            upper_bounds >= _top_k_thresholds(scores.reshape(queries.n, -1), k)
        ) & (long_upper_bounds > 0)
        self._add_blocks(scores, long_weights, is_candidate & ~is_top_block)
        return scores.reshape(queries.n, -1), is_top_block | is_candidate

    def products(
        self, queries: SparseVectors, query_ids: np.ndarray, examples: np.ndarray
    ) -> np.ndarray:
        """Return the inner products of the given (query, example) pairs."""
        scores, long_weights = self._short_list_scores(queries)
        mask, (blocks, offsets) = np.zeros(scores.shape[:2], bool), np.divmod(
            self._slot_of[examples], scores.shape[2]
        )
        mask[query_ids, blocks] = True
        self._add_blocks(scores, long_weights, mask)
        return scores[query_ids, blocks, offsets]

    def _short_list_scores(
        self, queries: SparseVectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return short-list scores by (query, block, offset), and the query weights for the long lists."""
        n_blocks, n_long, block_size = self._long_lists.shape
        list_ids = self._line_of_term[queries.terms]
        long_weights = np.zeros((queries.n, n_long))
        long_weights[queries.owners[list_ids >= 0], list_ids[list_ids >= 0]] = (
            queries.weights[list_ids >= 0]
        )
        entries, postings = gather_list_indices(self._list_bounds, queries.terms)
        flat_idx = (queries.owners * (n_blocks * block_size))[entries] + self._slots[
            postings
        ]
        products = queries.weights[entries] * self._weights[postings]
        scores = np.bincount(
            flat_idx, products, queries.n * n_blocks * block_size
        ).astype(float, copy=False)
        return scores.reshape(queries.n, n_blocks, block_size), long_weights

    def _add_blocks(
        self, scores: np.ndarray, long_weights: np.ndarray, mask: np.ndarray
    ) -> None:
        for block in np.flatnonzero(mask.any(axis=0)):
            query_ids = np.flatnonzero(mask[:, block])
            scores[query_ids, block] += (
                long_weights[query_ids] @ self._long_lists[block]
            )


def _top_k_thresholds(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the kth highest score in each row, minus the tie tolerance."""
    kth = max(scores.shape[1] - k, 0)
    return np.partition(scores, kth, axis=1)[:, [kth]] - 10.0**-_DECIMALS
