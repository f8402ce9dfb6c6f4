"""Exact top-k search by dot product over a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from propstar.llm.text_arrays import concat_ranges

# Allows for floating-point error that could put a block's upper bound slightly below an actual score.
_ROUNDING_TOLERANCE = 1e-9


class SparseVector(NamedTuple):
    """A sparse vector of zero-based term IDs, in ascending order, and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """An inverted index whose posting lists are split into per-block segments, each storing its maximum weight.

    A block is a range of consecutive vectors. Similar vectors give it a tighter upper bound, so prefer sorted input.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], term_count: int, block_size: int = 32
    ):
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(vector.terms) for vector in vectors]
        )
        terms = np.concatenate(
            [np.empty(0, int), *(vector.terms for vector in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(vector.weights for vector in vectors)])
        term_order = np.argsort(terms, kind="stable")
        terms = terms[term_order]
        self._owners = vector_ids[term_order]
        self._weights = weights[term_order]

        blocks = self._owners // block_size
        self._starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._lengths = np.diff(self._starts, append=len(terms))
        self._blocks = blocks[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._first_segment = np.searchsorted(
            terms[self._starts], np.arange(term_count + 1)
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and dot products of the top ``k`` vectors that share a term with the query, highest first.

        Ties are broken by lowest ID. Blocks are scored in descending order of upper bound, until no remaining block
        can reach the k-th best score.
        """
        first_segments = self._first_segment[query.terms]
        segment_counts = self._first_segment[query.terms + 1] - first_segments
        segments = concat_ranges(first_segments, segment_counts)
        query_weights = np.repeat(query.weights, segment_counts)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(blocks, query_weights * self._maxima[segments])

        ids, scores = np.empty(0, int), np.empty(0)
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        batch_size = k
        while len(pending_blocks):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending_blocks[:batch_size]] = True
            batch_ids, batch_scores = self._products(
                segments[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            ids = np.append(ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]

            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + _ROUNDING_TOLERANCE >= scores[-1]
                ]
        return ids, scores

    def _products(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs of the vectors in the segments and their exact dot products with the query."""
        lengths = self._lengths[segments]
        postings = concat_ranges(self._starts[segments], lengths)
        vector_ids, inverse = np.unique(self._owners[postings], return_inverse=True)
        return vector_ids, np.bincount(
            inverse, np.repeat(query_weights, lengths) * self._weights[postings]
        )
