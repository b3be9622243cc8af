"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index.

Each term's postings are split into blocks of vectors, and each block stores its maximum weight (Ding and
Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). The maxima give an upper bound on the
scores in a block, so a query scans its highest-bound block first and prunes blocks that cannot reach the top k.
"""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from nightbook.llm.arrays import (
    chunk_slices,
    expand_ranges,
    lengths_to_offsets,
    segment_ids,
)

# Cosine similarities are quantised to this many steps so that summation order cannot break a tie.
_QUANTISATION_STEPS = 2**40
_POSTINGS_BATCH_SIZE = 2**16
# A term that occurs in more than this fraction of a block's vectors is stored as a dense row.
_COMMON_TERM_FRACTION = 1 / 16


class Vectors(NamedTuple):
    """Sparse vectors in a CSR-like layout: term count per vector, flat term ids and positive weights."""

    lengths: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, indices: np.ndarray) -> "Vectors":
        entries = expand_ranges(
            lengths_to_offsets(self.lengths)[indices], self.lengths[indices]
        )
        return Vectors(
            self.lengths[indices], self.terms[entries], self.weights[entries]
        )


class BlockMaxIndex:
    """An index over blocks of vectors with ``terms`` dimensions. Prunes best if similar vectors share a block."""

    def __init__(self, blocks: Iterable[Vectors], terms: int):
        self._blocks = [PostingsBlock(vectors, terms) for vectors in blocks]
        offsets = lengths_to_offsets([block.size for block in self._blocks])
        self._size = offsets[-1]
        self._members = [np.arange(*span) for span in pairwise(offsets)]

    def nearest(self, queries: Vectors, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of each query's ``count`` nearest vectors, best first.

        Ties go to the lower index. If fewer vectors share a term with the query, the remaining scores are 0.
        """
        query_ids = segment_ids(queries.lengths)
        n_queries = len(queries.lengths)
        size = max(self._size, 1)
        upper_bounds = [
            np.bincount(
                query_ids, queries.weights * block.maxima[queries.terms], n_queries
            )
            for block in self._blocks
        ]
        best_block_ids = np.argmax(upper_bounds or [np.zeros(n_queries)], axis=0)
        # Pack the negated score and the vector index into one integer sort key; lower is better.
        top_k = np.zeros((n_queries, count), np.int64)
        for is_first_pass in (True, False):
            for block_id, (block, vector_ids, upper_bound) in enumerate(
                zip(self._blocks, self._members, upper_bounds)
            ):
                can_reach_top_k = (upper_bound > 0) & (
                    upper_bound * _QUANTISATION_STEPS + 1 >= -(top_k[:, -1] // size)
                )
                active_queries = np.flatnonzero(
                    can_reach_top_k & ((best_block_ids == block_id) == is_first_pass)
                )
                if len(active_queries):
                    scores = np.rint(
                        block.products(queries.take(active_queries))
                        * _QUANTISATION_STEPS
                    ).astype(np.int64)
                    candidates = np.hstack(
                        [top_k[active_queries], vector_ids - scores * size]
                    )
                    top_k[active_queries] = np.partition(candidates, count - 1)[
                        :, :count
                    ]
        negated_scores, indices = np.divmod(np.sort(top_k), size)
        return indices, np.minimum(-negated_scores / _QUANTISATION_STEPS, 1)


class PostingsBlock:
    """The postings lists for one block of vectors, with the maximum weight of each term."""

    def __init__(self, vectors: Vectors, terms: int):
        self.size = len(vectors.lengths)
        vector_ids = segment_ids(vectors.lengths)
        self.maxima = np.zeros(terms, np.float16)
        np.maximum.at(
            self.maxima,
            vectors.terms,
            np.nextafter(vectors.weights.astype(np.float16), 2),
        )

        is_common = np.bincount(vectors.terms, minlength=terms) > max(
            _COMMON_TERM_FRACTION * self.size, 8
        )
        self._row_of = np.where(is_common, is_common.cumsum(), 0).astype(
            np.min_scalar_type(is_common.sum())
        )
        self._rows = np.zeros((is_common.sum() + 1, self.size))
        dense_mask = is_common[vectors.terms]
        self._rows[self._row_of[vectors.terms[dense_mask]], vector_ids[dense_mask]] = (
            vectors.weights[dense_mask]
        )

        sparse_entries = np.flatnonzero(~dense_mask)[
            np.argsort(vectors.terms[~dense_mask], kind="stable")
        ]
        self._places = vector_ids[sparse_entries].astype(np.min_scalar_type(self.size))
        self._weights = vectors.weights[sparse_entries]
        self._starts = lengths_to_offsets(
            np.bincount(vectors.terms[sparse_entries], minlength=terms)
        ).astype(np.int32)

    def products(self, queries: Vectors) -> np.ndarray:
        """Return the dot product of every query with every vector in the block."""
        query_ids = segment_ids(queries.lengths)
        dense_queries = np.zeros((len(queries.lengths), len(self._rows)))
        dense_queries[query_ids, self._row_of[queries.terms]] = queries.weights
        products = dense_queries @ self._rows

        starts = self._starts[queries.terms]
        lengths = self._starts[queries.terms + 1] - starts
        matched_entries = np.flatnonzero(lengths)
        for chunk in chunk_slices(lengths[matched_entries], _POSTINGS_BATCH_SIZE):
            entries = matched_entries[chunk]
            postings = expand_ranges(starts[entries], lengths[entries])
            flat_indices = (
                np.repeat(query_ids[entries] * self.size, lengths[entries])
                + self._places[postings]
            )
            weights = (
                np.repeat(queries.weights[entries], lengths[entries])
                * self._weights[postings]
            )
            np.add.at(products.ravel(), flat_indices, weights)
        return products
