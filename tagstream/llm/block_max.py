"""Exact top-k dot product search using a block-max inverted index (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from tagstream.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)

_BLOCK_ROWS = 64
_FIRST_BLOCKS = 8
# Round scores to this many decimals so ties don't depend on floating-point summation order.
_DECIMALS = 12


class SparseRows(NamedTuple):
    """Sparse rows stored as flat ``terms`` and positive ``weights``, with per-row ``lengths``."""

    terms: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        indices = concat_ranges(
            counts_to_offsets(self.lengths)[rows], self.lengths[rows]
        )
        return SparseRows(
            self.terms[indices], self.weights[indices], self.lengths[rows]
        )


class BlockMaxIndex:
    """Inverted index that splits posting lists into row blocks and stores each block's max weight.

    The maxima give an upper bound on the score of any row in a block. A search scans blocks in
    descending bound order and stops at the first that can't reach the current top-k threshold.
    """

    def __init__(self, rows: SparseRows, term_count: int):
        row_ids = counts_to_parent_indices(rows.lengths)
        # Cluster rows by their highest-weighted term to tighten the upper bounds.
        by_weight = np.lexsort((rows.weights, row_ids))
        top_terms = np.append(rows.terms[by_weight], term_count)[
            np.cumsum(rows.lengths) - 1
        ]
        self._rows = np.argsort(
            np.where(rows.lengths > 0, top_terms, term_count), kind="stable"
        )
        positions = np.argsort(self._rows)[row_ids]

        order = np.lexsort((positions, rows.terms))
        terms = rows.terms[order]
        blocks = positions[order] // _BLOCK_ROWS
        self._slots = positions[order] % _BLOCK_ROWS
        self._weights = rows.weights[order]
        self._starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._sizes = np.diff(self._starts, append=len(terms))
        self._blocks = blocks[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._term_starts = np.searchsorted(
            terms[self._starts], np.arange(term_count + 1)
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` positive-scoring rows and their scores; lower row ids win ties."""
        counts = self._term_starts[terms + 1] - self._term_starts[terms]
        segments = concat_ranges(self._term_starts[terms], counts)
        query_weights = np.repeat(weights, counts)
        bounds = np.bincount(
            self._blocks[segments], query_weights * self._maxima[segments]
        ).round(_DECIMALS)
        by_bound = np.argsort(-bounds, kind="stable")
        block_ranks = np.argsort(by_bound)[self._blocks[segments]]

        rows, scores = np.empty(0, np.int64), np.empty(0)
        num_scanned, threshold = 0, 10.0**-_DECIMALS
        while num_scanned < (num_candidates := np.count_nonzero(bounds >= threshold)):
            batch_end = min(num_candidates, _FIRST_BLOCKS + 4 * num_scanned)
            batch = np.flatnonzero(
                (block_ranks >= num_scanned) & (block_ranks < batch_end)
            )
            sizes = self._sizes[segments[batch]]
            postings = concat_ranges(self._starts[segments[batch]], sizes)
            score_bins = (
                np.repeat(block_ranks[batch] * _BLOCK_ROWS, sizes)
                + self._slots[postings]
            )
            products = np.repeat(query_weights[batch], sizes) * self._weights[postings]
            batch_scores = np.bincount(score_bins, products).round(_DECIMALS)
            rank, slot = np.divmod(
                hits := np.flatnonzero(batch_scores >= threshold), _BLOCK_ROWS
            )
            rows = np.concatenate(
                [rows, self._rows[by_bound[rank] * _BLOCK_ROWS + slot]]
            )
            scores = np.concatenate([scores, batch_scores[hits]])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            num_scanned = batch_end
            if len(top_k) == k:
                threshold = scores[-1]
        return rows, scores

    def search_all(self, queries: SparseRows, k: int) -> SparseRows:
        """Run ``search`` per query, returning row ids in ``terms`` and scores in ``weights``."""
        offsets = counts_to_offsets(queries.lengths)
        rows = [np.empty(0, np.int64)]
        scores = [np.empty(0)]
        lengths = np.zeros(len(queries.lengths), np.int64)
        for query in np.flatnonzero(queries.lengths):
            span = slice(offsets[query], offsets[query + 1])
            hit_rows, hit_scores = self.search(
                queries.terms[span], queries.weights[span], k
            )
            rows.append(hit_rows)
            scores.append(hit_scores)
            lengths[query] = len(hit_rows)
        return SparseRows(np.concatenate(rows), np.concatenate(scores), lengths)
