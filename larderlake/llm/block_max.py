"""Exact top-k cosine search over sparse vectors, with a block-max inverted index.

As in Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), each posting
list is split into blocks that store their maximum weight. Here all lists share the same block
boundaries, so the maxima sum to an upper bound on the score of every vector in a block. Blocks are
scored in descending order of upper bound until no remaining block could change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from larderlake.llm.text import ranges

SparseVector = tuple[np.ndarray, np.ndarray]

_EPSILON = 1e-9


class BlockMaxIndex:
    """An index of sparse vectors, each a pair of distinct term IDs and their positive weights."""

    def __init__(
        self, vectors: Sequence[SparseVector], terms: int, block_size: int = 64
    ) -> None:
        self.block_size = block_size
        self.blocks = len(vectors) // block_size + 1
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(indices) for indices, _ in vectors]
        )
        term_ids = np.concatenate(
            [np.zeros(0, np.int64), *(indices for indices, _ in vectors)]
        )
        weights = np.concatenate([np.zeros(0), *(values for _, values in vectors)])
        block_keys = term_ids * self.blocks + vector_ids // block_size
        order = np.argsort(block_keys, kind="stable")
        self.places = (vector_ids % block_size)[order]
        self.weights = weights[order]
        self.offsets = np.searchsorted(
            block_keys[order], np.arange(terms * self.blocks + 1)
        )
        self.maxima = np.zeros((terms, self.blocks))
        np.maximum.at(self.maxima.reshape(-1), block_keys, weights)

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and dot products of the top ``k`` vectors sharing a term with ``query``.

        Results are sorted by descending score, with ties broken by ascending ID (input position).
        """
        term_ids, weights = query
        upper_bounds = weights @ self.maxima[term_ids]
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 4
        while len(pending):
            batch_ids, batch_scores = self._score(query, pending[:batch_size])
            ids = np.concatenate([ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(ids) == k:
                pending = pending[upper_bounds[pending] + _EPSILON >= scores[-1]]
        return ids, scores

    def _score(
        self, query: SparseVector, block_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        term_ids, weights = query
        block_keys = (term_ids[:, None] * self.blocks + block_ids).ravel()
        counts = self.offsets[block_keys + 1] - self.offsets[block_keys]
        postings = ranges(self.offsets[block_keys], counts)
        term_idx, block_idx = np.divmod(
            np.repeat(np.arange(len(block_keys)), counts), len(block_ids)
        )
        slots = block_idx * self.block_size + self.places[postings]
        scores = np.bincount(slots, weights[term_idx] * self.weights[postings])
        block_idx, offset_in_block = np.divmod(
            hits := np.flatnonzero(scores), self.block_size
        )
        return block_ids[block_idx] * self.block_size + offset_in_block, scores[hits]
