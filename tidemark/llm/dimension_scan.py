"""Maximum inner product search over inverted lists, with early candidate pruning.

Unit vectors are randomly rotated and split into column blocks. After a random rotation, the partial
distance over the leading dimensions estimates the full distance, so after each block a hypothesis
test prunes the candidates that are very unlikely to beat a query's current k-th best score
(Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search", 2023).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tidemark.llm.vectors import normalize_rows, rowwise_dot

BLOCK_COLUMNS = 16
# Margin of the hypothesis test. Each test wrongly prunes about 1 in 1,000 borderline candidates.
SIGNIFICANCE = 2.1
# Below this fraction of active pairs, per-pair dot products are cheaper than a matrix product.
_SPARSE_FRACTION = 1 / 16
_ROUNDING_TOLERANCE = 1e-9
_PAIRS_PER_BATCH = 1 << 14
_MAX_BUFFERED_PAIRS = 1 << 19


class VectorBlocks:
    """Vectors with their ``ids``, norms (``lengths``) and rotated unit vectors (``blocks``)."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray
    ) -> None:
        self.ids, self.vectors = ids, vectors
        unit_vectors, self.lengths = normalize_rows(vectors)
        split_points = range(BLOCK_COLUMNS, len(rotation), BLOCK_COLUMNS)
        self.blocks = [
            block.copy() for block in np.hsplit(unit_vectors @ rotation, split_points)
        ]
        self.energies = np.cumsum(
            [rowwise_dot(block, block) for block in self.blocks], axis=0
        )


class Hits(NamedTuple):
    """Pairs of ``query`` and ``candidate`` row indices, with their exact ``score``."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray


class Scan:
    """Incremental top-k search for a batch of queries, one inverted list at a time."""

    def __init__(self, queries: VectorBlocks, candidates: VectorBlocks, k: int) -> None:
        self._queries = queries
        self._candidates = candidates
        self._k = k
        # Top-k scores divided by the query norm; the first column is each query's k-th best.
        self._best = np.full((len(queries.ids), k), -np.inf)
        self._held = [np.empty((2, 0), np.int64)]

    def visit(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        """Score the given candidates against the given queries and update the running top k."""
        norms = self._candidates.lengths[candidate_idx]
        active = (
            self._queries.ids[query_idx, None] != self._candidates.ids[candidate_idx]
        )
        # A candidate beats the k-th best if the squared distance of the unit vectors is below this.
        max_sq_dist = 2 - 2 * self._best[query_idx, :1] / norms + _ROUNDING_TOLERANCE
        cosines = np.zeros(active.shape)
        for block, pruning_ratio in enumerate(
            _pruning_ratios(self._queries.vectors.shape[1])
        ):
            left = self._queries.blocks[block][query_idx]
            right = self._candidates.blocks[block][candidate_idx]
            if np.count_nonzero(active) > _SPARSE_FRACTION * active.size:
                cosines += left @ right.T
            else:
                row, column = np.nonzero(active)
                cosines[row, column] += rowwise_dot(left[row], right[column])
            sq_norms = self._candidates.energies[block, candidate_idx]
            sq_norms = sq_norms + self._queries.energies[block, query_idx, None]
            active &= sq_norms - 2 * cosines <= pruning_ratio * max_sq_dist
            has_candidates = active.any(axis=1)
            query_idx = query_idx[has_candidates]
            max_sq_dist = max_sq_dist[has_candidates]
            active = active[has_candidates]
            cosines = cosines[has_candidates]

        scores = np.where(active, cosines * norms, -np.inf)
        merged_scores = np.hstack([self._best[query_idx], scores])
        self._best[query_idx] = np.partition(merged_scores, -self._k, axis=1)[
            :, -self._k :
        ]
        row, column = np.nonzero(
            active & (scores >= self._best[query_idx, :1] - _ROUNDING_TOLERANCE * norms)
        )
        self._held.append(np.stack([query_idx[row], candidate_idx[column]]))
        if sum(pairs.shape[1] for pairs in self._held) > _MAX_BUFFERED_PAIRS:
            self._held = [np.stack(self.hits()[:2])]

    def hits(self) -> Hits:
        """Rescore the buffered pairs on the original vectors and return each query's top k."""
        query_idx, candidate_idx = np.hstack(self._held)
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            left = self._queries.vectors[query_idx[batch]]
            right = self._candidates.vectors[candidate_idx[batch]]
            scores[batch] = rowwise_dot(left, right)
        order = np.lexsort((self._candidates.ids[candidate_idx], -scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        return Hits(
            *(arr[order[rank < self._k]] for arr in (query_idx, candidate_idx, scores))
        )


def _pruning_ratios(dimension: int) -> Iterator[float]:
    """Yield, for each block, the maximum allowed ratio of partial to full squared distance."""
    for start in range(0, dimension, BLOCK_COLUMNS):
        scanned = min(start + BLOCK_COLUMNS, dimension)
        yield scanned / dimension * (
            1 + SIGNIFICANCE * (1 / scanned - 1 / dimension) ** 0.5
        ) ** 2
