"""Exact top-k search by inner product, with block-max pruning (Mallia et al., 2024).

Vector components play the role of terms. Candidates are ordered so that similar vectors are adjacent, then
split into blocks that store each component's minimum and maximum. A query uses these to compute an upper
bound on each block's scores, visits the blocks in descending order of bound, and stops once the bound
falls below its k-th best score.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.arrays import find_run_offsets

MAX_BLOCK_SIZE = 1_024

# Limits the number of scores held in memory per query.
_ROWS_PER_BATCH = 4_096
# Refinement iterations per bisection, and the minimum fraction of rows on its smaller side.
_REFINEMENTS, _LEAST_SIDE = 3, 1 / 8
# Components are clipped to this magnitude during ordering, so that their squares stay finite.
_MAX_COMPONENT = 1e100


def cast_to_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast integer-valued matrices to the fastest dtype that keeps inner products of the first with the rest exact."""
    first_max, *other_maxes = (
        int(np.abs(matrix).max(initial=1)) for matrix in matrices
    )
    max_product = matrices[0].shape[-1] * first_max * max(other_maxes)
    if max_product >= 2**63:
        return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]
    return [
        matrix.astype(np.float64 if max_product < 2**53 else np.int64, copy=False)
        for matrix in matrices
    ]


@dataclass
class TopK:
    """The current top-k ``scores`` for each query and their ``rows`` in the index, best first."""

    scores: np.ndarray
    rows: np.ndarray
    blocks_scored: int = 0

    def beaten_by(
        self, query_idx: np.ndarray | slice, rows: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``rows`` whose ``scores`` would displace each query's current k-th result."""
        kth_score = self.scores[query_idx, -1:]
        kth_row = self.rows[query_idx, -1:]
        return (scores > kth_score) | (scores == kth_score) & (rows < kth_row)

    def admit(
        self, query_idx: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored blocks into the top k, given one block of ``rows`` and ``scores`` per ``query_idx`` entry."""
        n_queries, k = self.scores.shape
        better = np.nonzero(self.beaten_by(query_idx, rows, scores))
        all_query_idx = np.concatenate(
            [np.repeat(np.arange(n_queries), k), query_idx[better[0]]]
        )
        all_scores = np.concatenate([self.scores.ravel(), scores[better]])
        all_rows = np.concatenate([self.rows.ravel(), rows[better]])
        order = np.lexsort((all_rows, ~all_scores, all_query_idx))
        best = order[find_run_offsets(all_query_idx[order])[:-1, None] + np.arange(k)]
        self.scores, self.rows = all_scores[best], all_rows[best]
        self.blocks_scored += len(query_idx)


class BlockIndex:
    """A forward index over blocks of similar vectors, with each block's per-component minimum and maximum.

    Vectors must be sorted by ascending id, since ties go to the lower row. ``order`` is their precomputed
    ``order_by_similarity`` permutation, if available.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        block_size: int,
        order: np.ndarray | None = None,
    ) -> None:
        self.ids = ids
        positions = np.arange(len(ids) + -len(ids) % block_size).reshape(-1, block_size)
        # Pad the last block with copies of the last vector, which does not loosen its bounds.
        rows = (
            order_by_similarity(vectors, block_size) if order is None else order
        ).take(positions, mode="clip")
        # Sort by lowest row so that, among blocks with equal bounds, the one that could win a tie is visited first.
        by_lowest_row = np.argsort(rows.min(axis=1))
        self._rows = rows[by_lowest_row]
        self._is_filler = positions[by_lowest_row] >= len(ids)
        self._lowest_rows, self._block_ids = self._rows.min(axis=1), ids[self._rows]
        self._forward = vectors[self._rows]
        self._highest, self._lowest = self._forward.max(axis=1), self._forward.min(
            axis=1
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: Sequence[int | None] = (),
    ) -> TopK:
        """Find each query's top k. Queries scan their own block order in lockstep, in batches that double in size.

        Scores below a query's entry in ``min_scores``, if it has one, are excluded.
        """
        queries, forward, maxs, mins = cast_to_exact_dtype(
            queries, self._forward, self._highest, self._lowest
        )
        dtype = object if queries.dtype == object else np.int64
        bounds = score_upper_bounds(queries, maxs, mins).astype(dtype)
        sentinels = (
            -(np.abs(queries) @ np.maximum(maxs, -mins).max(axis=0)).astype(dtype) - 1
        )
        for i, min_score in enumerate(min_scores):
            if min_score is not None:
                sentinels[i] = max(int(sentinels[i]), min_score - 1)
        top = TopK(
            np.repeat(sentinels[:, None], k, axis=1), np.full((len(queries), k), -1)
        )
        block_order = np.argsort(-bounds, axis=1, kind="stable")
        n_visited = 0
        max_batch_size = _ROWS_PER_BATCH // self._forward.shape[1]
        while True:
            batch = block_order[
                :, n_visited : n_visited + min(n_visited + 1, max_batch_size)
            ]
            best_case = self._lowest_rows[batch], np.take_along_axis(
                bounds, batch, axis=1
            )
            query_idx, positions = np.nonzero(top.beaten_by(slice(None), *best_case))
            if not len(query_idx):
                return top
            by_block = np.argsort(batch[query_idx, positions], kind="stable")
            query_idx, blocks = (
                query_idx[by_block],
                batch[query_idx, positions][by_block],
            )
            scores = np.empty((len(blocks), forward.shape[1]), dtype)
            offsets = find_run_offsets(blocks).tolist()
            for start, end in zip(offsets, offsets[1:]):
                scores[start:end] = (
                    queries[query_idx[start:end]] @ forward[blocks[start]].T
                )
            is_excluded = self._is_filler[blocks] | (
                self._block_ids[blocks] == query_ids[query_idx, None]
            )
            top.admit(
                query_idx,
                self._rows[blocks],
                np.where(is_excluded, sentinels[query_idx, None], scores),
            )
            n_visited += batch.shape[1]


def score_upper_bounds(
    queries: np.ndarray, maxs: np.ndarray, mins: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each query's score in each group of vectors, given its per-component max and min."""
    return np.maximum(queries, 0) @ maxs.T + np.minimum(queries, 0) @ mins.T


def tamed(vectors: np.ndarray) -> np.ndarray:
    """Clip vector components so that distance computations do not overflow."""
    return vectors.clip(-_MAX_COMPONENT, _MAX_COMPONENT)


def order_by_similarity(vectors: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return a permutation of row indices that places similar vectors close together, using recursive bisection."""
    vectors, leaves, stack = tamed(vectors), [], [np.arange(len(vectors))]
    while stack:
        rows = stack.pop()
        if len(rows) <= leaf_size:
            leaves.append(rows)
            continue
        margins = _two_means_margins(vectors[rows])
        min_size = math.ceil(_LEAST_SIDE * len(rows))
        split = min(max(np.count_nonzero(margins <= 0), min_size), len(rows) - min_size)
        sorted_rows = rows[np.argsort(margins, kind="stable")]
        stack += [sorted_rows[split:], sorted_rows[:split]]
    return np.concatenate(leaves)


def _two_means_margins(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's signed margin from the boundary between two k-means clusters."""
    centered = vectors - vectors.mean(axis=0)
    margins = centered @ centered[np.einsum("ij,ij->i", centered, centered).argmax()]
    for _ in range(_REFINEMENTS):
        membership = np.stack([margins > 0, margins <= 0])
        if not membership.any(axis=1).all():
            break
        mean_a, mean_b = membership / membership.sum(axis=1, keepdims=True) @ centered
        margins = centered @ (mean_a - mean_b) - (mean_a @ mean_a - mean_b @ mean_b) / 2
    return margins
