"""Assign blocks from multiple sources to shards as a full shuffle would, without enumerating all blocks.

The root of a binary tree holds every source's block quota. Each node assigns a multivariate
hypergeometric sample of its blocks to its left child and the remainder to its right child. Sampling is
seeded by the node's position in the tree, so any task can compute any shard by traversing from the root.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np


class SplittingTree:
    """Assigns ``quotas[s]`` blocks of each source s to shards of ``blocks_per_shard``. The last may be smaller."""

    def __init__(self, quotas: Sequence[int], blocks_per_shard: int, seed: int) -> None:
        self.shards = -(-sum(quotas) // blocks_per_shard)
        self._quotas = np.array(quotas, np.int64)
        self._shard_blocks = blocks_per_shard
        self._seed = seed
        rng = np.random.default_rng(seed)
        self._permutations = [
            _affine_permutation(rng, max(quota, 1)) for quota in quotas
        ]

    def blocks(self, shard_range: range) -> Iterator[tuple[int, int, int]]:
        """Yield (shard, source, block) for the given shards. Each block appears exactly once across all shards."""
        root = range(self.shards), np.zeros_like(self._quotas), self._quotas
        for shard, starts, counts in self._leaves(shard_range, *root):
            for source in np.flatnonzero(counts).tolist():
                stride, offset, size = self._permutations[source]
                for index in range(starts[source], starts[source] + counts[source]):
                    yield shard, source, (stride * index + offset) % size

    def _leaves(
        self, shard_range: range, node: range, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the requested shards under a node, which covers ``counts`` indices per source from ``starts``."""
        if node.stop <= shard_range.start or shard_range.stop <= node.start:
            return
        if len(node) == 1:
            yield node.start, starts, counts
            return
        mid = len(node) // 2
        rng = np.random.default_rng([self._seed, node.start, node.stop])
        left_counts = sample_hypergeometric(rng, counts, mid * self._shard_blocks)
        yield from self._leaves(shard_range, node[:mid], starts, left_counts)
        yield from self._leaves(
            shard_range, node[mid:], starts + left_counts, counts - left_counts
        )


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, size: int
) -> np.ndarray:
    """Return the per-category counts of a uniform sample of ``size`` items drawn without replacement.

    NumPy's built-in sampler is limited to a billion items. Bernoulli sampling gives a uniform sample of
    approximately the right size, and adding or removing a few uniformly chosen items makes the size exact.
    """
    sample = rng.binomial(counts, size / counts.sum())
    excess = int(sample.sum()) - size
    pool = sample if excess > 0 else counts - sample
    adjusted_items = rng.choice(int(pool.sum()), abs(excess), replace=False)
    categories = np.searchsorted(np.cumsum(pool), adjusted_items, "right")
    return sample - np.sign(excess) * np.bincount(categories, minlength=len(counts))


def _affine_permutation(rng: np.random.Generator, size: int) -> tuple[int, int, int]:
    stride, offset = rng.integers(size, size=2).tolist()
    while math.gcd(stride, size) != 1:
        stride += 1
    return stride, offset, size
