"""The Jaccard threshold for shingle sets, and the filters that prune candidate pairs (PPJoin+; Xiao et al., 2008).

All sets use the same global order, rarest shingles first. Each filter assumes that the current shingle is the
first one the two sets share. This causes no false negatives: a matching pair passes at its true first shared shingle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.rules import require

_SUFFIX_PARTITIONS = 32


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least ``percent`` percent."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        require(
            self.words > 0 and 0 < self.percent <= 100,
            "words must be positive and percent from 1 to 100",
        )

    def least_shared(self, size: np.ndarray) -> np.ndarray:
        """Return a set's minimum overlap with any match. Its prefix length is ``size`` minus this overlap, plus one."""
        return -(-self.percent * size // 100)

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size for sets of these sizes to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def largest_partner(self, size: np.ndarray, suffix_size: np.ndarray) -> np.ndarray:
        """Return the size of the largest set that a set can match using only its last ``suffix_size`` shingles."""
        return suffix_size * (100 + self.percent) // self.percent - size

    def may_link(self, one: Column, other: Column) -> Column:
        """Build the length and positional filter predicate from the ``size`` and ``reach`` of two postings of a shingle."""
        sizes = one["size"], other["size"]
        passes_length_filter = 100 * F.least(*sizes) >= self.percent * F.greatest(
            *sizes
        )
        return (
            passes_length_filter
            & (one["size"] <= other["reach"])
            & (other["size"] <= one["reach"])
        )


def sufficient_overlap(one: np.ndarray, other: np.ndarray, needed: int) -> int:
    """Return the intersection size of two sorted sets, or 0 if below ``needed``. The suffix filter runs before counting."""
    if min(len(one), len(other)) < needed:
        return 0
    one_prefix = one[: len(one) - needed + 1]
    other_prefix = other[: len(other) - needed + 1]
    prefix_matches = one_prefix[_is_in_sorted(one_prefix, other_prefix)]
    if not len(prefix_matches):
        return 0
    one, other = (
        values[values.searchsorted(prefix_matches[0]) :] for values in (one, other)
    )
    if intersection_upper_bound(one, other) < needed:
        return 0
    overlap = int(np.count_nonzero(_is_in_sorted(one, other)))
    return overlap if overlap >= needed else 0


def intersection_upper_bound(one: np.ndarray, other: np.ndarray) -> int:
    """Bound the intersection size by splitting both sets at a few pivots and summing the smaller side of each range."""
    step = -(-len(one) // _SUFFIX_PARTITIONS)
    offsets = np.append(other.searchsorted(one[::step]), len(other))
    return int(np.minimum(offsets[1:] - offsets[:-1], step).sum())


def _is_in_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values
