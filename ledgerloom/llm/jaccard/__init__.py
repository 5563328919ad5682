"""Exact Jaccard similarity self-join on word shingles, and near-duplicate grouping of the matched pairs."""

from ledgerloom.llm.jaccard.filters import Similarity
from ledgerloom.llm.jaccard.join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)

__all__ = [
    "Similarity",
    "drop_near_duplicates",
    "near_duplicate_groups",
    "similar_pairs",
]
