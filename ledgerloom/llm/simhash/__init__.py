"""Near-duplicate detection with SimHash fingerprints, joined on the anchor points of a covering code."""

from ledgerloom.llm.simhash.fingerprints import fingerprint_texts
from ledgerloom.llm.simhash.groups import (
    Nearness,
    group_fingerprints,
    keep_originals,
    simhash_groups,
)

__all__ = [
    "Nearness",
    "fingerprint_texts",
    "group_fingerprints",
    "keep_originals",
    "simhash_groups",
]
