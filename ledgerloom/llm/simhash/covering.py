"""Anchor points for a similarity join on Hamming distance (Afrati et al., 2014).

Anchors are the codewords of a covering code: every value has a home anchor within the covering radius.
A value within ``threshold`` of another is therefore within radius plus threshold of the other's home anchor.
If each value probes all anchors within that distance, every matching pair collides at both home anchors.

A code over all 64 bits would need thousands of probes to partition the values finely. Instead, fingerprints are
split into bands and the threshold is divided among them, so that a matching pair is within the threshold of at
least one band. Each band is covered by the Hamming code of its length, a perfect code with radius 1. For a
threshold of 4, two 31-bit bands get thresholds of 2 and 1: each fingerprint probes 172 of 2 ** 27 anchors, and
one in 400,000 random pairs collides.

Anchors with the same leading bits form a cell. A fingerprint is shuffled once to each cell that it probes.
"""

from functools import cache
from itertools import combinations

import numpy as np

from ledgerloom.llm.arrays import find_equal_ranges, spread
from ledgerloom.llm.simhash.fingerprints import FINGERPRINT_BITS

COVERING_RADIUS = 1


class Band:
    """The ``2 ** check_bits - 1`` fingerprint bits starting at ``first_bit``, of which ``threshold`` may differ."""

    def __init__(
        self, first_bit: int, check_bits: int, threshold: int, cell_bits: int
    ) -> None:
        self._first_bit = first_bit
        self._width = 2**check_bits - 1
        self._cell_bits = min(cell_bits, self._width - check_bits)
        self._within_cell = self._width - self._cell_bits
        # Put the check bits in the lowest positions, so that anchors are uniformly distributed over the leading bits.
        parity_columns = np.array(sorted(range(1, self._width + 1), key=int.bit_count))
        bits = 1 << np.arange(self._width)
        self._checks = [
            bits[parity_columns >> check & 1 == 1].sum() for check in range(check_bits)
        ]
        self._corrections = np.append(0, bits[np.argsort(parity_columns)])
        distances = range(COVERING_RADIUS + threshold + 1)
        flip_masks = np.array(
            [
                sum(combo)
                for distance in distances
                for combo in combinations(bits.tolist(), distance)
            ]
        )
        # A flip mask maps a value to an anchor if and only if the mask and the value have the same syndrome.
        probe_table = np.sort(self._syndromes(flip_masks) << self._width | flip_masks)
        self._flips, self._ways = (
            probe_table & (2**self._width - 1),
            probe_table >> self._within_cell,
        )
        self._cell_ways = np.unique(self._ways)

    def value_of(self, fingerprint: str) -> str:
        """Return a SQL expression for this band's bits. Values that sort close together probe mostly the same cells."""
        return f"shiftright({fingerprint}, {self._first_bit}) & {2**self._width - 1}"

    def homes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's home anchor, the codeword that covers it."""
        values = self._values(fingerprints)
        return values ^ self._corrections[self._syndromes(values)]

    def home_cells(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the cell of each fingerprint's home anchor."""
        return self.homes(fingerprints) >> self._within_cell

    def visited_cells(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of fingerprint indices and cells, for every cell with an anchor in probe range."""
        values = self._values(fingerprints)
        rows, probes = spread(
            *find_equal_ranges(
                self._cell_ways >> self._cell_bits, self._syndromes(values)
            )
        )
        return rows, (values[rows] >> self._within_cell ^ self._cell_ways[probes]) & (
            2**self._cell_bits - 1
        )

    def visited_anchors(
        self, fingerprints: np.ndarray, cell: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of fingerprint indices and anchors, for every anchor of ``cell`` in probe range."""
        values = self._values(fingerprints)
        lookup_keys = (
            self._syndromes(values) << self._cell_bits
            | values >> self._within_cell ^ cell
        )
        rows, probes = spread(*find_equal_ranges(self._ways, lookup_keys))
        return rows, values[rows] ^ self._flips[probes]

    def _values(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints >> self._first_bit & (2**self._width - 1)

    def _syndromes(self, values: np.ndarray) -> np.ndarray:
        parities = (
            (np.bitwise_count(values & mask) & 1) << check
            for check, mask in enumerate(self._checks)
        )
        return sum(parities).astype(np.int64)


@cache
def bands_for(threshold: int, cell_bits: int) -> list[Band]:
    """Return bands such that any two fingerprints within ``threshold`` collide in at least one.

    Thresholds above 5 use shorter bands to reduce the number of probes.
    """
    check_bits = 5 if threshold <= 5 else 4
    n_bands = FINGERPRINT_BITS >> check_bits
    band_thresholds = (
        (threshold - i) // n_bands for i in range(min(n_bands, threshold + 1))
    )
    return [
        Band(i << check_bits, check_bits, limit, cell_bits)
        for i, limit in enumerate(band_thresholds)
    ]
