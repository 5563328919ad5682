"""Align two tokenizations of the same bytes by skipping along diagonals.

Where tokens match one to one, the two arrays of end offsets are equal at a constant index shift. A cursor
runs a galloping search at its shift, doubling the window each time, and skips all matching tokens. It then
scans the mismatched group that stopped it until both sides end at the same offset, and updates its shift.

Many cursors advance together, each starting at a shared token boundary, so every step is one NumPy call.
"""

import numpy as np

from ledgerloom.llm.arrays import sizes_to_offsets

# A link is a pair of overlapping tokens. Its code says which of them end where the overlap ends; BOTH_END closes a group.
A_ENDS, B_ENDS, BOTH_END = 1, 2, 3

_TOKENS_PER_CURSOR = 64


def align(
    ends_a: np.ndarray, ends_b: np.ndarray, tokens_per_cursor: int = _TOKENS_PER_CURSOR
) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes of all links in order, and each A token's offset into those codes.

    Both arrays must be strictly increasing and end with the same value.
    """
    last_codes = np.full(len(ends_a), BOTH_END, np.uint8)
    link_counts = np.ones(len(ends_a), np.int32)
    positions, shifts = _init_cursors(ends_a, ends_b, tokens_per_cursor)
    stops = np.append(positions[1:], len(ends_a))
    while len(positions):
        positions = skip_aligned_runs(ends_a, ends_b, positions, shifts, stops)
        at_mismatch = positions < stops
        positions, shifts = _resolve_groups(
            ends_a,
            ends_b,
            positions[at_mismatch],
            shifts[at_mismatch],
            last_codes,
            link_counts,
        )
        stops = stops[at_mismatch]
    offsets = sizes_to_offsets(link_counts)
    codes = np.full(offsets[-1], B_ENDS, np.uint8)
    codes[offsets[1:] - 1] = last_codes
    return codes, offsets


def skip_aligned_runs(
    ends_a: np.ndarray,
    ends_b: np.ndarray,
    positions: np.ndarray,
    shifts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Advance each cursor to the next A token whose end differs from the shifted B token's, or to its stop.

    End offsets can match by chance after a mismatch, so each probe compares its whole window.
    """
    positions, active, width = positions.copy(), np.flatnonzero(positions < stops), 1
    while len(active):
        window = positions[active] + np.arange(width)[:, None]
        matches = ends_a.take(window, mode="clip") == ends_b.take(
            window + shifts[active], mode="clip"
        )
        run_lengths = np.logical_and.accumulate(matches).sum(axis=0)
        positions[active] += run_lengths
        active = active[(run_lengths == width) & (positions[active] < stops[active])]
        width *= 2
    return np.minimum(positions, stops)


def _init_cursors(
    ends_a: np.ndarray, ends_b: np.ndarray, spacing: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and shifts for the first token and each token at a multiple of ``spacing`` that starts a group."""
    positions_a = np.arange(spacing, len(ends_a), spacing)
    positions_b = np.searchsorted(ends_b, ends_a[positions_a - 1]) + 1
    is_group_start = ends_b[positions_b - 1] == ends_a[positions_a - 1]
    return np.append(0, positions_a[is_group_start]), np.append(
        0, (positions_b - positions_a)[is_group_start]
    )


def _resolve_groups(
    ends_a: np.ndarray,
    ends_b: np.ndarray,
    positions: np.ndarray,
    shifts: np.ndarray,
    last_codes: np.ndarray,
    link_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Record the links of each cursor's mismatched group in place, and return the position and shift after it."""
    index_a = positions.copy()
    index_b = positions + shifts
    active = np.arange(len(positions))
    while len(active):
        end_diff = ends_a[index_a[active]] - ends_b[index_b[active]]
        a_ends_first = active[end_diff < 0]
        b_ends_first = active[end_diff > 0]
        last_codes[index_a[a_ends_first]] = A_ENDS
        link_counts[index_a[b_ends_first]] += 1
        index_a[a_ends_first] += 1
        index_b[b_ends_first] += 1
        active = active[end_diff != 0]
    return index_a + 1, index_b - index_a
