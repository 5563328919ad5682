"""Fixed-width bit packing of unsigned integers into a little-endian bit stream.

A group of 64 values fills exactly ``bits`` 64-bit words, so every group uses the same shifts and
any value can be located from its index alone.
"""

import numpy as np

GROUP_SIZE = 64


def required_bits(max_value: int) -> int:
    """Return the minimum bit width that holds every value up to ``max_value``."""
    return max(1, max_value.bit_length())


def byte_range(start: int, count: int, bits: int) -> tuple[int, int]:
    """Return the byte offset and size of the whole groups that cover ``count`` values from index ``start``."""
    start_group = start // GROUP_SIZE
    end_group = -(-(start + count) // GROUP_SIZE)
    return start_group * 8 * bits, (end_group - start_group) * 8 * bits


def pack(values: np.ndarray, bits: int) -> bytes:
    """Pack the values, zero-padded to whole groups. Raise ``ValueError`` if any needs more than ``bits`` bits."""
    if int(values.max(initial=0)) >> bits:
        raise ValueError(f"{values.max()} does not fit into {bits} bits")
    lanes = (
        np.pad(values, (0, -len(values) % GROUP_SIZE))
        .reshape(-1, GROUP_SIZE)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * bits, 64)
        words[word_index] |= lane << shift
        if shift + bits > 64:
            words[word_index + 1] |= lane >> (64 - shift)
    return words.T.tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """Unpack whole groups, including their padding, into little-endian 32-bit integers."""
    words = np.ascontiguousarray(np.frombuffer(data, "<u8").reshape(-1, bits).T)
    lanes = np.empty((GROUP_SIZE, words.shape[1]), "<u4")
    for lane_index in range(GROUP_SIZE):
        word_index, shift = divmod(lane_index * bits, 64)
        lane = words[word_index] >> shift
        if shift + bits > 64:
            lane |= words[word_index + 1] << (64 - shift)
        lanes[lane_index] = lane & ((1 << bits) - 1)
    return lanes.T.ravel()
