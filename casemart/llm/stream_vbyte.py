"""Stream VByte (Lemire, Kurz and Rupp, 2018) for lists of unsigned 32-bit integers.

Each value takes one to four little-endian data bytes. Its width minus one is stored as a two-bit
code in a separate control stream, four codes per byte starting at the lowest bits. Every list
starts on a new control byte, so lists can be moved or decoded independently.
"""

import numpy as np
import pyarrow as pa

from casemart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
)

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Lookup tables by control byte: the widths, offsets, masks and total length of its four values.
_WIDTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STARTS = np.cumsum(_WIDTHS, axis=1) - _WIDTHS
_MASKS = (256**_WIDTHS - 1).astype(np.uint32)
_LENGTHS = _WIDTHS.sum(axis=1)


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each list, returning its control bytes and data bytes."""
    values = values.astype("<u4", copy=False)
    codes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    byte_mask = np.tri(4, dtype=bool).view(np.uint32).ravel()[codes].view(bool)
    data = np.compress(byte_mask, values.view(np.uint8))
    counts = np.diff(offsets)
    padded = np.insert(codes, np.repeat(offsets[1:], -counts % 4), 0)
    control = sum(padded[i::4] << shift for i, shift in enumerate(_SHIFTS))
    sizes = segment_sums(codes, offsets, np.int64) + counts
    return to_binary_array(control, control_offsets(counts)), to_binary_array(
        data, lengths_to_offsets(sizes)
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode consecutive lists of the given lengths into one flat array."""
    ends = control_offsets(counts)[1:]
    padding = -counts % 4
    lengths = _LENGTHS[control]
    lengths[ends[padding > 0] - 1] -= padding[padding > 0]
    starts = lengths_to_offsets(lengths)[:-1, None] + _STARTS.take(control, axis=0)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    values = words[starts] & _MASKS.take(control, axis=0)
    return np.delete(values.ravel(), concat_ranges(4 * ends - padding, padding))


def control_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the control stream offsets for lists of the given lengths."""
    return lengths_to_offsets((counts + 3) // 4)
