"""Patched frame-of-reference (PFOR) encoding of 32-bit integers (Zukowski et al., 2006).

Each block of 128 values stores its minimum and the deltas from it, packed at a bit width that fits
most of them. The high bits of larger deltas are patched in from an exception list. Block layout:

    minimum      4 bytes, little-endian
    width        1 byte: number of bits stored per delta
    exceptions   1 byte: number of deltas that exceed that width
    patch size   1 byte: number of bytes used for each exception's high bits
    bit planes   16 bytes per bit of width, least significant bit first
    exceptions   for each, a 1-byte position followed by its high bits, little-endian
"""

import math

import numpy as np

from shopmart.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

BLOCK = 128
_PLANE_BYTES = BLOCK // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)
_EXCEPTION_DTYPE = np.dtype([("position", "u1"), ("high_bits", "<u4")])


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


class _BlockLayout:
    """Byte positions of each section of consecutive blocks, computed from their headers."""

    def __init__(self, headers: np.ndarray):
        widths, counts, patches = (
            headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
        )
        header_sizes = np.full(len(headers), _HEADER_DTYPE.itemsize)
        sizes = np.stack(
            [header_sizes, widths * _PLANE_BYTES, counts * (1 + patches)], axis=1
        )
        self.starts = lengths_to_offsets(sizes.sum(axis=1))
        self.header_bytes = concat_ranges(self.starts[:-1], header_sizes)
        self.plane_bytes = np.repeat(
            np.tile([False, True, False], len(headers)), sizes.ravel()
        )
        self.exception_bytes = concat_ranges(self.starts[1:] - sizes[:, 2], sizes[:, 2])
        # Masks of the bit planes stored for each block and the bytes stored for each exception.
        self.planes_used = np.arange(widths.max(initial=0)) < widths[:, None]
        self.exception_used = (
            np.arange(_EXCEPTION_DTYPE.itemsize) <= np.repeat(patches, counts)[:, None]
        )


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the bytes and block offsets, including the final end offset.

    Each block's bit width fits ``percentile`` percent of its values. A partial final block is
    padded with its last value.
    """
    padding = np.repeat(values[-1:], -len(values) % BLOCK)
    blocks = np.concatenate([values, padding], dtype=np.uint32).reshape(-1, BLOCK)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    percentile_index = max(math.ceil(BLOCK * percentile / 100), 1) - 1
    headers["width"] = _bit_length(np.sort(deltas, axis=1)[:, percentile_index])

    high_bits = deltas >> headers["width"][:, None]
    outliers = np.flatnonzero(high_bits > 0)
    exceptions = np.zeros(len(outliers), _EXCEPTION_DTYPE)
    exceptions["position"], exceptions["high_bits"] = (
        outliers % BLOCK,
        high_bits.ravel()[outliers],
    )
    headers["exceptions"] = np.bincount(outliers // BLOCK, minlength=len(blocks))
    headers["patch"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    layout = _BlockLayout(headers)
    planes = np.empty((*layout.planes_used.shape, _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            octets = (deltas >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(octets & 1 << bit % 8).reshape(-1, _PLANE_BYTES)
    data = np.empty(layout.starts[-1], np.uint8)
    data[layout.header_bytes] = headers.view(np.uint8)
    data[layout.plane_bytes] = planes[layout.planes_used].ravel()
    data[layout.exception_bytes] = exceptions.view(np.uint8)[
        layout.exception_used.ravel()
    ]
    return data, layout.starts


def decode_blocks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the consecutive blocks that make up ``data``, including any padding values."""
    headers = (
        data[offsets[:-1, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    layout = _BlockLayout(headers)
    if not np.array_equal(layout.starts, offsets) or len(data) != offsets[-1]:
        raise ValueError("The blocks do not agree with their index.")
    planes = np.zeros((*layout.planes_used.shape, _PLANE_BYTES), np.uint8)
    planes[layout.planes_used] = data[layout.plane_bytes].reshape(-1, _PLANE_BYTES)
    values = np.repeat(headers["minimum"], BLOCK)
    for shift in range(0, planes.shape[1], 8):
        octets = np.zeros(len(values), np.uint8)
        for bit in range(shift, min(shift + 8, planes.shape[1])):
            octets |= np.unpackbits(planes[:, bit]) << bit - shift
        values += octets.astype(np.uint32) << shift

    exceptions = np.zeros(len(layout.exception_used), _EXCEPTION_DTYPE)
    exceptions.view(np.uint8)[layout.exception_used.ravel()] = data[
        layout.exception_bytes
    ]
    block_indices = parent_indices(headers["exceptions"])
    patches = exceptions["high_bits"] << headers["width"][block_indices]
    values[block_indices * BLOCK + exceptions["position"]] += patches
    return values
