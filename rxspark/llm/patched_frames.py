"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

See Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (ICDE 2006). A block stores `BLOCK_SIZE` values
as deltas from their minimum, at a bit width that fits most of them. All numbers are little-endian:

    uint32 minimum | uint8 width | uint8 number of exceptions | uint8 bytes per exception
    `width` bit planes of BLOCK_SIZE / 8 bytes, least significant bit first
    the position of each exception, one byte each
    the high bits of each exception, above `width`

The last block is padded with its last value.
"""

import numpy as np

from rxspark.llm.words import concat_ranges

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the size of each block.

    A block's bit width is chosen to fit its `percentile` value. Values that do not fit are stored as exceptions.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    deltas = blocks - sorted_blocks[:, :1]
    widths = _bit_length(
        sorted_blocks[:, int(np.ceil(percentile * BLOCK_SIZE / 100)) - 1]
        - sorted_blocks[:, 0]
    )
    exception_bytes = (
        _bit_length(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - widths + 7
    ) // 8
    block_indices, positions = np.nonzero(
        deltas > ((1 << widths) - 1).astype(np.uint32)[:, None]
    )
    n_exceptions = np.bincount(block_indices, minlength=len(blocks))

    sizes = (
        _HEADER_DTYPE.itemsize
        + widths * _PLANE_BYTES
        + n_exceptions * (1 + exception_bytes)
    )
    starts = np.cumsum(sizes) - sizes
    packed = np.empty(sizes.sum(), np.uint8)
    headers = np.rec.fromarrays(
        [sorted_blocks[:, 0], widths, n_exceptions, exception_bytes],
        dtype=_HEADER_DTYPE,
    )
    _cells(packed, _HEADER_DTYPE)[starts] = headers
    planes = _cells(packed, f"V{_PLANE_BYTES}")
    plane_starts = starts + _HEADER_DTYPE.itemsize
    for bit in range(widths.max()):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8).ravel()
        plane = np.packbits(byte & (1 << bit % 8), bitorder="little").view(planes.dtype)
        planes[plane_starts[widths > bit] + bit * _PLANE_BYTES] = plane[widths > bit]

    exception_starts = plane_starts + widths * _PLANE_BYTES
    packed[concat_ranges(exception_starts, n_exceptions)] = positions
    high_bits = (
        (deltas[block_indices, positions] >> widths[block_indices])
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
    )
    is_stored = np.arange(4) < exception_bytes[block_indices, None]
    packed[
        concat_ranges(exception_starts + n_exceptions, n_exceptions * exception_bytes)
    ] = high_bits[is_stored]
    return packed, sizes


def decode_blocks(packed: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets in `starts`, returning `BLOCK_SIZE` values per block."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    headers = _cells(packed, _HEADER_DTYPE)[starts]
    widths, n_exceptions, exception_bytes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    deltas = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    planes = _cells(packed, f"V{_PLANE_BYTES}")
    plane_starts = starts + _HEADER_DTYPE.itemsize
    for low_bit in range(0, widths.max(), 8):
        byte = np.zeros(deltas.size, np.uint8)
        for bit in range(low_bit, min(low_bit + 8, widths.max())):
            plane = np.zeros(len(starts), planes.dtype)
            plane[widths > bit] = planes[
                plane_starts[widths > bit] + bit * _PLANE_BYTES
            ]
            byte |= np.unpackbits(plane.view(np.uint8), bitorder="little") * np.uint8(
                1 << bit % 8
            )
        deltas |= byte.reshape(deltas.shape).astype(np.uint32) << low_bit

    exception_starts = plane_starts + widths * _PLANE_BYTES
    block_indices = np.repeat(np.arange(len(starts)), n_exceptions)
    high_bits = np.zeros((len(block_indices), 4), np.uint8)
    is_stored = np.arange(4) < exception_bytes[block_indices, None]
    high_bits[is_stored] = packed[
        concat_ranges(exception_starts + n_exceptions, n_exceptions * exception_bytes)
    ]
    deltas[
        block_indices, packed[concat_ranges(exception_starts, n_exceptions)]
    ] |= high_bits.view("<u4")[:, 0] << widths[block_indices].astype(np.uint32)
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _cells(packed: np.ndarray, dtype: np.dtype | str) -> np.ndarray:
    """Return a view of the buffer as overlapping `dtype` items, allowing unaligned access at any byte offset."""
    dtype = np.dtype(dtype)
    return np.ndarray(
        max(0, len(packed) - dtype.itemsize + 1), dtype, packed, strides=(1,)
    )
