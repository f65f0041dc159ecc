"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block holds 128 values in the following little-endian layout:

    4 bytes       the block's minimum, which is subtracted from every value
    1 byte each   the packed width w in bits, the number of exceptions e, their size s in bytes
    16 w bytes    the low w bits of each value
    e bytes       the positions of the exceptions (values that need more than w bits)
    e s bytes     the remaining high bits of the exceptions
"""

import math

import numpy as np

from holdfast.llm.words import sizes_to_offsets, concat_ranges

BLOCK_VALUES = 128
PERCENTILE = 0.9

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("size", "u1")]
)
_BYTES_PER_BIT = BLOCK_VALUES // 8


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _packed_byte_offsets(starts: np.ndarray, width: int) -> np.ndarray:
    return starts[:, None] + np.arange(
        _HEADER_DTYPE.itemsize, _HEADER_DTYPE.itemsize + _BYTES_PER_BIT * width
    )


def _exception_byte_offsets(
    starts: np.ndarray, headers: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the byte offsets of exception positions and high bits, and a mask of stored high bytes."""
    widths, counts, sizes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    exception_starts = starts + _HEADER_DTYPE.itemsize + _BYTES_PER_BIT * widths
    is_stored = np.arange(4) < np.repeat(sizes, counts)[:, None]
    return (
        concat_ranges(exception_starts, counts),
        concat_ranges(exception_starts + counts, counts * sizes),
        is_stored,
    )


def pack(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Encode ``values`` and return the packed blocks and their start offsets.

    The last block is padded with the last value. Each block uses the smallest bit width that fits
    the ``percentile`` fraction of its values.
    """
    values = values.astype("<u4")
    padded = np.concatenate(
        (values, np.repeat(values[-1:], -len(values) % BLOCK_VALUES))
    )
    blocks = padded.reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    minimums = sorted_blocks[:, 0]
    widths = _bit_length(
        sorted_blocks[:, math.ceil(percentile * BLOCK_VALUES) - 1] - minimums
    )
    residuals = blocks - minimums[:, None]
    high_bits = residuals >> widths.astype("<u4")[:, None]
    block_indices, positions = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_VALUES)
    counts = np.bincount(block_indices, minlength=len(blocks))
    sizes = (_bit_length(sorted_blocks[:, -1] - minimums) - widths + 7) // 8
    headers = np.rec.fromarrays([minimums, widths, counts, sizes], dtype=_HEADER_DTYPE)

    bounds = sizes_to_offsets(
        _HEADER_DTYPE.itemsize + _BYTES_PER_BIT * widths + counts * (1 + sizes)
    )
    starts = bounds[:-1]
    data = np.empty(bounds[-1], np.uint8)
    header_offsets = starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)
    data[header_offsets.ravel()] = np.frombuffer(headers.tobytes(), np.uint8)
    for width in set(widths.tolist()) - {0}:
        has_width = widths == width
        bits = np.unpackbits(
            residuals[has_width].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        packed = np.packbits(bits[:, :width], bitorder="little")
        data[_packed_byte_offsets(starts[has_width], width).ravel()] = packed
    position_offsets, high_offsets, is_stored = _exception_byte_offsets(starts, headers)
    data[position_offsets] = positions
    data[high_offsets] = (
        high_bits[block_indices, positions].view(np.uint8).reshape(-1, 4)[is_stored]
    )
    return data.tobytes(), starts


def unpack(
    blocks: bytes, block_starts: np.ndarray, first: int, stop: int
) -> np.ndarray:
    """Return the values in ``[first, stop)``, decoding only the blocks that contain them."""
    data = np.frombuffer(blocks, np.uint8)
    starts = np.asarray(
        block_starts[first // BLOCK_VALUES : -(-stop // BLOCK_VALUES)], np.int64
    )
    headers = (
        data[starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    residuals = np.zeros((len(starts), BLOCK_VALUES), "<u4")
    for width in set(headers["width"].tolist()) - {0}:
        has_width = headers["width"] == width
        low_bits = np.unpackbits(
            data[_packed_byte_offsets(starts[has_width], width)], bitorder="little"
        )
        bits = np.zeros((len(low_bits) // width, 32), np.uint8)
        bits[:, :width] = low_bits.reshape(-1, width)
        residuals[has_width] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_VALUES)
        )
    position_offsets, high_offsets, is_stored = _exception_byte_offsets(starts, headers)
    high_bits = np.zeros(is_stored.shape, np.uint8)
    high_bits[is_stored] = data[high_offsets]
    block_indices = np.repeat(np.arange(len(starts)), headers["exceptions"])
    residuals[block_indices, data[position_offsets]] |= (
        high_bits.ravel().view("<u4") << headers["width"][block_indices]
    )
    n_skipped = first % BLOCK_VALUES
    return (residuals + headers["minimum"][:, None]).ravel()[
        n_skipped : n_skipped + stop - first
    ]
