"""Patched frame-of-reference (PFOR) compression of unsigned 32-bit integers (based on Zukowski et al., ICDE 2006).

A block stores 128 values as deltas from the block minimum, bit-packed at the width required by a chosen percentile of
the deltas. Deltas that need more bits are patched from an exception list. Block layout in bytes, little-endian:

    minimum (4) | width (1) | number of exceptions (1) | bytes per exception (1)
    for each of the lowest ``width`` bits, a bit plane covering all 128 deltas (16 each)
    for each exception, its position (1) and its remaining high bits (1 to 4)
"""

from __future__ import annotations

import math

import numpy as np

BLOCK_LENGTH = 128
PERCENTILE = 90.0

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("patch_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_LENGTH // 8
_MAX_EXCEPTION_BYTES = 5


def pack_blocks(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Return the packed blocks and the byte size of each. A partial final block is padded with its minimum."""
    if not len(values):
        return b"", np.zeros(0, np.int64)
    pad_value = values[(len(values) - 1) // BLOCK_LENGTH * BLOCK_LENGTH :].min()
    padded = np.append(values, np.full(-len(values) % BLOCK_LENGTH, pad_value))
    blocks = padded.astype(np.uint32).reshape(-1, BLOCK_LENGTH)

    sorted_blocks = np.sort(blocks, axis=1)
    deltas = blocks - sorted_blocks[:, :1]
    widths = _bit_lengths(
        sorted_blocks[:, math.ceil(percentile / 100 * BLOCK_LENGTH) - 1]
        - sorted_blocks[:, 0]
    )
    high_bits = deltas >> widths[:, None]
    block_indices, positions = np.nonzero(high_bits != 0)

    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"], headers["width"] = sorted_blocks[:, 0], widths
    headers["n_exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["patch_bytes"] = (
        _bit_lengths(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - widths + 7
    ) // 8

    planes = np.zeros((len(blocks), widths.max(), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(deltas & np.uint32(1 << bit) != 0).reshape(
            -1, _PLANE_BYTES
        )
    patches = (
        high_bits[block_indices, positions].astype("<u4").view(np.uint8).reshape(-1, 4)
    )
    exceptions = np.column_stack([positions.astype(np.uint8), patches])

    sections, sizes = _compute_block_layout(headers)
    data = np.empty(len(sections), np.uint8)
    data[sections == 0] = headers.view(np.uint8)
    data[sections == 1] = planes[_prefix_mask(widths, planes.shape[1])].ravel()
    data[sections == 2] = exceptions[
        _prefix_mask(1 + headers["patch_bytes"][block_indices], _MAX_EXCEPTION_BYTES)
    ]
    return data.tobytes(), sizes


def unpack_blocks(packed: bytes, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks that make up ``packed``, given the byte offset of each in ``block_offsets``."""
    data = np.frombuffer(packed, np.uint8)
    headers = (
        data[block_offsets[:, None] + np.arange(_HEADER.itemsize)].ravel().view(_HEADER)
    )
    widths = headers["width"].astype(np.uint32)
    sections, _ = _compute_block_layout(headers)

    planes = np.zeros((len(headers), widths.max(initial=0), _PLANE_BYTES), np.uint8)
    planes[_prefix_mask(widths, planes.shape[1])] = data[sections == 1].reshape(
        -1, _PLANE_BYTES
    )
    deltas = np.zeros((len(headers), BLOCK_LENGTH), np.uint32)
    for bit in reversed(range(planes.shape[1])):
        deltas <<= 1
        deltas |= np.unpackbits(planes[:, bit]).reshape(deltas.shape)

    block_indices = np.repeat(np.arange(len(headers)), headers["n_exceptions"])
    exceptions = np.zeros((len(block_indices), _MAX_EXCEPTION_BYTES), np.uint8)
    exceptions[
        _prefix_mask(1 + headers["patch_bytes"][block_indices], _MAX_EXCEPTION_BYTES)
    ] = data[sections == 2]
    deltas[block_indices, exceptions[:, 0]] |= (
        exceptions[:, 1:].ravel().view("<u4") << widths[block_indices]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _compute_block_layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the section of each byte (0 = header, 1 = bit planes, 2 = exceptions) and the size of each block."""
    sizes = np.full((len(headers), 3), _HEADER.itemsize, np.int64)
    sizes[:, 1] = headers["width"].astype(np.int64) * _PLANE_BYTES
    sizes[:, 2] = headers["n_exceptions"].astype(np.int64) * (
        1 + headers["patch_bytes"]
    )
    return np.repeat(
        np.tile(np.uint8([0, 1, 2]), len(headers)), sizes.ravel()
    ), sizes.sum(axis=1)


def _prefix_mask(counts: np.ndarray, n_columns: int) -> np.ndarray:
    """Return a boolean mask that selects the first ``counts[i]`` columns of row ``i``."""
    return np.arange(n_columns) < counts[:, None]


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint32)
