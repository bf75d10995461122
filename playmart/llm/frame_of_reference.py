"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 128 values in the following little-endian layout:

- a header with the block minimum (4 bytes), the bit width, the exception count and the bytes per patch;
- the low ``width`` bits of each value's delta from the minimum, as one 16-byte plane per bit;
- the position (1 byte) of each exception, i.e. each delta that exceeds the bit width;
- the patch (remaining high bits) of each exception.
"""

import math

import numpy as np

BLOCK = 128

_PLANE_BYTES = BLOCK // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _sections(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the section id (0-3) of each encoded byte, and the size of each block."""
    width = headers["width"].astype(np.int64)
    exceptions = headers["exceptions"].astype(np.int64)
    sizes = np.column_stack(
        [
            np.full_like(width, _HEADER_DTYPE.itemsize),
            width * _PLANE_BYTES,
            exceptions,
            exceptions * headers["patch_bytes"],
        ]
    )
    return np.repeat(
        np.tile(np.arange(4, dtype=np.uint8), len(headers)), sizes.ravel()
    ), sizes.sum(axis=1)


def _stored_planes(headers: np.ndarray) -> np.ndarray:
    return np.arange(headers["width"].max(initial=0)) < headers["width"][:, None]


def _stored_patch_bytes(headers: np.ndarray) -> np.ndarray:
    return (
        np.arange(4) < np.repeat(headers["patch_bytes"], headers["exceptions"])[:, None]
    )


def pack(values: np.ndarray, percentile: float = 0.9) -> tuple[np.ndarray, np.ndarray]:
    """Encode values and return the packed bytes and block sizes. The last block is padded with the last value.

    Each block uses the smallest bit width that fits the fraction of its values given by ``percentile``.
    """
    padding = np.repeat(values[-1:], -len(values) % BLOCK)
    blocks = (
        np.concatenate([values, padding])
        .astype(np.uint32, copy=False)
        .reshape(-1, BLOCK)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = minimum = sorted_blocks[:, 0]
    headers["width"] = _bit_length(
        sorted_blocks[:, max(math.ceil(percentile * BLOCK), 1) - 1] - minimum
    )
    headers["patch_bytes"] = (
        _bit_length((sorted_blocks[:, -1] - minimum) >> headers["width"]) + 7
    ) // 8

    deltas = blocks - minimum[:, None]
    high_bits = deltas >> headers["width"].astype(np.uint32)[:, None]
    outliers = np.flatnonzero(high_bits != 0)
    headers["exceptions"] = np.bincount(outliers // BLOCK, minlength=len(blocks))
    patches = (
        high_bits.ravel()[outliers]
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)[_stored_patch_bytes(headers)]
    )

    plane_mask = _stored_planes(headers)
    planes = np.empty((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    for bit in range(plane_mask.shape[1]):
        if bit % 8 == 0:
            octets = (deltas >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(
            octets & (1 << bit % 8), bitorder="little"
        ).reshape(-1, _PLANE_BYTES)

    section_ids, sizes = _sections(headers)
    packed = np.empty(len(section_ids), np.uint8)
    for i, content in enumerate(
        (headers.view(np.uint8), planes[plane_mask].ravel(), outliers % BLOCK, patches)
    ):
        packed[section_ids == i] = content
    return packed, sizes


def unpack(packed: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode consecutive blocks from their packed bytes and start offsets."""
    headers = (
        packed[starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    section_ids, _ = _sections(headers)
    plane_mask = _stored_planes(headers)
    planes = np.zeros((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    planes[plane_mask] = packed[section_ids == 1].reshape(-1, _PLANE_BYTES)
    values = np.repeat(headers["minimum"], BLOCK)
    for low_bit in range(0, plane_mask.shape[1], 8):
        octets = np.zeros(len(values), np.uint8)
        for bit in reversed(range(low_bit, min(low_bit + 8, plane_mask.shape[1]))):
            octets += octets
            octets += np.unpackbits(planes[:, bit], bitorder="little")
        values += octets.astype(np.uint32) << low_bit

    block_idx = np.repeat(np.arange(len(headers)), headers["exceptions"])
    patches = np.zeros((len(block_idx), 4), np.uint8)
    patches[_stored_patch_bytes(headers)] = packed[section_ids == 3]
    values[block_idx * BLOCK + packed[section_ids == 2]] += (
        patches.view("<u4").ravel() << headers["width"][block_idx]
    )
    return values
