"""Helpers for ragged NumPy arrays, stored as a flat array of values plus the start offset of each sequence."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def take_sequences(
    lists: pa.Array, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the lists at ``indices``, in the given order."""
    selected = lists.take(indices)
    return selected.values.to_numpy(), selected.offsets.to_numpy()


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always true."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers. Sorting packed (key, index) pairs is several times faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string array. Nulls are treated as empty strings."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a flat byte buffer as an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy byte ranges, which may overlap, into an Arrow array."""
    buffer = data.tobytes()
    return pa.array(
        [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Build a suffix array, sorted fully or by at least the first ``depth`` symbols of each suffix.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    dense_ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    symbol_bits = int(dense_ranks.max(initial=1)).bit_length()
    prefix_length = max(1, (63 - size.bit_length()) // symbol_bits)
    padded = np.pad(dense_ranks, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[shift : shift + size]

    suffixes = np.arange(size)
    positions = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while len(positions):
        order = stable_argsort(keys)
        suffixes[positions] = reordered = suffixes[positions][order]
        if depth is not None and prefix_length >= depth:
            break
        is_start = run_start_mask(keys[order])
        rank[reordered] = np.maximum.accumulate(np.where(is_start, positions, 0)) + 1
        is_tied = ~(is_start & np.append(is_start[1:], True))
        positions = positions[is_tied]
        reordered = reordered[is_tied]
        keys = (
            rank[reordered] * (size + 1)
            + rank[np.minimum(reordered + prefix_length, size)]
        )
        prefix_length *= 2
    return suffixes
