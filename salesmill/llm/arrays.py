"""NumPy helpers for processing the Arrow batches of a partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Fibonacci hashing constant (2**64 / golden ratio): an odd multiplier that spreads nearby values far apart.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Batches:
    """Split batches at row boundaries into slices with about ``target_bytes`` bytes in ``column``."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + 1, dtype=np.int64
        )
        for start, stop in pairwise(group_bounds(end_offsets // target_bytes).tolist()):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Batches:
    """Regroup rows sorted by ``key`` into batches of about ``min_rows`` or more, keeping each key in one batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(map(len, buffered)) >= min_rows:
            combined = pa.concat_batches(buffered)
            last_group_start = group_bounds(combined[key].to_numpy())[-2]
            if last_group_start:
                yield combined.slice(0, last_group_start)
            buffered = [combined.slice(last_group_start)]
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the eight-byte window at each offset as a uint64, zero-padded past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with equal ``keys``, followed by the total row count."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def iter_group_pairs(group_ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs with ``i < j < group_ends[i]``, in batches of at most one pair per ``i``."""
    indices, offset = np.arange(len(group_ends)), 1
    while len(indices := indices[indices + offset < group_ends[indices]]):
        yield indices, indices + offset
        offset += 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    product = values * _MULTIPLIER
    product ^= product >> np.uint64(32)
    return product


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of ``ngram_size`` symbols by repeatedly doubling the window size."""
    hashes, window_size = symbols.astype(np.uint64), 1
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        hashes = mix64(hashes[:-step] + np.uint64(window_size)) + hashes[step:]
        window_size += step
    return hashes * _MULTIPLIER
