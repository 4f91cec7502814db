"""Task-local suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from salesmill.llm.arrays import sliding_uint64, group_bounds

_GRAM_BYTES = 8


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's bucket pointer after sorting the suffixes by their first ``depth`` bytes.

    A pointer is the 1-based position at which the bucket starts in the suffix array. For suffixes of at least
    ``depth`` bytes, comparing pointers is therefore equivalent to comparing their first ``depth`` bytes.

    Suffixes are initially bucketed by their leading 8-gram. Each round sorts those that still share a bucket by the
    pointers at later offsets and updates their own pointers for the next round, so the sorted depth grows geometrically.
    """
    sorted_depth = min(_GRAM_BYTES, depth)
    keys = sliding_uint64(data, ">").astype(np.uint64) >> np.uint64(
        8 * (_GRAM_BYTES - sorted_depth)
    )
    order = keys.argsort()
    suffixes = np.arange(len(data))
    ranks = np.arange(1, len(data) + 1, dtype=np.uint64)
    pointers = np.zeros(len(data) + depth, np.uint64)
    pointer_bits = max(len(data).bit_length(), 1)
    while True:
        suffixes = suffixes[order]
        bounds = group_bounds(keys[order])
        bucket_sizes = np.diff(bounds)
        pointers[suffixes] = np.repeat(ranks[bounds[:-1]], bucket_sizes)
        unsorted = np.flatnonzero(np.repeat(bucket_sizes > 1, bucket_sizes))
        if sorted_depth == depth or not len(unsorted):
            return pointers[: len(data)]
        suffixes = suffixes[unsorted]
        ranks = ranks[unsorted]
        next_depth = min(sorted_depth * (64 // pointer_bits), depth)
        keys = pointers[suffixes]
        for offset in range(sorted_depth, next_depth, sorted_depth):
            keys = (
                keys << np.uint64(pointer_bits)
                | pointers[suffixes + min(offset, next_depth - sorted_depth)]
            )
        # The keys are already sorted except within each bucket, which merge sort exploits.
        order = keys.argsort(kind="stable")
        sorted_depth = next_depth
