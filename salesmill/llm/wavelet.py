"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015) for storing the token ids of one shard.

Each id is encoded as its frequency rank. Plane 0 holds the most significant bit of every code; the codes are then
stably sorted by that bit, plane 1 holds their next bit, and so on. Frequent ids have small codes, so the upper planes
are nearly all zeros and compress well.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)

# Process full planes in chunks that fit in the CPU cache.
_STRIDE = 2**15


class BitPlane:
    """A bit vector with a cumulative popcount every 512 bits, giving O(1) rank and O(log n) select."""

    def __init__(self, packed: bytes) -> None:
        self.packed = packed
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, _BLOCK_WORDS)

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Pack a boolean array, adding at least one padding bit so that ``rank`` is valid at ``len(bits)``."""
        n_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(np.packbits(bits, bitorder="little").tobytes().ljust(n_bytes, b"\0"))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.r_[
            0, np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64).cumsum()
        ]

    @property
    def ones(self) -> int:
        """The number of set bits."""
        return int(self._ones_before[-1])

    def unpack(self, length: int) -> np.ndarray:
        """Return the first ``length`` bits as a boolean array."""
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            np.frombuffer(self.packed, np.uint8)[positions // 8] >> (positions % 8) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx, bit_offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        return self._ones_before[block_idx] + np.bitwise_count(
            self._blocks[block_idx] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` (zero-based) for each k in ``ranks``."""
        counts_before = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block_idx = np.searchsorted(counts_before, ranks, "right") - 1
        words = self._blocks[block_idx] if bit else ~self._blocks[block_idx]
        popcounts = np.bitwise_count(words).astype(np.int16)
        remaining = ranks - counts_before[block_idx]
        is_skipped = popcounts.cumsum(axis=1) <= remaining[:, None]
        word_idx = is_skipped.sum(axis=1)
        remaining -= (popcounts * is_skipped).sum(axis=1)
        word = words[np.arange(len(ranks)), word_idx]
        bit_offset = np.zeros(len(ranks), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offset += step * (
                np.bitwise_count(word & _LOW_BIT_MASKS[bit_offset + step]) <= remaining
            )
        return block_idx * _BLOCK_BITS + word_idx * 64 + bit_offset


class WaveletMatrix:
    """A sequence of ``length`` token ids that supports random access, counting and search without full decoding."""

    def __init__(
        self, length: int, alphabet: np.ndarray, planes: Sequence[BitPlane]
    ) -> None:
        self.length = length
        self.alphabet = alphabet
        self.planes = planes

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from a non-empty array of token ids."""
        counts = np.zeros(int(ids.max()) + 1, np.int64)
        for chunk in _iter_strides(len(ids)):
            np.add.at(counts, ids[chunk], 1)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet) - 1))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = _remap_values(ids, id_to_code), []
        buffer = np.empty_like(codes)
        for shift in reversed(range((len(alphabet) - 1).bit_length())):
            bits = np.bitwise_and(codes, 1 << shift, out=buffer).astype(bool)
            planes.append(BitPlane.of(bits))
            for chunk, indices, sorted_slice in _iter_sort_moves(bits):
                buffer[sorted_slice] = codes[chunk].take(indices)
            codes, buffer = buffer, codes
        return cls(len(ids), alphabet.astype(np.uint32), planes)

    def decode(self) -> np.ndarray:
        """Return all token ids in their original order by inverting each plane's sort, from last to first."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet) - 1))
        buffer = np.empty_like(codes)
        for shift, plane in enumerate(reversed(self.planes)):
            codes[self.length - plane.ones :] |= 1 << shift
            for chunk, indices, sorted_slice in _iter_sort_moves(
                plane.unpack(self.length)
            ):
                buffer[chunk][indices] = codes[sorted_slice]
            codes, buffer = buffer, codes
        return _remap_values(codes, self.alphabet)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = self._step_down(plane, positions, bits)
        return self.alphabet[codes]

    def count(self, token_id: int, start: int, stop: int) -> int:
        """Count the occurrences of ``token_id`` in ``[start, stop)``."""
        return len(self._last_level_range(token_id, start, stop))

    def positions_of(self, token_id: int) -> Iterator[np.ndarray]:
        """Yield the positions of ``token_id`` in ascending order, one chunk at a time."""
        match_range = self._last_level_range(token_id, 0, self.length)
        for chunk in _iter_strides(len(match_range)):
            positions = np.array(match_range[chunk])
            for plane, bit in reversed(self._path(token_id)):
                positions = plane.select(
                    bit, positions - bit * (self.length - plane.ones)
                )
            yield positions

    def _last_level_range(self, token_id: int, start: int, stop: int) -> range:
        """Map the occurrences of ``token_id`` in ``[start, stop)`` to their contiguous range after the final sort."""
        if token_id not in self.alphabet:
            return range(0)
        bounds = np.array([start, stop])
        for plane, bit in self._path(token_id):
            bounds = self._step_down(plane, bounds, bit)
        return range(*bounds)

    def _path(self, token_id: int) -> list[tuple[BitPlane, bool]]:
        code = int(np.argmax(self.alphabet == token_id))
        return [
            (plane, bool(code >> shift & 1))
            for shift, plane in enumerate(reversed(self.planes))
        ][::-1]

    def _step_down(
        self, plane: BitPlane, positions: np.ndarray, bits: np.ndarray | bool
    ) -> np.ndarray:
        ones = plane.rank(positions)
        return np.where(bits, self.length - plane.ones + ones, positions - ones)


def _iter_strides(length: int) -> Iterator[slice]:
    return (slice(start, start + _STRIDE) for start in range(0, length, _STRIDE))


def _remap_values(values: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    result = np.empty(len(values), lookup_table.dtype)
    for chunk in _iter_strides(len(values)):
        result[chunk] = lookup_table.take(values[chunk])
    return result


def _iter_sort_moves(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield the moves of a stable sort by ``bits`` as (source chunk, indices within the chunk, destination slice)."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for chunk in _iter_strides(len(bits)):
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            (indices,) = mask.nonzero()
            yield chunk, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)
