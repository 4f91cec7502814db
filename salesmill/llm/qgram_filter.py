"""Find passages in texts within an edit distance limit, using the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

A passage of m characters and a substring at edit distance k share at least m - q + 1 - k * q q-grams, all on k + 1
adjacent diagonals. The filter counts shared q-grams in overlapping diagonal bands, using a sliding window over the
passage, and aligns only the windows that reach this threshold in a band.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmill.llm.arrays import hash_ngrams, group_bounds, concat_ranges

_SPACE = ord(" ")
_SYMBOLS_PER_BATCH = 2**15
_HITS_AT_ONCE = 2**20
_BANDS_PER_BATCH = 2**12


class NormalisedTexts(NamedTuple):
    """Concatenated normalised texts.

    ``sources`` maps each symbol to its offset before normalisation, and ``starts`` and ``ends`` give the text
    boundaries in the same coordinates.
    """

    symbols: np.ndarray
    sources: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def locate(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map each symbol span to the index of its text and to its start and end offsets in the original text."""
        first, middle, last = self.sources.take(
            np.array([starts, (starts + ends) // 2, ends - 1]), mode="clip"
        )
        rows = np.searchsorted(self.starts, middle, "right") - 1
        low, high = self.starts[rows], self.ends[rows]
        return rows, first.clip(low, high) - low, (last + 1).clip(low, high) - low


class Normaliser:
    """Lowercases texts and collapses each run of non-alphanumeric characters into a single space."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._folded = np.where(
            np.strings.isalnum(code_points.view("U1")), code_points, _SPACE
        )

    def __call__(self, texts: pa.Array, gap: int = 0) -> NormalisedTexts:
        """Normalise and concatenate the texts, with ``gap`` non-matching padding symbols around each one."""
        lowercased = pc.utf8_lower(texts).to_pylist()
        lengths = np.array(list(map(len, lowercased)))
        ends = np.cumsum(lengths + gap)
        symbols = self._folded.take(
            np.frombuffer(
                (" " * gap).join(["", *lowercased, ""]).encode("utf-32-le"), "<u4"
            )
        )
        symbols[np.r_[0, ends][:, None] + np.arange(gap)] = 0
        is_space = symbols == _SPACE
        source_offsets = np.flatnonzero(~(is_space & np.r_[False, is_space[:-1]]))
        return NormalisedTexts(
            symbols.take(source_offsets), source_offsets, ends - lengths, ends
        )


class Matches(NamedTuple):
    """Passage matches as parallel arrays of passage index, start and end symbol offsets, and edit distance."""

    passages: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edits: np.ndarray


class PassageIndex:
    """A q-gram index for approximate matching of normalised passages, each at least ``q`` characters long.

    Searches for every ``window``-character substring of a passage, or for the whole passage if it is shorter. The edit
    distance limit is ``error_rate`` times that length, capped so that a match always shares at least one q-gram.
    """

    def __init__(
        self,
        passages: Sequence[str],
        q: int,
        error_rate: float,
        window: int = sys.maxsize,
    ) -> None:
        self._symbols, self._firsts, self._owners = _concat_passages(passages)
        self._lengths = np.array([min(len(passage), window) for passage in passages])
        self._width = int(self._lengths.max())
        self._budgets = np.minimum(
            (self._lengths * error_rate).astype(int), self._lengths // q - 1
        )
        self.max_edits = int(self._budgets.max())
        self._gram_counts = self._lengths - q + 1
        self._least_hits = self._gram_counts - q * self._budgets
        window_offsets = map(_distinct_window_starts, passages, self._lengths.tolist())
        self._windows = np.concatenate(
            [
                passage_start + offsets
                for passage_start, offsets in zip(self._firsts, window_offsets)
            ]
        )
        range_ends = self._windows + self._gram_counts[self._owners[self._windows]]
        range_starts = np.maximum(self._windows, np.r_[0, range_ends[:-1]])
        self._grams = _QGramIndex(
            self._symbols, concat_ranges(range_starts, range_ends - range_starts), q
        )

    def search(self, symbols: np.ndarray) -> Iterator[Matches]:
        """Yield each window's best match per band, if any. The gap between texts must exceed ``max_edits``."""
        for windows, diagonals in self._promising_bands(symbols):
            for batch_start in range(0, len(windows), _BANDS_PER_BATCH):
                batch = slice(batch_start, batch_start + _BANDS_PER_BATCH)
                yield self._align(symbols, windows[batch], diagonals[batch])

    def _promising_bands(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the windows with enough hits in a band, and that band's lowest diagonal. Bands overlap by half."""
        half_band = self.max_edits + 1
        num_symbols = len(self._symbols)
        # Overlap batches by one window so that all hits of a match appear in the same batch.
        for text_offsets, index_offsets in self._grams.hits(
            symbols, self._width + half_band
        ):
            keys = (
                text_offsets - index_offsets + num_symbols
            ) // half_band << 32 | index_offsets
            keys = np.sort(np.concatenate([keys, keys + 2**32]))
            index_offsets = keys & 2**32 - 1
            passage_ids = self._owners[index_offsets]
            # A window with this as its first hit must start after the previous hit and cover the last required hit.
            last_required = np.arange(len(keys)) + self._least_hits[passage_ids] - 1
            slack = self._gram_counts[passage_ids] - (
                keys.take(last_required, mode="clip") - keys
            )
            slack = np.minimum.reduce(
                [
                    slack,
                    np.diff(keys, prepend=-1),
                    index_offsets - self._firsts[passage_ids] + 1,
                ]
            )
            hits = np.flatnonzero((last_required < len(keys)) & (slack > 0))
            low, high = np.searchsorted(
                self._windows,
                [index_offsets[hits] - slack[hits], index_offsets[hits]],
                "right",
            )
            windows = self._windows[concat_ranges(low, high - low)]
            yield windows, (
                np.repeat(keys[hits] >> 32, high - low) - 1
            ) * half_band - num_symbols + windows

    def _align(
        self, symbols: np.ndarray, windows: np.ndarray, diagonals: np.ndarray
    ) -> Matches:
        """Run a banded semi-global alignment of each window against the text, vectorised across bands.

        Bands are widened by ``max_edits``. Each DP cell stores ``edit distance * band width + start column``.
        """
        passage_ids = self._owners[windows]
        band_width = 4 * self.max_edits + 2
        band_starts = diagonals - self.max_edits
        lengths = self._lengths[passage_ids]
        text = symbols.take(
            band_starts + np.arange(band_width + self._width)[:, None], mode="clip"
        )
        cell_type = np.min_scalar_type((self._width + 2) * band_width).type
        cells = np.repeat(
            np.arange(band_width, dtype=cell_type)[:, None], len(windows), axis=1
        )
        edit_cost = cell_type(band_width)
        for row, pattern_symbols in enumerate(
            self._symbols.take(windows + np.arange(self._width)[:, None], mode="clip")
        ):
            next_cells = cells + edit_cost * (
                text[row : row + band_width] != pattern_symbols
            )
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            for left, right in pairwise(next_cells):
                np.minimum(right, left + edit_cost, out=right)
            np.copyto(cells, next_cells, where=row < lengths)
        edits, start_column = np.divmod(cells.min(axis=0).astype(np.int32), band_width)
        candidates = Matches(
            passage_ids,
            band_starts + start_column,
            band_starts + cells.argmin(axis=0) + lengths,
            edits,
        )
        return Matches(
            *(values[edits <= self._budgets[passage_ids]] for values in candidates)
        )


class WordRunIndex:
    """An index of word n-grams in normalised passages, each ``min_words`` long or extended to reach ``min_chars``.

    Only words with a space on both sides are indexed. N-grams longer than ``max_chars`` are left to ``PassageIndex``.
    """

    def __init__(
        self, passages: Sequence[str], min_words: int, min_chars: int, max_chars: int
    ) -> None:
        self._symbols, _, self._owners = _concat_passages(passages)
        spaces = np.flatnonzero(self._symbols == _SPACE)
        end_indices = np.maximum(
            np.arange(len(spaces)) + min_words,
            np.searchsorted(spaces, spaces + min_chars, "right"),
        )
        ends = spaces[end_indices[end_indices < len(spaces)]]
        starts = spaces[: len(ends)] + 1
        is_valid = (self._owners[starts - 1] == self._owners[ends]) & (
            ends - starts <= max_chars
        )
        starts, ends, text = starts[is_valid], ends[is_valid], "".join(passages)
        self._lengths = np.zeros(len(text), np.int32)
        self._lengths[starts] = ends - starts
        distinct_starts = {
            (passage_id, text[start:end]): start
            for passage_id, start, end in zip(self._owners[starts], starts, ends)
        }
        self._grams = _QGramIndex(
            self._symbols, np.fromiter(distinct_starts.values(), int), min_chars
        )

    def search(self, symbols: np.ndarray) -> Iterator[Matches]:
        """Yield every exact, whole-word match of an indexed n-gram. Texts must be separated by a gap."""
        for text_offsets, index_offsets in self._grams.hits(symbols, overlap=0):
            lengths = self._lengths[index_offsets]
            is_match = np.isin(
                symbols.take([text_offsets - 1, text_offsets + lengths], mode="clip"),
                (0, _SPACE),
            ).all(axis=0)
            for step in range(lengths.max()):
                char_offsets = np.minimum(step, lengths - 1)
                is_match &= (
                    symbols.take(text_offsets + char_offsets, mode="clip")
                    == self._symbols[index_offsets + char_offsets]
                )
            candidates = Matches(
                self._owners[index_offsets],
                text_offsets,
                text_offsets + lengths,
                np.zeros_like(lengths),
            )
            yield Matches(*(values[is_match] for values in candidates))


class _QGramIndex:
    """An inverted index, keyed by hash, of the q-grams that start at the given ``offsets`` in ``symbols``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, q: int) -> None:
        self._q = q
        hashes = hash_ngrams(symbols, q)[offsets]
        order = hashes.argsort()
        self._places = offsets[order].astype(np.int32)
        self._bounds = group_bounds(hashes[order])
        self._hashes = hashes[order[self._bounds[:-1]]]
        # Most q-grams of a text occur in no passage; this prefilter rejects them with a single lookup.
        slot_bits = (16 * len(self._hashes) + 1).bit_length()
        self._slot_shift = np.uint64(64 - slot_bits)
        self._occupied = np.zeros(2**slot_bits, bool)
        self._occupied[self._hashes >> self._slot_shift] = True

    def hits(
        self, symbols: np.ndarray, overlap: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and index offsets of every shared q-gram, in batches that overlap by ``overlap`` symbols."""
        text_offsets, gram_ids = map(np.concatenate, zip(*self._shared(symbols)))
        posting_starts = self._bounds[gram_ids]
        counts = self._bounds[gram_ids + 1] - self._bounds[gram_ids]
        for low, high in pairwise(group_bounds(np.cumsum(counts) // _HITS_AT_ONCE)):
            batch = slice(
                low,
                np.searchsorted(
                    text_offsets, text_offsets[high - 1] + overlap, "right"
                ),
            )
            yield np.repeat(text_offsets[batch], counts[batch]), self._places[
                concat_ranges(posting_starts[batch], counts[batch])
            ]

    def _shared(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch_start in range(0, len(symbols), _SYMBOLS_PER_BATCH):
            hashes = hash_ngrams(
                symbols[batch_start : batch_start + _SYMBOLS_PER_BATCH + self._q - 1],
                self._q,
            )
            offsets = np.flatnonzero(
                self._occupied.take((hashes >> self._slot_shift).view(np.int64))
            )
            gram_ids = np.searchsorted(self._hashes, hashes[offsets])
            is_indexed = self._hashes.take(gram_ids, mode="clip") == hashes[offsets]
            yield batch_start + offsets[is_indexed], gram_ids[is_indexed]


def _concat_passages(
    passages: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated symbols, each passage's start offset, and each symbol's passage index."""
    lengths = np.array(list(map(len, passages)))
    passage_ids = np.repeat(np.arange(len(passages), dtype=np.int32), lengths)
    return (
        np.frombuffer("".join(passages).encode("utf-32-le"), "<u4"),
        np.cumsum(lengths) - lengths,
        passage_ids,
    )


def _distinct_window_starts(passage: str, length: int) -> np.ndarray:
    """Return the offset of the first occurrence of each distinct substring of ``length`` characters."""
    starts = {
        passage[start : start + length]: start
        for start in range(len(passage) - length, -1, -1)
    }
    return np.sort(list(starts.values()))
