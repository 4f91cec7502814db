"""Convert lines to word sets, ordered by ascending word frequency, and compute signatures for a set-similarity join.

Text is lowercased and split into words on ASCII whitespace. Lines with no words are skipped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmill.llm.arrays import (
    Batches,
    sliding_uint64,
    flatten_bytes,
    group_bounds,
    mix64,
    iter_group_pairs,
    concat_ranges,
    split_batches,
)

FREQUENCY_SLOTS = 2**22

_WORD_SET_SCHEMA = """digest_high bigint, digest_low bigint, doc_id bigint, line_no int, size int, parity_high bigint,
          parity_low bigint, prefix array<bigint>"""
_COUNTS_SCHEMA = "block bigint, counts binary"
_COUNT_BLOCKS = 64
_TASKS_PER_SUM = 1024
_SLICE_BYTES = 2**18
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class _HashedLines(NamedTuple):
    """The source row index, line number and word count of each non-blank line, plus a flat array of word hashes."""

    rows: np.ndarray
    numbers: np.ndarray
    word_counts: np.ndarray
    hashes: np.ndarray


class _WordSets(NamedTuple):
    """Flattened word hashes, rarest first within each set, plus each set's offset, size and unique/rare word counts."""

    hashes: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    unique: np.ndarray
    rare: np.ndarray

    def words(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, hash and position of every word in each set's ``[start, stop)`` range."""
        counts = np.maximum(stops - starts, 0)
        set_indices = np.repeat(np.arange(len(counts)), counts)
        positions = concat_ranges(starts, counts)
        return set_indices, self.hashes[self.firsts[set_indices] + positions], positions


def frequency_levels(docs: DataFrame, slots: int = FREQUENCY_SLOTS) -> np.ndarray:
    """Return the log-scaled corpus word frequency of each hash slot, where 0 means at most one occurrence.

    Any fixed word order gives the same join result, so hash collisions affect performance but never drop a match.
    Per-task counts are aggregated in two stages so that no task has to read a block from every other task.
    """
    task_counts_df = docs.select("text").mapInArrow(
        partial(_count_words, slots), _COUNTS_SCHEMA
    )
    grouped_df = task_counts_df.selectExpr(
        "*", f"spark_partition_id() DIV {_TASKS_PER_SUM} AS task_group"
    )
    group_counts_df = grouped_df.repartition("block", "task_group").mapInArrow(
        _sum_counts, _COUNTS_SCHEMA
    )
    totals = (
        group_counts_df.repartition("block")
        .mapInArrow(_sum_counts, _COUNTS_SCHEMA)
        .toArrow()
    )
    counts = np.zeros((_COUNT_BLOCKS, slots // _COUNT_BLOCKS), np.float32)
    counts[totals["block"].to_numpy()] = [
        np.frombuffer(row, np.float32) for row in totals["counts"].to_pylist()
    ] or 0
    return _quantize_counts(counts.ravel())


def word_sets(
    docs: DataFrame, levels: np.ndarray, threshold: Fraction, frequent_count: int
) -> DataFrame:
    """Return one row per line with its word set's digest, ``size``, ``prefix`` join keys and 128 parity bits.

    Any two sets that meet the Jaccard ``threshold`` share a join key: a single word, or a word pair for words that occur
    at least ``frequent_count`` times. Each key packs its hash into the upper 32 bits and its position into the lower 32.
    Each word flips one parity bit, so the Hamming distance is a lower bound on the number of words two sets differ in.
    """
    broadcast_levels = docs.sparkSession.sparkContext.broadcast(levels)

    def build_signatures(batches: Batches) -> Batches:
        for batch in split_batches(batches, _SLICE_BYTES):
            lines = _hash_words(batch["text"])
            if len(lines.rows):
                yield _build_word_set_batch(
                    batch["doc_id"],
                    lines,
                    broadcast_levels.value,
                    threshold,
                    _quantize_counts(frequent_count),
                )

    return docs.mapInArrow(build_signatures, _WORD_SET_SCHEMA)


def line_texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lowercased text, as bytes, of each distinct (``doc_id``, ``line_no``) in ``lines``."""

    def extract_lines(batches: Batches) -> Batches:
        for batch in split_batches(batches, _SLICE_BYTES):
            doc_lines = pc.split_pattern(pc.utf8_lower(batch["text"]), "\n")
            row_indices = np.repeat(
                np.arange(len(batch)), batch["numbers"].value_lengths()
            )
            line_numbers = batch["numbers"].flatten()
            line_bytes = doc_lines.values.take(
                doc_lines.offsets.to_numpy()[row_indices] + line_numbers.to_numpy()
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "line_no": line_numbers,
                    "line": line_bytes,
                }
            )

    line_numbers_df = lines.groupBy("doc_id").agg(
        F.collect_set("line_no").alias("numbers")
    )
    return docs.join(line_numbers_df, "doc_id").mapInArrow(
        extract_lines, "doc_id bigint, line_no int, line binary"
    )


def _hash_words(texts: pa.Array) -> _HashedLines:
    empty_string, newline = (pa.scalar(value, texts.type) for value in ("", "\n"))
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts), empty_string, newline)
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_bounds[::2].copy()
    lengths = word_bounds[1::2] - word_bounds[::2]
    windows = sliding_uint64(data, "<")
    hashes = mix64(
        mix64(lengths.view(np.uint64))
        ^ windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    pending = np.flatnonzero(lengths > 8)
    bytes_hashed = 8
    while len(pending):
        remaining = lengths[pending] - bytes_hashed
        hashes[pending] = mix64(
            hashes[pending]
            ^ windows[starts[pending] + bytes_hashed]
            & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        )
        pending = pending[remaining > 8]
        bytes_hashed = bytes_hashed + 8
    line_ends = np.flatnonzero(data == 0x0A)
    word_counts = np.diff(np.searchsorted(starts, line_ends), prepend=0)
    nonblank = np.flatnonzero(word_counts)
    row_indices = np.searchsorted(offsets, line_ends[nonblank], "right") - 1
    return _HashedLines(
        row_indices,
        nonblank - np.searchsorted(line_ends, offsets)[row_indices],
        word_counts[nonblank],
        mix64(hashes),
    )


def _quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    return np.minimum(6 * np.log2(np.maximum(counts, 1)), 255).astype(np.uint8)


def _hashes_to_slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    return ((hashes >> 32) * slots >> 32).view(np.int64)


def _count_words(slots: int, batches: Batches) -> Batches:
    counts = np.zeros(slots // _COUNT_BLOCKS * _COUNT_BLOCKS, np.float32)
    for batch in split_batches(batches, _SLICE_BYTES):
        np.add.at(
            counts,
            _hashes_to_slots(_hash_words(batch["text"]).hashes, len(counts)),
            np.float32(1),
        )
    for block, block_counts in enumerate(counts.reshape(_COUNT_BLOCKS, -1)):
        if block_counts.any():
            yield pa.record_batch(
                {"block": [block], "counts": [block_counts.tobytes()]}
            )


def _sum_counts(batches: Batches) -> Batches:
    totals: dict[int, np.ndarray] = defaultdict(int)
    for batch in batches:
        for block, block_counts in zip(batch["block"].to_pylist(), batch["counts"]):
            totals[block] = totals[block] + np.frombuffer(
                block_counts.as_buffer(), np.float32
            )
    for block, block_counts in totals.items():
        yield pa.record_batch({"block": [block], "counts": [block_counts.tobytes()]})


def _build_word_set_batch(
    doc_ids: pa.Array,
    lines: _HashedLines,
    levels: np.ndarray,
    threshold: Fraction,
    frequent_level: int,
) -> pa.RecordBatch:
    line_indices = np.repeat(
        np.arange(len(lines.rows), dtype=np.uint64), lines.word_counts
    )
    word_levels = levels.take(_hashes_to_slots(lines.hashes, len(levels)))
    sort_order = (
        line_indices << 40 | word_levels.astype(np.uint64) << 32 | lines.hashes >> 32
    ).argsort()
    distinct_indices = group_bounds(line_indices, lines.hashes[sort_order])[:-1]
    word_indices = sort_order[distinct_indices]
    bounds = group_bounds(line_indices[distinct_indices])
    hashes, word_levels, set_starts, sizes = (
        lines.hashes[word_indices],
        word_levels[word_indices],
        bounds[:-1],
        np.diff(bounds),
    )
    n_unique, n_rare = (
        np.add.reduceat(word_levels < cutoff, set_starts, dtype=np.int64)
        for cutoff in (1, frequent_level)
    )
    set_indices, keys, positions = map(
        np.concatenate,
        zip(
            *_iter_join_keys(
                _WordSets(hashes, set_starts, sizes, n_unique, n_rare), threshold
            )
        ),
    )
    prefixes = (keys.view(np.int64) << 32 | positions)[
        set_indices.argsort(kind="stable")
    ]
    prefix_bounds = np.r_[
        0, np.cumsum(np.bincount(set_indices, minlength=len(sizes)))
    ].astype(np.int32)
    bits = np.uint64(1) << (hashes & 63)
    high_bits = bits * (hashes >> 6 & 1)
    columns = {
        "digest_high": np.add.reduceat(hashes, set_starts).view(np.int64),
        "digest_low": np.add.reduceat(mix64(hashes), set_starts).view(np.int64),
        "doc_id": doc_ids.take(lines.rows),
        "line_no": lines.numbers.astype(np.int32),
        "size": sizes.astype(np.int32),
        "parity_high": np.bitwise_xor.reduceat(high_bits, set_starts).view(np.int64),
        "parity_low": np.bitwise_xor.reduceat(bits ^ high_bits, set_starts).view(
            np.int64
        ),
        "prefix": pa.ListArray.from_arrays(prefix_bounds, prefixes),
    }
    return pa.record_batch(columns)


def _iter_join_keys(
    sets: _WordSets, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the set indices, hashes and positions of the prefix-filter join keys.

    The first word shared by two matching sets is in both prefixes, and is used as a key if it is rare. Otherwise all
    shared words are frequent and would skew the join. If words are hashed into c classes, two of the first c + 1 shared
    words must have the same class, so the keys are instead the same-class pairs in a prefix extended by c words.
    c scales with the size of the smaller set, which keeps the number of pairs proportional to the prefix length.
    """
    min_overlaps = -(-sets.sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = sets.sizes - min_overlaps + 1
    yield sets.words(
        sets.unique,
        np.where(
            min_overlaps == 1, prefix_lengths, np.minimum(prefix_lengths, sets.rare)
        ),
    )

    classes_per_word = float(min(threshold, 1 - threshold) / 2)
    min_classes, n_classes = (
        2 ** np.log2(np.maximum(size * classes_per_word, 1)).astype(int)
        for size in (min_overlaps, sets.sizes)
    )
    while (
        needs_pairs := (n_classes >= min_classes) & (sets.rare < prefix_lengths)
    ).any():
        set_indices, hashes, positions = sets.words(
            sets.rare, needs_pairs * np.minimum(prefix_lengths + n_classes, sets.sizes)
        )
        group_keys = (
            set_indices << 32
            | (hashes >> 8).view(np.int64) & n_classes[set_indices] - 1
        )
        sort_order = group_keys.argsort(kind="stable")
        for first, second in iter_group_pairs(
            np.searchsorted(group_keys[sort_order], group_keys[sort_order], "right")
        ):
            first = sort_order[first]
            second = sort_order[second]
            # Up to c - 1 shared words may precede the pair, and the positional filter must allow for them.
            position = np.maximum(
                positions[first] - n_classes[set_indices[first]] + 1, 0
            )
            yield set_indices[first], mix64(hashes[first]) + hashes[second], position
        n_classes = n_classes // 2
