"""Deduplicate passages by hashing units (lines or paragraphs) and keeping only the first occurrence of each.

A passage pasted into the middle of a line makes that line unique, so by default each sentence is also treated as a
unit, which removes the passage's complete sentences. Lines and sentences too short to match reliably are hashed
together with their neighbours, so they are removed when part of a longer duplicate. A short line or paragraph is also
deduplicated regardless of context once it occurs too often in the corpus to be coincidental.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmill.llm.arrays import Batches, split_batches
from salesmill.llm.corpus import (
    deduplicate_by_doc_id,
    checkpoint_and_cleanup,
    materialize_as_parquet,
    select_texts,
    text_or_empty,
)
from salesmill.llm.spans import remove_spans

MIN_CHARS = 30
MIN_COPIES = 7

Unit = Literal["line", "paragraph"]

# A unit includes its trailing delimiter, so both are removed together.
_UNIT_END_PATTERNS = {
    "line": re.compile(r"\n"),
    "paragraph": re.compile(r"\n(?:[^\S\n]*+\n)+"),
}
_SENTENCE_END_PATTERN = re.compile(r"[.!?] +|[。！？]")

_UNIT_SCHEMA = "digest_high bigint, digest_low bigint, rank double, doc_id bigint, start bigint, end bigint, short boolean"
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SPAN_COLUMNS = ["doc_id", "start", "end"]
_SLICE_BYTES = 2**21


def find_duplicate_units(
    docs: DataFrame,
    unit: Unit = "line",
    *,
    sentences: bool = True,
    min_chars: int = MIN_CHARS,
    min_copies: int = MIN_COPIES,
    rank: Column | None = None,
) -> DataFrame:
    """Return the ``doc_id``, ``start`` and ``end`` of each duplicate unit, and the location of its first occurrence.

    Offsets are in code points of the original text. Units are compared by a 128-bit digest after normalizing case and
    whitespace. Those with fewer than ``min_chars`` normalized characters match by chance too often, so they are extended
    to that length with preceding or following units. A short line or paragraph also matches on its own if it occurs at
    least ``min_copies`` times. Occurrences are ordered by ascending ``rank`` (a numeric expression over the document's
    columns, nulls last), then ``doc_id``, then offset. A unit that overlaps the first occurrence is not a duplicate.
    """
    rank_col = F.coalesce(
        (F.lit(0) if rank is None else rank).cast("double"), F.lit(float("inf"))
    ).alias("rank")
    ranked_df = deduplicate_by_doc_id(
        docs.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text"), rank_col
        )
    )
    hash_batches = partial(
        _hash_units, _UNIT_END_PATTERNS[unit], sentences, max(min_chars, 1)
    )
    units_df = materialize_as_parquet(
        ranked_df.mapInArrow(hash_batches, _UNIT_SCHEMA), "units"
    )
    earliest = F.min(F.struct("rank", *_SPAN_COLUMNS)).alias("kept")
    counts_df = units_df.groupBy(*_DIGEST_COLUMNS).agg(
        earliest, F.count("*").alias("copies"), F.every("short").alias("short")
    )
    repeated_df = counts_df.filter(
        F.col("copies") >= F.when(F.col("short"), min_copies).otherwise(2)
    )
    canonical_df = checkpoint_and_cleanup(
        repeated_df.selectExpr(
            *_DIGEST_COLUMNS, *(f"kept.{name} AS kept_{name}" for name in _SPAN_COLUMNS)
        )
    )
    duplicates_df = units_df.join(canonical_df, _DIGEST_COLUMNS).filter(
        "doc_id != kept_doc_id OR start >= kept_end"
    )
    return checkpoint_and_cleanup(
        duplicates_df.select(*_SPAN_COLUMNS, "kept_doc_id", "kept_start")
    )


def remove_repeated_units(
    docs: DataFrame,
    unit: Unit = "line",
    *,
    sentences: bool = True,
    min_chars: int = MIN_CHARS,
    min_copies: int = MIN_COPIES,
    rank: Column | None = None,
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_units`` from each document.

    Returns ``length``, ``n_removed``, the ``removed`` spans and ``text`` per document. The standard corpus rules apply
    to ``docs``: null or empty text is returned as empty, rows with a null id are dropped, rows sharing an id count as
    one document rather than as duplicate text, other columns are ignored, and an empty corpus produces no rows.
    """
    duplicates_df = find_duplicate_units(
        docs,
        unit,
        sentences=sentences,
        min_chars=min_chars,
        min_copies=min_copies,
        rank=rank,
    )
    return remove_spans(select_texts(docs), duplicates_df)


def _hash_units(
    delimiter: re.Pattern, sentences: bool, min_chars: int, batches: Batches
) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        span_values, digests = [], []
        for row_idx, text in enumerate(batch["text"].to_pylist()):
            for start, end, normalized in _iter_units(
                text, delimiter, sentences, min_chars
            ):
                span_values += row_idx, start, end, len(normalized)
                digests.append(xxhash.xxh3_128_digest(normalized.casefold().encode()))
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        row_indices, starts, ends, lengths = (
            np.array(span_values, np.int64).reshape(-1, 4).T
        )
        doc_columns = {
            name: batch[name].take(row_indices) for name in ("rank", "doc_id")
        }
        span_columns = {"start": starts, "end": ends, "short": lengths < min_chars}
        yield pa.record_batch(
            {"digest_high": high, "digest_low": low, **doc_columns, **span_columns}
        )


def _iter_units(
    text: str, delimiter: re.Pattern, sentences: bool, min_chars: int
) -> Iterator[tuple[int, int, str]]:
    unit_spans = _split_segments(text, delimiter, 0, len(text))
    yield from _iter_segment_runs(text, unit_spans, min_chars, short_too=True)
    for start, end in unit_spans if sentences else ():
        trimmed_span = start, start + len(text[start:end].rstrip())
        if (
            len(
                sentence_spans := _split_segments(
                    text, _SENTENCE_END_PATTERN, *trimmed_span
                )
            )
            > 1
        ):
            yield from (
                run
                for run in _iter_segment_runs(
                    text, sentence_spans, min_chars, short_too=False
                )
                if run[:2] != trimmed_span
            )


def _iter_segment_runs(
    text: str, spans: list[tuple[int, int]], min_chars: int, short_too: bool
) -> Iterator[tuple[int, int, str]]:
    """Yield the shortest runs of consecutive segments that reach ``min_chars`` and start or end at each segment.

    Each run is a (start, end, whitespace-normalized text) tuple. If ``short_too`` is set, segments shorter than
    ``min_chars`` are also yielded individually.
    """
    segments = [
        (start, end, normalized)
        for start, end in spans
        if (normalized := " ".join(text[start:end].split()))
    ]
    short_indices = []
    for idx, segment in enumerate(segments):
        if short_too or len(segment[2]) >= min_chars:
            yield segment
        if len(segment[2]) < min_chars:
            short_indices.append(idx)
    if not short_indices:
        return
    starts, ends, normalized_texts = zip(*segments)
    offsets = list(
        accumulate((len(normalized) + 1 for normalized in normalized_texts), initial=0)
    )
    runs = {
        (idx, bisect_right(offsets, offsets[idx] + min_chars)) for idx in short_indices
    }
    runs |= {
        (bisect_left(offsets, offsets[idx + 1] - min_chars) - 1, idx + 1)
        for idx in short_indices
    }
    for run_start, run_stop in runs:
        if run_start >= 0 and run_stop <= len(normalized_texts):
            yield starts[run_start], ends[run_stop - 1], " ".join(
                normalized_texts[run_start:run_stop]
            )


def _split_segments(
    text: str, delimiter: re.Pattern, start: int, end: int
) -> list[tuple[int, int]]:
    bounds = [match.end() for match in delimiter.finditer(text, start, end)]
    return [
        (low, high) for low, high in zip([start, *bounds], [*bounds, end]) if low < high
    ]
