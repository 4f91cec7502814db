"""Exact substring deduplication: use suffix sorting to remove every byte covered by a long repeated substring.

A *window* is the minimum-length substring starting at a given position. Shuffling one row per window would multiply
the data volume, so suffixes are partitioned by content and shuffled in runs:

1. A window's *anchor* (minimizer) is its q-gram with the lowest hash. Identical windows have the same anchor, and
   adjacent windows usually do too, so each text splits into runs of windows that belong to a single q-gram bucket.
2. A run that is the only one in its bucket contains no duplicates. Only the other runs are extracted from the texts,
   as *excerpts*, and identical excerpts are pre-aggregated into counts before the shuffle.
3. Each task sorts the suffixes in its buckets by bucket-pointer refinement and emits the unique windows.

Skewed buckets with too many distinct excerpts are first split using progressively longer anchors, up to the full window.
Hashes only determine partitioning; suffix equality is checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmill.llm.arrays import (
    Batches,
    columns,
    flatten_bytes,
    hash_ngrams,
    group_bounds,
    concat_ranges,
    split_batches,
    rebatch_by_key,
)
from salesmill.llm.corpus import checkpoint_and_cleanup, select_texts
from salesmill.llm.spans import remove_spans
from salesmill.llm.suffix_sorting import bucket_pointers

MIN_BYTES = 200
BUCKET_ROWS = 2048

_ANCHOR_BYTES = 32
_RUN_SCHEMA = "bucket bigint, doc_id bigint, start bigint, end bigint, anchors bigint"
_EXCERPT_SCHEMA = (
    "bucket bigint, doc_id bigint, start bigint, copies bigint, text binary"
)
_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"

_SLICE_BYTES = 2**21

# Hash and sort in blocks of roughly this size so that the working arrays fit in the CPU cache.
_BLOCK_BYTES = 2**15


class _Runs(NamedTuple):
    """Runs of windows as parallel arrays: text row index, ``[start, end)`` range, bucket and anchor occurrence count."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    buckets: np.ndarray
    anchors: np.ndarray


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove all bytes covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Every occurrence is removed, including overlapping ones and those within a single document. Substrings never cross
    document boundaries. Returns each document's UTF-8 ``length``, ``n_removed``, the ``removed`` spans and the
    remaining bytes as binary ``text``.

    The standard corpus input rules apply to ``docs``: null and empty texts have zero bytes, rows with a null id are
    dropped, rows sharing an id count as one document rather than as duplicates, other columns are ignored, and an
    empty corpus returns no rows.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}.")
    binary_docs = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    anchor_bytes = min(_ANCHOR_BYTES, (min_bytes + 1) // 2)
    runs = _find_shared_runs(binary_docs, anchor_bytes, min_bytes)
    runs_by_doc = runs.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end", "bucket")).alias("runs")
    )
    excerpts = binary_docs.join(runs_by_doc, "doc_id").mapInArrow(
        partial(_extract_excerpts, min_bytes), _EXCERPT_SCHEMA
    )
    unique_spans = reduce(
        DataFrame.union,
        _find_unique_windows(excerpts, anchor_bytes, min_bytes, bucket_rows),
    )
    repeated_spans = _subtract_spans(runs.drop("bucket"), unique_spans)
    return remove_spans(
        binary_docs, repeated_spans.withColumn("end", F.col("end") + min_bytes - 1)
    )


def _find_shared_runs(
    binary_docs: DataFrame, anchor_bytes: int, min_bytes: int
) -> DataFrame:
    runs = checkpoint_and_cleanup(
        binary_docs.mapInArrow(
            partial(_list_runs, anchor_bytes, min_bytes), _RUN_SCHEMA
        )
    )
    shared_buckets = (
        runs.groupBy("bucket")
        .agg(F.sum("anchors").alias("anchors"))
        .filter("anchors > 1")
        .select("bucket")
    )
    return checkpoint_and_cleanup(
        runs.drop("anchors").join(
            checkpoint_and_cleanup(shared_buckets), "bucket", "left_semi"
        )
    )


def _find_unique_windows(
    excerpts: DataFrame, anchor_bytes: int, min_bytes: int, bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield the spans of windows that occur exactly once in the excerpts, as one DataFrame per anchor length."""
    # An excerpt's doc_id and start are only used when it occurs exactly once.
    aggregations = (
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
        F.sum("copies").alias("copies"),
    )
    distinct_excerpts = checkpoint_and_cleanup(
        excerpts.groupBy("bucket", "text").agg(*aggregations)
    )
    skewed_buckets = checkpoint_and_cleanup(
        distinct_excerpts.groupBy("bucket").count().filter(F.col("count") > bucket_rows)
    )
    if anchor_bytes < min_bytes and skewed_buckets.count():
        next_anchor_bytes = min_bytes - (min_bytes - anchor_bytes) // 4
        skewed_excerpts = checkpoint_and_cleanup(
            distinct_excerpts.join(skewed_buckets, "bucket", "left_semi")
        )
        rebucketed_excerpts = skewed_excerpts.mapInArrow(
            partial(_split_excerpts, next_anchor_bytes, min_bytes), _EXCERPT_SCHEMA
        )
        yield from _find_unique_windows(
            rebucketed_excerpts, next_anchor_bytes, min_bytes, bucket_rows
        )
        distinct_excerpts = checkpoint_and_cleanup(
            distinct_excerpts.join(skewed_buckets, "bucket", "left_anti")
        )
    partitioned_excerpts = distinct_excerpts.repartition("bucket").sortWithinPartitions(
        "bucket"
    )
    yield checkpoint_and_cleanup(
        partitioned_excerpts.mapInArrow(
            partial(_sort_suffixes, min_bytes), _SPAN_SCHEMA
        )
    )


def _subtract_spans(spans: DataFrame, inner_spans: DataFrame) -> DataFrame:
    """Subtract disjoint ``inner_spans`` from the disjoint ``spans`` that contain them. Each boundary toggles coverage."""
    bounds = spans.unionByName(inner_spans).select(
        "doc_id", F.explode(F.array("start", "end")).alias("start")
    )
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    return (
        bounds.groupBy("doc_id", "start")
        .count()
        .filter("count % 2 = 1")
        .withColumns(
            {
                "end": F.lead("start").over(window_spec),
                "number": F.row_number().over(window_spec),
            }
        )
        .filter("number % 2 = 1")
    )


def _list_runs(anchor_bytes: int, min_bytes: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        runs = _find_runs(batch["text"], anchor_bytes, min_bytes)
        span_columns = {
            "doc_id": batch["doc_id"].take(runs.rows),
            "start": runs.starts,
            "end": runs.ends,
        }
        yield pa.record_batch(
            {"bucket": runs.buckets, **span_columns, "anchors": runs.anchors}
        )


def _extract_excerpts(min_bytes: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        rows = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
        starts, ends, buckets = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        metadata_columns = {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "copies": np.ones_like(rows),
        }
        text = _substrings(batch["text"], rows, starts, ends + min_bytes - 1)
        yield pa.record_batch({"bucket": buckets, **metadata_columns, "text": text})


def _split_excerpts(anchor_bytes: int, min_bytes: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, _BLOCK_BYTES):
        runs = _find_runs(batch["text"], anchor_bytes, min_bytes)
        doc_ids, starts, copies = (
            column[runs.rows] for column in columns(batch, "doc_id", "start", "copies")
        )
        metadata_columns = {
            "doc_id": doc_ids,
            "start": starts + runs.starts,
            "copies": copies,
        }
        text = _substrings(
            batch["text"], runs.rows, runs.starts, runs.ends + min_bytes - 1
        )
        yield pa.record_batch(
            {"bucket": runs.buckets, **metadata_columns, "text": text}
        )


def _substrings(
    values: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    texts = values.to_pylist()
    slices = zip(rows.tolist(), starts.tolist(), ends.tolist())
    return pa.array([texts[row][start:end] for row, start, end in slices], pa.binary())


def _sort_suffixes(min_bytes: int, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "bucket", BUCKET_ROWS):
        buckets, doc_ids, starts, copies = columns(
            batch, "bucket", "doc_id", "start", "copies"
        )
        data, offsets = flatten_bytes(batch["text"])
        window_counts = np.diff(offsets) - min_bytes + 1
        bucket_bounds = group_bounds(buckets)
        unique_windows = []
        for first, last in pairwise(
            bucket_bounds[group_bounds(offsets[bucket_bounds[1:]] // _BLOCK_BYTES)]
        ):
            windows = concat_ranges(offsets[first:last], window_counts[first:last])
            pointers = bucket_pointers(
                data[offsets[first] : offsets[last]], min_bytes
            ).view(np.int64)
            pointers = pointers[windows - offsets[first]]
            occurrences = np.bincount(
                pointers, np.repeat(copies[first:last], window_counts[first:last])
            )
            unique_windows.append(windows[occurrences[pointers] == 1])
        windows = np.concatenate(unique_windows)
        rows = np.searchsorted(offsets, windows, "right") - 1
        bounds = group_bounds(rows, windows - np.arange(len(windows)))
        rows = rows[bounds[:-1]]
        span_starts = starts[rows] + windows[bounds[:-1]] - offsets[rows]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[rows],
                "start": span_starts,
                "end": span_starts + np.diff(bounds),
            }
        )


def _find_runs(values: pa.Array, anchor_bytes: int, min_bytes: int) -> _Runs:
    """Group each text's consecutive windows into runs that share an anchor.

    In periodic text, the same q-gram is repeatedly selected as the anchor. These runs are merged up to a length
    limit, and ``anchors`` records the number of anchor occurrences in each merged run.
    """
    data, offsets = flatten_bytes(values)
    has_windows = np.diff(offsets) >= min_bytes
    if not has_windows.any():
        return _Runs(*np.empty((5, 0), np.int64))
    change_offsets, hashes = map(
        np.concatenate, zip(*_iter_anchor_changes(data, anchor_bytes, min_bytes))
    )
    split_points = np.concatenate(
        [
            change_offsets,
            offsets[:-1][has_windows],
            offsets[1:][has_windows] - min_bytes + 1,
        ]
    )
    split_points.sort(kind="stable")
    starts, ends = split_points[:-1], split_points[1:]
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_valid = (starts < ends) & (starts + min_bytes <= offsets[rows + 1])
    rows = rows[is_valid]
    starts = starts[is_valid]
    ends = ends[is_valid]
    buckets = hashes[np.searchsorted(change_offsets, starts, "right") - 1].view(
        np.int64
    )
    starts = starts - offsets[rows]
    ends = ends - offsets[rows]
    bounds = group_bounds(rows, buckets, starts // min_bytes)
    first, last = bounds[:-1], bounds[1:] - 1
    return _Runs(
        rows[first], starts[first], ends[last], buckets[first], np.diff(bounds)
    )


def _iter_anchor_changes(
    data: np.ndarray, anchor_bytes: int, min_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block, yield the window offsets where the anchor position changes and the new anchors' hashes."""
    grams_per_window = min_bytes - anchor_bytes + 1
    position_mask = np.uint64(2**32 - 1)
    for block_start in range(0, len(data) - min_bytes + 1, _BLOCK_BYTES):
        hashes = hash_ngrams(
            data[block_start : block_start + _BLOCK_BYTES + min_bytes - 1], anchor_bytes
        )
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < grams_per_window:
            step = min(width, grams_per_window - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        change_offsets = group_bounds(minimizers)[:-1]
        yield block_start + change_offsets, hashes[
            minimizers[change_offsets] & position_mask
        ]
