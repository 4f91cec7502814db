"""Exact set-similarity self-join (Xiao et al., 2008) for finding near-duplicates of earlier lines.

Each key in a line's prefix produces a *posting*, and postings are partitioned by key. Within a task, the length,
positional and parity filters prune most pairs, and the remaining candidates are verified against their word sets.

One match is enough to mark a line as a duplicate, so near-duplicate groups are never expanded into all their pairs.
The first pass verifies only each line's best candidate, with skewed keys salted into independently searched blocks.
The second pass checks the unmatched lines against all candidates in all blocks, using tiles of bounded size. Text is
shuffled with the postings and verified within the tile, unless a line is so long that it would be replicated to too
many tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmill.llm.arrays import (
    Batches,
    columns,
    group_bounds,
    iter_group_pairs,
    rebatch_by_key,
)
from salesmill.llm.corpus import checkpoint_and_cleanup
from salesmill.operators.lookup import Lookup
from salesmill.session import settings

BLOCK_ROWS = 2048
LINE_KEY = ["doc_id", "line_no"]

_POSTING_SCHEMA = "bucket bigint, doc_id bigint, line_no int, size int, position int, parity_high bigint, parity_low bigint"
_POSTING_COLUMNS = (*LINE_KEY, "size", "position", "parity_high", "parity_low")
_OTHER_LINE_KEY = ["other_doc_id", "other_line_no"]
_SAMPLED_ROWS_PER_BLOCK = 64
_ROWS_PER_BATCH = 2**15
_LONGEST_LINE_IN_TILE = 8192
_LOW_32_BITS_MASK = 2**32 - 1
_NO_CANDIDATE = np.iinfo(np.int64).max

# Postings are fixed-width, so a row limit bounds the batch size. A byte limit would make Spark measure it after every row.
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(_ROWS_PER_BATCH),
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}


def find_near_duplicate_lines(
    word_sets: DataFrame,
    fetch_lines: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the lines in the distinct ``word_sets`` with Jaccard similarity of at least ``threshold`` to an earlier line.

    ``fetch_lines`` returns the ``line_texts`` for the given lines.
    """
    skewed_keys = Lookup(_find_skewed_keys(word_sets, block_rows), ["key"])
    # Blocks of skewed keys are numbered from 1; all other keys use only block 0.
    bucket = F.shiftleft("key", 32) + F.zeroifnull(_line_salt("blocks", 1) + 1)
    postings = skewed_keys.join(_build_postings(word_sets), "left").select(
        bucket.alias("bucket"), *_POSTING_COLUMNS
    )
    candidate_schema = (
        f"{_POSTING_SCHEMA}, distance bigint, other_doc_id bigint, other_line_no int"
    )
    with settings(word_sets.sparkSession, _ARROW_BATCH_CONF):
        candidates = checkpoint_and_cleanup(
            _partition_by_bucket(postings).mapInArrow(
                partial(_prefilter_postings, threshold), candidate_schema
            )
        )
    candidates = candidates.selectExpr(
        "*", "shiftright(bucket, 32) AS key", f"bucket & {_LOW_32_BITS_MASK} AS block"
    )
    lines = checkpoint_and_cleanup(fetch_lines(candidates))

    best_candidates = (
        candidates.filter("distance IS NOT NULL")
        .groupBy(*LINE_KEY)
        .agg(F.min(F.struct("distance", *_OTHER_LINE_KEY)))
    )
    matched = checkpoint_and_cleanup(
        _verify_pairs(
            best_candidates.toDF(*LINE_KEY, "best").select(*LINE_KEY, "best.*"),
            lines,
            threshold,
        )
    )

    probes = checkpoint_and_cleanup(
        candidates.filter("distance IS NOT NULL OR block > 0").join(
            matched, LINE_KEY, "left_anti"
        )
    )
    short_lines = lines.filter(F.length("line") <= _LONGEST_LINE_IN_TILE)
    tiles = _build_tiles(probes, candidates, skewed_keys, block_rows).join(
        short_lines, LINE_KEY, "left"
    )
    pair_schema = "doc_id bigint, line_no int, other_doc_id bigint, other_line_no int"
    probe_results = checkpoint_and_cleanup(
        _partition_by_bucket(tiles)
        .mapInArrow(partial(_probe_tiles, threshold), pair_schema)
        .distinct()
    )
    long_line_matches = checkpoint_and_cleanup(
        _verify_pairs(probe_results.dropna(), lines, threshold)
    )
    return (
        matched.union(probe_results.filter("other_doc_id IS NULL").select(*LINE_KEY))
        .union(long_line_matches)
        .distinct()
    )


def _build_postings(word_sets: DataFrame) -> DataFrame:
    prefix_keys = word_sets.select("*", F.explode("prefix").alias("packed"))
    return prefix_keys.selectExpr(
        "*",
        "shiftright(packed, 32) AS key",
        f"int(packed & {_LOW_32_BITS_MASK}) AS position",
    )


def _find_skewed_keys(word_sets: DataFrame, block_rows: int) -> DataFrame:
    """Return the keys that need multiple ``blocks``, estimated from a sample. The block count does not affect the join result."""
    sample_interval = max(block_rows // _SAMPLED_ROWS_PER_BLOCK, 1)
    sampled = _build_postings(
        word_sets.filter(_line_salt(F.lit(sample_interval), 0) == 0)
    )
    return (
        sampled.groupBy("key")
        .agg(F.ceil(F.count("*") * sample_interval / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )


def _line_salt(num_salts: Column | str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *LINE_KEY), num_salts)


def _partition_by_bucket(postings: DataFrame) -> DataFrame:
    return postings.repartition("bucket").sortWithinPartitions("bucket")


def _build_tiles(
    probes: DataFrame, candidates: DataFrame, skewed_keys: Lookup, block_rows: int
) -> DataFrame:
    """Build one tile for each combination of probe block and candidate block within a key."""
    probe_block_counts = checkpoint_and_cleanup(
        probes.groupBy("key").agg(
            F.ceil(F.count("*") / block_rows).alias("probe_blocks")
        )
    )
    probe_side = (
        skewed_keys.join(probes.join(probe_block_counts, "key"), "left")
        .withColumn("block", F.explode(F.expr("nvl(sequence(1L, blocks), array(0L))")))
        .withColumns(
            {"probe_block": _line_salt("probe_blocks", 2), "is_probe": F.lit(True)}
        )
    )
    candidate_side = (
        candidates.join(probe_block_counts, "key")
        .withColumn("probe_block", F.explode(F.expr("sequence(0L, probe_blocks - 1)")))
        .withColumn("is_probe", F.lit(False))
    )
    tile_columns = (
        F.xxhash64("key", "block", "probe_block").alias("bucket"),
        *_POSTING_COLUMNS,
        "is_probe",
    )
    return probe_side.select(*tile_columns).union(candidate_side.select(*tile_columns))


def _is_match(threshold: Fraction, line: bytes, other_line: bytes) -> bool:
    words = set(line.split())
    other_words = set(other_line.split())
    overlap = len(words & other_words)
    return (
        overlap * threshold.denominator
        >= (len(words) + len(other_words) - overlap) * threshold.numerator
    )


def _verify_pairs(pairs: DataFrame, lines: DataFrame, threshold: Fraction) -> DataFrame:
    def verify(batches: Batches) -> Batches:
        for batch in batches:
            match_flags = map(
                partial(_is_match, threshold), *columns(batch, "line", "other_line")
            )
            yield batch.select(LINE_KEY).filter(np.fromiter(match_flags, bool))

    pairs_with_text = pairs.join(lines, LINE_KEY).join(
        lines.toDF(*_OTHER_LINE_KEY, "other_line"), _OTHER_LINE_KEY
    )
    return pairs_with_text.mapInArrow(verify, "doc_id bigint, line_no int")


def _prefilter_postings(threshold: Fraction, batches: Batches) -> Batches:
    """Keep postings that may be part of a match and attach the earlier candidate with the smallest parity distance."""
    for batch in rebatch_by_key(batches, "bucket", _ROWS_PER_BATCH):
        best_candidates = np.full(len(batch), _NO_CANDIDATE)
        is_candidate = batch["bucket"].to_numpy().astype(np.uint32) > 0
        for later, earlier, distance in _iter_candidate_pairs(batch, threshold):
            np.minimum.at(best_candidates, later, distance << 32 | earlier)
            is_candidate[later] = is_candidate[earlier] = True
        best_candidates = best_candidates[is_candidate]
        distance, other_rows = (
            pa.array(part, mask=best_candidates == _NO_CANDIDATE)
            for part in np.divmod(best_candidates, 2**32)
        )
        candidate_columns = [
            distance,
            *(batch[name].take(other_rows) for name in LINE_KEY),
        ]
        yield pa.record_batch(
            [*batch.filter(is_candidate).columns, *candidate_columns],
            [*batch.schema.names, "distance", *_OTHER_LINE_KEY],
        )


def _probe_tiles(threshold: Fraction, batches: Batches) -> Batches:
    """Yield probes matched within their tile (with null ``other_*`` columns) and pairs deferred because text is missing."""
    for batch in rebatch_by_key(batches, "bucket", BLOCK_ROWS):
        is_probe, lines = columns(batch, "is_probe", "line")
        is_unmatched = is_probe.copy()
        has_text = batch["line"].is_valid().to_numpy(zero_copy_only=False)
        for later, earlier, _ in _iter_candidate_pairs(batch, threshold):
            needs_check = is_unmatched[later] & ~is_probe[earlier]
            both_have_text = has_text[later] & has_text[earlier]
            for probe_row, candidate_row in zip(
                later[needs_check & both_have_text].tolist(),
                earlier[needs_check & both_have_text].tolist(),
            ):
                if _is_match(threshold, lines[probe_row], lines[candidate_row]):
                    is_unmatched[probe_row] = False
            if (deferred := needs_check & ~both_have_text).any():
                yield _build_pair_batch(batch, later[deferred], earlier[deferred])
        matched = np.flatnonzero(is_probe & ~is_unmatched)
        yield _build_pair_batch(batch, matched, pa.nulls(len(matched), pa.int64()))


def _build_pair_batch(
    batch: pa.RecordBatch, later: np.ndarray, earlier: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        [batch[name].take(rows) for rows in (later, earlier) for name in LINE_KEY],
        [*LINE_KEY, *_OTHER_LINE_KEY],
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the later row indices, earlier row indices and parity distances of same-bucket pairs that pass all filters.

    Sets of sizes x and y match only if they share at least (x + y) * t / (1 + t) words. If the bucket's word is their
    first shared word, only words from that position onward can overlap, which limits the other set's size to
    ``max_other_size``. At position 0 this reduces to the length filter.
    """
    bucket, size, position, high, low, doc_id, line_no = columns(
        batch, "bucket", *_POSTING_COLUMNS[2:], *LINE_KEY
    )
    bucket_sizes = np.diff(group_bounds(bucket))
    keys = np.repeat(np.arange(len(bucket_sizes)), bucket_sizes) << 32 | size
    order = keys.argsort(kind="stable")
    keys = keys[order]
    size = size[order].astype(np.int64)
    high = high[order].view("u8")
    low = low[order].view("u8")
    numerator, denominator = threshold.as_integer_ratio()
    max_other_size = (size - position[order]) * (
        numerator + denominator
    ) // numerator - size
    for smaller, larger in iter_group_pairs(
        np.searchsorted(keys, keys - size + max_other_size.clip(0, 2**31), "right")
    ):
        distance = np.bitwise_count(high[smaller] ^ high[larger]) + np.bitwise_count(
            low[smaller] ^ low[larger]
        )
        max_distance = (
            (size[smaller] + size[larger])
            * (denominator - numerator)
            // (denominator + numerator)
        )
        passed = np.flatnonzero(
            (size[smaller] <= max_other_size[larger]) & (distance <= max_distance)
        )
        for left, right in permutations(
            [order[smaller[passed]], order[larger[passed]]]
        ):
            is_later = np.where(
                doc_id[left] == doc_id[right],
                line_no[left] > line_no[right],
                doc_id[left] > doc_id[right],
            )
            yield left[is_later], right[is_later], distance[passed[is_later]].astype(
                np.int64
            )
