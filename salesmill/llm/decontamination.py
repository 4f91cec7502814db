"""Detect benchmark contamination in documents, tolerating small edits and differences in case and punctuation.

A match may cover any part of a benchmark item and start at any offset. Items are sent to the executors in bounded-size
blocks, with long items split into overlapping sections. All documents are scanned for each block; no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmill.llm.arrays import Batches, group_bounds, split_batches
from salesmill.llm.corpus import (
    checkpoint_and_cleanup,
    select_texts,
    text_or_empty,
    exclude_documents,
)
from salesmill.llm.qgram_filter import (
    Matches,
    Normaliser,
    PassageIndex,
    NormalisedTexts,
    WordRunIndex,
)

BLOCK_PASSAGES = 25_000

_LEAK_SCHEMA = "doc_id bigint, item_id bigint, start bigint, end bigint, edits int"
_SLICE_BYTES = 2**19
_WINDOWS_PER_SECTION = 2**12


@dataclass(frozen=True)
class LeakRules:
    """Match thresholds, measured in characters of text normalised to lowercase letters, digits and single spaces.

    A passage is any window of ``passage_chars`` characters in an item; a shorter item is a single passage. Items below
    ``min_chars`` are too common to indicate a leak and are ignored. A document matches a passage if it contains it
    with at most ``error_rate`` edits per character. ``gram_chars`` is the q-gram length used by the filter.

    A shorter fragment of an item, such as a line left after the others were removed, matches if it is an exact run of
    at least ``run_words`` words spanning at least ``min_chars`` characters.
    """

    passage_chars: int = 80
    min_chars: int = 24
    error_rate: float = 1 / 16
    gram_chars: int = 12
    run_words: int = 8

    def __post_init__(self) -> None:
        if not (
            1 <= self.gram_chars <= self.min_chars <= self.passage_chars
            and self.run_words >= 1
        ):
            raise ValueError(f"Cannot search with {self}.")
        if not 0 <= self.error_rate * self.gram_chars < 1:
            raise ValueError(
                "error_rate must be below 1 / gram_chars, or a quote need not share any q-gram."
            )

    def sections(self, item: str) -> set[str]:
        """Split a normalised item into bounded-length sections that overlap so that every passage fits within one.

        Each section has an extra character on both sides (a space at the item's ends) to detect truncated words.
        """
        if len(item) < self.min_chars:
            return set()
        padded = f" {item} "
        starts = range(
            0, max(len(item) - self.passage_chars, 0) + 1, _WINDOWS_PER_SECTION
        )
        return {
            padded[start : start + _WINDOWS_PER_SECTION + self.passage_chars + 1]
            for start in starts
        }


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Return one row per matching (document, item) pair, with the minimum ``edits`` over its matched passages.

    ``start`` and ``end`` span all matched passages, in code points of the original text. ``benchmark`` has an integer
    ``item_id`` and a ``text``; it may be empty or contain null or duplicate items. Each block holds about as much text
    as ``block_passages`` concatenated passages.
    """
    docs = select_texts(docs)
    block_matches = (
        checkpoint_and_cleanup(
            docs.mapInArrow(partial(_search_block, block, rules), _LEAK_SCHEMA)
        )
        for block in _iter_section_blocks(benchmark, rules, block_passages)
    )
    agg_exprs = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )
    return (
        reduce(DataFrame.union, block_matches)
        .groupBy("doc_id", "item_id")
        .agg(*agg_exprs)
    )


def leak_report(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched item count and ``leaks`` as reported by ``find_leaks``.

    The corpus rules apply to ``docs``: null and empty texts are clean, rows with a null id are dropped, duplicate
    ids produce one row, other columns are ignored, and an empty corpus produces no rows.
    """
    leak = F.struct("item_id", "start", "end", "edits")
    leaks = (
        find_leaks(docs, benchmark, rules)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(leak)).alias("leaks"))
    )
    doc_ids = docs.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    return doc_ids.join(leaks, "doc_id", "left").selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "nvl(array_size(leaks), 0) AS n_items",
        "nvl(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents that ``leak_report`` would flag as contaminated, preserving all columns."""
    return exclude_documents(
        docs, find_leaks(docs, benchmark, rules).select("doc_id").distinct()
    )


def _iter_section_blocks(
    benchmark: DataFrame, rules: LeakRules, block_passages: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    sections = checkpoint_and_cleanup(
        items.mapInArrow(
            partial(_split_items_into_sections, rules), "item_id bigint, section string"
        ).distinct()
    )
    total_chars = sections.agg(F.zeroifnull(F.sum(F.length("section")))).first()[0]
    num_blocks = max(math.ceil(total_chars / (block_passages * rules.passage_chars)), 1)
    for block in range(num_blocks):
        yield sections.filter(
            F.pmod(F.xxhash64("item_id", "section"), F.lit(num_blocks)) == block
        ).toArrow()


def _split_items_into_sections(rules: LeakRules, batches: Batches) -> Batches:
    normalise = Normaliser()
    for batch in split_batches(batches, _SLICE_BYTES):
        items = (
            normalise(batch["text"], gap=1)
            .symbols.tobytes()
            .decode("utf-32-le")
            .split("\0")[1:-1]
        )
        row_sections = [
            (row, section)
            for row, item in enumerate(items)
            for section in rules.sections(item.strip())
        ]
        if row_sections:
            row_indices, sections = map(list, zip(*row_sections))
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(row_indices), "section": sections}
            )


def _search_block(block: pa.Table, rules: LeakRules, batches: Batches) -> Batches:
    if not len(block):
        return
    normalise = Normaliser()
    sections = block["section"].to_pylist()
    index = PassageIndex(
        [text[1:-1] for text in sections],
        rules.gram_chars,
        rules.error_rate,
        rules.passage_chars,
    )
    word_run_index = WordRunIndex(
        sections, rules.run_words, rules.min_chars, rules.passage_chars
    )
    item_ids = block["item_id"].combine_chunks()
    for batch in split_batches(batches, _SLICE_BYTES):
        normalised = normalise(batch["text"], gap=index.max_edits + 1)
        for matches in chain(
            index.search(normalised.symbols), word_run_index.search(normalised.symbols)
        ):
            row_indices, merged = _merge_matches(normalised, matches)
            id_columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "item_id": item_ids.take(merged.passages),
            }
            yield pa.record_batch(
                id_columns
                | {"start": merged.starts, "end": merged.ends, "edits": merged.edits}
            )


def _merge_matches(
    normalised: NormalisedTexts, matches: Matches
) -> tuple[np.ndarray, Matches]:
    """Merge matches per text and section, using original offsets, since a long leak matches at nearly every offset."""
    row_indices, starts, ends = normalised.locate(matches.starts, matches.ends)
    order = np.lexsort((matches.passages, row_indices))
    group_starts = group_bounds(row_indices[order], matches.passages[order])[:-1]
    starts, edits = (
        np.minimum.reduceat(values[order], group_starts)
        for values in (starts, matches.edits)
    )
    ends = np.maximum.reduceat(ends[order], group_starts)
    return row_indices[order[group_starts]], Matches(
        matches.passages[order[group_starts]], starts, ends, edits
    )
