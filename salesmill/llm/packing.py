"""Pack documents into training sequences with hierarchical best-fit bin packing, splitting only oversized documents.

Chunks are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly full
bins become sequences. Underfull bins from several groups are repacked as the items of a group at the next level, until
no two of them can be merged. Packing uses only chunk lengths: token ids are written once and joined to their
placements at the end.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmill.llm.arrays import Batches, concat_ranges, split_batches
from salesmill.llm.corpus import (
    checkpoint_and_cleanup,
    materialize_as_parquet,
    select_texts,
)
from salesmill.llm.tokenizing import (
    SLICE_BYTES,
    Encoder,
    serialize_token_ids,
    broadcast_encoder,
)

SEQUENCE_TOKENS = 4096

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = (
    "item bigint, piece int, bin bigint, offset bigint, group bigint, residual bigint"
)

# A bin id consists of three bit fields: the level, the group, and the bin's index within the group.
_LEVEL_SHIFT, _GROUP_SHIFT = 56, 24


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of at most ``capacity`` tokens.

    Each task packs about ``group_items`` items at a time, and each level reduces the number of groups by a factor of up
    to ``fan_in``. A bin is nearly full if its unused fraction is at most ``slack``.
    """

    capacity: int = SEQUENCE_TOKENS
    group_items: int = 2**16
    fan_in: int = 16
    slack: float = 0.002

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_items < 2 ** (
            _GROUP_SHIFT - 1
        ):
            raise ValueError(f"Cannot pack with {self}.")

    def pack(self, docs_df: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
        """Tokenize and pack the documents, returning one row per chunk.

        The columns are ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.
        """
        chunks_df = self.cut(docs_df, tokenizer_path, end_id)
        return chunks_df.join(self.place(chunks_df), ["doc_id", "piece"])

    def cut(self, docs_df: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
        """Tokenize each text, append ``end_id``, and split oversized documents into full chunks plus a remainder.

        ``ids`` holds little-endian unsigned 32-bit integers, and ``start`` is the chunk's token offset in its document.
        The standard corpus rules apply to ``docs_df``: a null or empty text yields a chunk of just ``end_id``, rows
        with a null id are dropped, duplicate ids count once, extra columns are ignored, and empty input yields no rows.
        """
        encoder = broadcast_encoder(docs_df.sparkSession, tokenizer_path)
        return materialize_as_parquet(
            select_texts(docs_df).mapInArrow(
                partial(_tokenize_and_chunk, encoder, end_id, self.capacity),
                _CHUNK_SCHEMA,
            ),
            "pieces",
        )

    def place(self, chunks_df: DataFrame) -> DataFrame:
        """Assign each chunk a ``sequence_id`` and ``offset``. The chunks of a sequence are contiguous from offset 0.

        Ties in length are broken by id, so the result does not depend on input partitioning.
        """
        num_groups = max(math.ceil(chunks_df.count() / self.group_items), 1)
        level_dfs = [
            self._pack_level(
                chunks_df.selectExpr("doc_id AS item", "piece", "length"), num_groups, 0
            )
        ]
        while num_groups > 1:
            bins_df = self._mergeable_bins(level_dfs[-1])
            if (num_bins := bins_df.count()) < 2:
                break
            num_groups = max(
                math.ceil(num_groups / self.fan_in),
                math.ceil(num_bins / self.group_items),
            )
            level_dfs.append(self._pack_level(bins_df, num_groups, len(level_dfs)))
        placements_df = reduce(_resolve_placements, reversed(level_dfs))
        return placements_df.selectExpr(
            "item AS doc_id", "piece", "bin AS sequence_id", "offset"
        )

    def _mergeable_bins(self, level_df: DataFrame) -> DataFrame:
        """Return a level's underfull bins as items, excluding those too full to merge with even the smallest one."""
        bins_df = level_df.filter("residual > 0").selectExpr(
            "bin AS item", "0 AS piece", "residual AS length"
        )
        min_length = bins_df.agg(F.zeroifnull(F.min("length"))).first()[0]
        return bins_df.filter(F.col("length") <= self.capacity - min_length)

    def _pack_level(
        self, items_df: DataFrame, num_groups: int, level: int
    ) -> DataFrame:
        pack = partial(_pack_group, level, self.capacity, self.slack)
        items_df = items_df.withColumn(
            "group", F.pmod(F.xxhash64("item", "piece"), F.lit(num_groups))
        )
        return checkpoint_and_cleanup(
            items_df.groupBy("group").applyInArrow(
                lambda group: pack(group), _PLACEMENT_SCHEMA
            )
        )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``pieces`` metadata for an attention mask."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("members"))
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate(
                "members.ids",
                F.lit(b""),
                lambda acc, chunk_ids: F.concat(acc, chunk_ids),
            ).alias("ids"),
            F.transform("members", lambda chunk: chunk.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def _tokenize_and_chunk(
    encoder: Callable[[], Encoder], end_id: int, capacity: int, batches: Batches
) -> Batches:
    for batch in split_batches(batches, SLICE_BYTES):
        token_ids, doc_bounds = encoder().encode(batch["text"], end_id)
        chunk_counts = -(-np.diff(doc_bounds) // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_bounds = np.r_[
            doc_bounds[doc_indices] + chunk_indices * capacity, len(token_ids)
        ]
        chunks = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
        }
        yield pa.record_batch(
            chunks
            | {
                "length": np.diff(chunk_bounds),
                "ids": serialize_token_ids(token_ids, chunk_bounds),
            }
        )


def _pack_group(level: int, capacity: int, slack: float, items: pa.Table) -> pa.Table:
    """Pack one group's items into bins. The first item of an underfull bin stores the bin's load in ``residual``."""
    items = items.sort_by(
        [("length", "descending"), ("item", "ascending"), ("piece", "ascending")]
    )
    bins, offsets, bin_loads = _pack_best_fit(items["length"].to_pylist(), capacity)
    base_bin_id = level << _LEVEL_SHIFT | items["group"][0].as_py() << _GROUP_SHIFT
    placements = {
        "item": items["item"],
        "piece": items["piece"],
        "bin": base_bin_id + bins,
        "offset": offsets,
    }
    residual = np.where(
        (offsets == 0) & (bin_loads[bins] < capacity * (1 - slack)), bin_loads[bins], 0
    )
    return pa.table(placements | {"group": items["group"], "residual": residual})


def _pack_best_fit(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item to the fullest bin it fits in. Return each item's bin and offset, and each bin's load."""
    open_bins: list[tuple[int, int]] = []
    bins, offsets, bin_loads = [], [], []
    for length in lengths:
        best_fit_pos = bisect_left(open_bins, (length, 0))
        if best_fit_pos < len(open_bins):
            _, bin_index = open_bins.pop(best_fit_pos)
        else:
            bin_index = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_index)
        offsets.append(bin_loads[bin_index])
        bin_loads[bin_index] += length
        if bin_loads[bin_index] < capacity:
            insort(open_bins, (capacity - bin_loads[bin_index], bin_index))
    return np.array(bins), np.array(offsets), np.array(bin_loads)


def _resolve_placements(parent_df: DataFrame, child_df: DataFrame) -> DataFrame:
    """Resolve the final bin and offset of a level's items from the placements of its bins at the parent level."""
    repacked_bins_df = parent_df.selectExpr(
        "item AS bin", "bin AS outer_bin", "offset AS outer_offset"
    )
    return child_df.join(repacked_bins_df, "bin", "left").selectExpr(
        "item",
        "piece",
        "nvl(outer_bin, bin) AS bin",
        "offset + nvl(outer_offset, 0) AS offset",
    )
