"""Link 64-bit fingerprints within a Hamming distance threshold, using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into ``m`` segments arranged in a ring. If two fingerprints differ in at most ``d`` bits, there is a
starting segment from which every chain of ``l`` consecutive segments differs in at most ``l * d / m`` bits. With
``m = 2d + 1``, the two-segment chain must match exactly, so it serves as the bucket key. Within a bucket, longer chains
prune the candidate pairs, and only pairs within every chain's threshold are verified on the full fingerprint.

Oversized buckets are split rather than searched. Their members share the key bits, so the same principle applies to
the remaining bits, recursively if necessary. Splitting loses no matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmill.functions.literals import typed_literal
from salesmill.llm.arrays import Batches, columns, iter_group_pairs, rebatch_by_key
from salesmill.llm.components import EDGE_SCHEMA, build_star_edges
from salesmill.llm.corpus import checkpoint_and_cleanup

BUCKET_ROWS = 1024

_FINGERPRINT_BITS = 64
_KEY_SEGMENTS = 2
_ROWS_PER_BATCH = 2**15


class Ring(NamedTuple):
    """Bit masks for the chains starting at one segment, shortest first, excluding the bits in the ``agreed`` mask."""

    agreed: int
    chains: tuple[int, ...]

    @property
    def key_mask(self) -> int:
        """Mask of the bits shared by all fingerprints in a bucket."""
        return self.agreed | self.chains[:_KEY_SEGMENTS][-1]


def find_near_duplicate_edges(
    nodes_df: DataFrame, max_distance: int, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return (``node``, ``root``) edges connecting exactly the nodes whose fingerprints are within ``max_distance``.

    ``nodes_df`` has one row per distinct ``fingerprint``. Each task reduces its matching pairs to a spanning forest.
    """
    if not 0 <= 2 * max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be between 0 and {_FINGERPRINT_BITS // 2 - 1}, not {max_distance}."
        )
    pending_df, shared_masks, edge_dfs = (
        nodes_df.withColumn("agreed", F.lit(0).cast("bigint")),
        [0],
        [],
    )
    while shared_masks:
        rings = [
            ring
            for shared_mask in shared_masks
            for ring in build_rings(shared_mask, max_distance)
        ]
        entries_df = _explode_by_ring(pending_df, rings)
        splittable_df = entries_df.filter(
            F.bit_count(F.bitwise_not("key_mask")) > 2 * max_distance
        )
        oversized_buckets_df = checkpoint_and_cleanup(
            splittable_df.groupBy("bucket", "key_mask")
            .count()
            .filter(F.col("count") > max_bucket_rows)
        )
        shared_masks = [
            row.key_mask
            for row in oversized_buckets_df.select("key_mask").distinct().collect()
        ]
        if shared_masks:
            members_df = entries_df.join(oversized_buckets_df, "bucket", "left_semi")
            pending_df = checkpoint_and_cleanup(
                members_df.selectExpr(
                    "node", "fingerprint", "key_mask AS agreed"
                ).distinct()
            )
            entries_df = checkpoint_and_cleanup(
                entries_df.join(oversized_buckets_df, "bucket", "left_anti")
            )
        partitioned_df = (
            entries_df.drop("key_mask")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        edge_dfs.append(
            partitioned_df.mapInArrow(
                partial(_search_buckets, rings, max_distance), EDGE_SCHEMA
            )
        )
    return reduce(DataFrame.union, edge_dfs)


def build_rings(shared_mask: int, max_distance: int) -> list[Ring]:
    """Build one ring per starting segment. Masks are signed to match Spark's ``bigint``."""
    bits = np.left_shift(1, np.arange(_FINGERPRINT_BITS, dtype=np.int64))
    segments = [
        int(part.sum())
        for part in np.array_split(bits[bits & shared_mask == 0], 2 * max_distance + 1)
    ]
    return [
        Ring(shared_mask, tuple(accumulate(segments[start:] + segments[:start], or_)))
        for start in range(len(segments))
    ]


def _explode_by_ring(pending_df: DataFrame, rings: Sequence[Ring]) -> DataFrame:
    """Emit each fingerprint once per ring for its ``agreed`` mask. Rings sharing that mask must be contiguous."""
    rows = [
        {"ring": ring_id, "key_mask": ring.key_mask}
        for ring_id, ring in enumerate(rings)
    ]
    first_ring_pos = F.array_position(
        typed_literal([ring.agreed for ring in rings], "array<bigint>"), F.col("agreed")
    ).cast("int")
    matching_rings = F.slice(
        typed_literal(rows, "array<struct<ring int, key_mask bigint>>"),
        first_ring_pos,
        len(rings[0].chains),
    )
    return pending_df.select(
        "node", "fingerprint", F.inline(matching_rings)
    ).selectExpr(
        "xxhash64(ring, fingerprint & key_mask) AS bucket",
        "ring",
        "key_mask",
        "node",
        "fingerprint",
    )


def _search_buckets(
    rings: Sequence[Ring], max_distance: int, batches: Batches
) -> Batches:
    chain_masks = np.array([ring.chains for ring in rings], np.int64).view(np.uint64).T
    for batch in rebatch_by_key(batches, "bucket", _ROWS_PER_BATCH):
        bucket, ring, node, fingerprint = columns(
            batch, "bucket", "ring", "node", "fingerprint"
        )
        fingerprint = fingerprint.view(np.uint64)
        pairs = []
        for left, right in iter_group_pairs(np.searchsorted(bucket, bucket, "right")):
            for chain_length in range(_KEY_SEGMENTS + 1, len(chain_masks)):
                chain_diff = (fingerprint[left] ^ fingerprint[right]) & chain_masks[
                    chain_length - 1
                ][ring[left]]
                within_threshold = np.bitwise_count(
                    chain_diff
                ) <= chain_length * max_distance // len(chain_masks)
                left = left[within_threshold]
                right = right[within_threshold]
            is_match = (
                np.bitwise_count(fingerprint[left] ^ fingerprint[right]) <= max_distance
            )
            pairs.append((node[left[is_match]], node[right[is_match]]))
        if pairs:
            yield build_star_edges(*map(np.concatenate, zip(*pairs)))
