"""Tests for shard lookup table balance and stability, shard assignment and sharded writes."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
import xxhash

from salesmill.llm import queries
from salesmill.llm.sharding import ShardTable
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_edge_case_corpus,
    get_physical_plan,
    read_texts,
)


@pytest.mark.parametrize("shards, size", [(1, 2), (7, 7), (10, 1009), (64, 65_537)])
def test_slots_are_evenly_distributed_across_shards(shards, size):
    counts = Counter(ShardTable.numbered(shards, size).owners)
    assert sorted(counts) == list(range(shards))
    assert max(counts.values()) - min(counts.values()) <= 1


def test_adding_shard_causes_near_minimal_reassignment():
    original_table = ShardTable.numbered(20)
    assert (
        1 / 21 - 0.001
        < original_table.moved_share(ShardTable.numbered(21))
        < 1 / 21 + 0.01
    )
    assert original_table.moved_share(ShardTable(reversed(original_table.shards))) == 0


@pytest.mark.parametrize("shards, size", [(3, 9), (0, 7), (8, 7)])
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        ShardTable.numbered(shards, size)


def test_write_preserves_edge_case_rows_and_colocates_equal_keys(spark, tmp_path):
    docs_df = make_edge_case_corpus(spark)
    written_df = ShardTable.numbered(4, 101).write(docs_df, f"{tmp_path}/shards")
    assert_same_rows(written_df.drop("slot", "shard"), docs_df.drop("slot", "shard"))
    assert written_df.select("doc_id", "slot", "shard").distinct().count() == len(
        {doc_id for doc_id, _ in EDGE_CASE_ROWS}
    )


def test_writing_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        ShardTable.numbered(4, 101)
        .write(make_corpus(spark, {}), f"{tmp_path}/shards")
        .collect()
        == []
    )


def test_assign_uses_broadcast_join_without_shuffle(spark):
    plan = get_physical_plan(ShardTable.numbered(4, 101).assign(spark.range(10), "id"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_sharded_documents(spark, data_dir):
    table, expected = ShardTable.numbered(64), []
    for doc_id, text in read_texts(data_dir).items():
        slot = (
            int.from_bytes(
                xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), 42), signed=True
            )
            % 65_537
        )
        expected.append(
            (doc_id, slot, table.shards[table.owners[slot]], zlib.crc32(text.encode()))
        )
    assert_same_rows(queries.sharded_documents(spark, data_dir), expected)
