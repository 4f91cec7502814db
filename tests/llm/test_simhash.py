"""Tests for SimHash fingerprints, pigeonring edges and connected components, checked against all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from salesmill.llm import queries
from salesmill.llm.components import connected_components
from salesmill.llm.pigeonring import find_near_duplicate_edges
from salesmill.llm.simhash import find_near_duplicates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_doc_id,
    make_corpus,
    make_edge_case_corpus,
    get_physical_plan,
    generate_text,
    replace_words,
    read_texts,
)


def fingerprint(text: str) -> int:
    words = WORD_PATTERN.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def all_pairs_components(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def test_groups_near_duplicates_and_handles_edge_cases(spark):
    extra_texts = {
        100 + i: replace_words(generate_text(0, 400), i % 8, i) for i in range(60)
    } | {10: "Two WORDS"}
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in (EDGE_CASE_TEXTS | extra_texts).items()
    }
    rows = collect_by_doc_id(
        find_near_duplicates(make_edge_case_corpus(spark, extra_texts))
    )
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in rows.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in rows.items()
    } == all_pairs_components(fingerprints)
    assert [rows[doc_id].component_id for doc_id in (1, 2, 3, 6, 7)] == [1, 1, 1, 6, 6]


def test_empty_corpus_returns_no_groups(spark):
    assert find_near_duplicates(make_corpus(spark, {})).collect() == []


@pytest.mark.parametrize(
    "max_distance, bucket_rows", [(0, 1000), (2, 1000), (2, 20), (3, 60)]
)
def test_splitting_skewed_buckets_preserves_components(
    spark, max_distance, bucket_rows
):
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(500):
        parent = values[0] if rng.random() < 0.4 else rng.choice(values)
        values.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = dict(enumerate(set(values)))
    signed_fingerprints = np.array(list(fingerprints.values()), np.uint64).view(
        np.int64
    )
    nodes_df = spark.createDataFrame(
        pa.table({"node": list(fingerprints), "fingerprint": signed_fingerprints})
    )
    edges = find_near_duplicate_edges(nodes_df, max_distance, bucket_rows).collect()
    assert reference_connected_components(fingerprints, edges) == all_pairs_components(
        fingerprints, max_distance
    )


def test_fingerprint_bucketing_uses_no_join(spark):
    nodes_df = spark.range(100).selectExpr("id AS node", "xxhash64(id) AS fingerprint")
    assert not re.search(
        "Join|Cartesian",
        get_physical_plan(find_near_duplicate_edges(nodes_df, max_distance=2)),
    )


def test_connected_components_of_path_and_star_graphs_spanning_partitions(spark):
    nodes = random.Random(0).sample(range(-500, 500), 120)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], node) for node in nodes[51:]),
        (nodes[45], nodes[45]),
    ]
    edges_df = spark.createDataFrame(edges, "node bigint, root bigint").repartition(6)
    expected = {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
    assert sorted(
        connected_components(edges_df, links_per_task=10).collect()
    ) == sorted(expected.items())


def test_near_duplicate_groups(spark, data_dir):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in read_texts(data_dir).items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in all_pairs_components(fingerprints).items()
    ]
    assert sorted(queries.near_duplicate_groups(spark, data_dir).collect()) == sorted(
        expected
    )
