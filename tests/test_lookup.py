"""Tests for many-to-one lookup joins, using either a broadcast or a shuffle that salts skewed keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmill.operators import lookup
from salesmill.operators.lookup import Lookup
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark):
    return spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 4000, 2).selectExpr("id AS key", "string(id) AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_dataframe_join(rows, table, how, either_join):
    assert_same_rows(
        Lookup(table, ["key"]).join(rows, how), rows.join(table, "key", how)
    )


def test_split_returns_all_matched_and_unmatched_rows(rows, table, either_join):
    matched_df, unmatched_df = Lookup(table, ["key"]).split(rows)
    assert_same_rows(matched_df, rows.join(table, "key", "left_semi"))
    assert_same_rows(unmatched_df, rows.join(table, "key", "left_anti"))


def test_string_length_counts_toward_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    assert Lookup(spark.range(2).selectExpr("id", "'x' AS text"), ["id"]).is_small
    assert not Lookup(
        spark.range(2).selectExpr("id", "repeat('x', 1000) AS text"), ["id"]
    ).is_small


def test_skewed_key_is_distributed_across_partitions(
    rows, table, set_conf, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SLICE", 10)
    set_conf("spark.sql.adaptive.enabled", False)
    joined_df = (
        Lookup(table, ["key"])
        .join(rows, "inner")
        .withColumn("task", F.spark_partition_id())
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.filter("key = 0").groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 1000
    assert max(partition_sizes) < 400
