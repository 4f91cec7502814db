"""Data skew tests: a duplicate group covering a third of the corpus is spread across tasks without losing rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmill.llm.sharding import ShardTable
from salesmill.llm.simhash import find_near_duplicates
from salesmill.llm.unit_dedup import find_duplicate_units

NUM_DUPLICATES = 10_000


@pytest.fixture
def docs(spark, set_conf) -> DataFrame:
    """Return a skewed corpus, simulating large data by disabling broadcast joins and targeting 16 KB partitions."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 64)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    text_expr = "md5(string(if(id % 3 = 0, 0, id))) AS text"
    return spark.range(3 * NUM_DUPLICATES, numPartitions=8).selectExpr(
        "id AS doc_id", text_expr
    )


def assert_not_skewed(
    df: DataFrame, expected_total: int, among: str = "spark_partition_id()"
) -> None:
    rows_per_task = [
        row["count"]
        for row in df.selectExpr(f"{among} AS task").groupBy("task").count().collect()
    ]
    assert (
        sum(rows_per_task) == expected_total and max(rows_per_task) < expected_total / 2
    )


def test_component_assignment_spreads_duplicates_across_tasks(docs):
    assert_not_skewed(
        find_near_duplicates(docs).checkpoint().filter("component_id = 0"),
        NUM_DUPLICATES,
    )


def test_line_dedup_spreads_duplicates_across_tasks(docs):
    assert_not_skewed(find_duplicate_units(docs), NUM_DUPLICATES - 1)


def test_shard_write_spreads_hot_key_across_tasks(docs, tmp_path):
    sharded_df = ShardTable.numbered(16).write(docs, f"{tmp_path}/shards", key="text")
    assert_not_skewed(
        sharded_df.filter("doc_id % 3 = 0"), NUM_DUPLICATES, among="input_file_name()"
    )
