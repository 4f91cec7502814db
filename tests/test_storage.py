"""Tests for lake tables, the shared directory and JDBC storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from salesmill.session import make_scratch_path, get_shared_dir
from salesmill.sources.database import JDBC_CONFIG_PREFIX, Database
from salesmill.sources.files import JsonStateFile
from salesmill.sources.upserts import UpsertTable
from tests import samples
from tests.comparison import assert_same_rows

FAKE_CLUSTER_SESSION = SimpleNamespace(
    conf={}, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
)


@pytest.fixture
def table(lake):
    return lake.table("numbers", "id bigint, part int", "part")


def numbers(spark, start, end):
    return spark.range(start, end).selectExpr("id", "int(id % 3) AS part")


def test_missing_empty_and_uncommitted_tables_have_no_rows(spark, table):
    assert not table.has_rows()
    assert table.read().dtypes == [("id", "bigint"), ("part", "int")]
    table.clear()
    assert table.exists() and not table.has_rows()
    table.replace(numbers(spark, 0, 3))
    assert table.has_rows()
    Path(table.completion.path).unlink()
    assert not table.has_rows() and table.read().count() == 0


def test_truncated_state_file_falls_back_to_backup(lake):
    state_file = lake.record("state")
    assert state_file.read() is None
    state_file.write({"step": 1})
    Path(state_file.path).write_text("")
    assert state_file.read() == {"step": 1}


def test_failed_write_leaves_no_rows(spark, table):
    failing_df = numbers(spark, 0, 100).filter(
        "id < 99 OR raise_error('made to fail') IS NULL"
    )
    with pytest.raises(PySparkException, match="made to fail"):
        table.replace(failing_df, clustered=True)
    assert table.read().count() == 0


def test_write_with_missing_column_preserves_existing_rows(spark, table):
    table.replace(numbers(spark, 0, 3))
    with pytest.raises(PySparkException, match="part"):
        table.replace(spark.range(9))
    assert table.read().count() == 3


def test_replace_partitions_preserves_files_in_other_partitions(spark, table):
    table.replace(numbers(spark, 0, 6))
    original_files = table.partition(0).read().inputFiles()
    table.replace_partitions(numbers(spark, 7, 8), [1, 2, 9])
    assert_same_rows(table.read(), [(0, 0), (3, 0), (7, 1)])
    assert table.partition(0).read().inputFiles() == original_files


def test_uncommitted_upsert_has_no_effect_and_versions_are_compacted(
    spark, lake, monkeypatch
):
    table = UpsertTable(lake, "latest", "id bigint, part int", ["part"])
    table.upsert(numbers(spark, 0, 3), "first")
    table.upsert(numbers(spark, 3, 5), "second")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(JsonStateFile, "write", lambda *_: 1 / 0)
        table.upsert(numbers(spark, 7, 9), "third")
    assert_same_rows(table.read().select("id"), [(3,), (4,), (2,)])
    table.upsert(numbers(spark, 7, 9), "third")
    assert_same_rows(table.read().select("id"), [(3,), (7,), (8,)])
    assert table.versions.read().count() == 3


def test_partition_rejects_path_traversal(lake):
    with pytest.raises(ValueError, match="delivery"):
        lake.bronze.partition("x/../../gold")


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    assert make_scratch_path(spark, "a").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert make_scratch_path(spark, "a") != make_scratch_path(spark, "a")


def test_cluster_session_rejects_local_dir_and_embedded_database():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(FAKE_CLUSTER_SESSION)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.embedded(FAKE_CLUSTER_SESSION)


def test_database_replace_overwrites_table_and_round_trips_values(spark):
    names = [None, "", " padded ", 'a "b"\n\N{HAMMER}', "é" * 40_000]
    sales_df = samples.make_ledger_df(
        spark, *({"customer_name": name, "unit_cost": None} for name in names)
    ).drop("posted_at")
    database = Database.embedded(spark)
    database.replace("sales", sales_df)
    database.replace("sales", sales_df)
    assert_same_rows(database.read("sales", split_by="sale_id"), sales_df)
    database.replace("sales", sales_df.limit(0))
    assert database.read("sales", split_by="sale_id").count() == 0


def test_database_reads_options_from_spark_conf_and_hides_password_in_repr(
    spark, set_conf
):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy test values.
    options = {"url": "jdbc:example://nowhere", "password": "not-a-secret"}
    for key, value in options.items():
        set_conf(JDBC_CONFIG_PREFIX + key, value)
    database = Database.from_settings(spark)
    assert database.options == options
    assert "not-a-secret" not in repr(database)
