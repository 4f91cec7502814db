"""Tests for the medallion pipeline: end-to-end runs from CSV files, restarts and incremental deliveries."""

from __future__ import annotations

import logging
from contextlib import contextmanager
from pathlib import Path

import pytest
from salesmill.plans import bronze, gold
from salesmill.queries.layers_sql import SILVER_FROM_BOTH_DELIVERIES
from salesmill.sources.inputs import read_late_sales, raw_sales
from salesmill.sources.lake import Table
from tests import samples
from tests.comparison import assert_same_rows

JANUARY, FEBRUARY, MARCH = ({"sale_date": f"{month}/15/2024"} for month in (1, 2, 3))


def write_csv(path: Path, *sales: dict) -> str:
    path.parent.mkdir(exist_ok=True)
    records = [
        samples.csv_text(samples.HEADER),
        *(samples.make_csv_sale(**sale) for sale in sales),
    ]
    path.write_text("\n".join(records) + "\n", encoding="utf-8")
    return str(path)


def get_parquet_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def get_monthly_transactions(spark, view: str = "sales_by_month") -> dict[int, int]:
    return dict(spark.sql(f"SELECT month, transactions FROM {view}").collect())


def make_csv_delivery(spark, sales_by_file: dict[str, list[dict]]):
    header = samples.csv_text(samples.HEADER)
    records_by_file = {
        name: [header, *(samples.make_csv_sale(**sale) for sale in sales)]
        for name, sales in sales_by_file.items()
    }
    return samples.make_records_df(spark, records_by_file)


@contextmanager
def killed_after_writing(monkeypatch, path_prefix: str):
    """Simulate and expect a crash, with no cleanup, right after a table under ``path_prefix`` writes its files."""
    original_write = Table._write

    def write_then_exit(table: Table, *args, **kwargs) -> None:
        original_write(table, *args, **kwargs)
        if table.path.startswith(path_prefix):
            raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Table, "_write", write_then_exit)
        yield


@pytest.mark.parametrize("failing", ["bronze", "rejected_records", "delivered_files"])
def test_delivery_commits_only_after_all_tables_are_written(
    spark, lake, monkeypatch, failing
):
    source_df = make_csv_delivery(spark, {"good": [JANUARY]}).union(
        samples.make_records_df(spark, {"bad": ["x", "y"]})
    )
    tables = (lake.bronze, bronze.rejected_records(lake), bronze.delivered_files(lake))
    with killed_after_writing(monkeypatch, lake.path(failing)):
        bronze.build(lake, lambda: source_df)
    assert [table.read().count() for table in tables] == [0, 0, 0]
    assert bronze.build(lake, lambda: source_df) == ("bronze", "built", 1)

    with killed_after_writing(monkeypatch, lake.path(failing)):
        bronze.ingest_delivery(lake, source_df, "late")
    assert bronze.build(lake, lambda: source_df) == ("bronze", "reused", 1)
    assert [table.read().count() for table in tables] == [1, 1, 2]


def test_repeated_backfill_overwrites_existing_rows(spark, lake):
    for sales in ([{}, {"sale_date": "2021-01-01"}], [{}, {}, {}]):
        gold.backfill(lake, samples.make_ledger_df(spark, *sales))
    assert_same_rows(
        lake.gold_history.read().select("sale_id", "period_key"),
        [(n, 202303) for n in (1, 2, 3)],
    )
