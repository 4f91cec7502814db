"""Tests that streaming jobs match their batch results across restarts and micro-batch replays."""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmill.ml.segments import DEFAULT_CENTRES, fit_scaler
from salesmill.operators.parsing import with_margins
from salesmill.plans.bronze import rejected_records
from salesmill.queries import layers_sql, streams_sql, summaries_sql
from salesmill.schema import BUSINESS_COLUMNS, SILVER_COLUMNS
from salesmill.sources import inputs
from salesmill.sources.csv_files import read_lines
from salesmill.sources.lake import Lake
from salesmill.streaming import layers, rows, totals
from salesmill.streaming.runner import append_to_table, run_available_now, state_on_disk
from tests import samples
from tests.comparison import assert_matches_sql, assert_same_rows

Job = Callable[[DataFrame, Lake], DataStreamWriter]


def split_by_hash(df: DataFrame, column: str) -> list[DataFrame]:
    return [
        df.filter(F.pmod(F.xxhash64(column), F.lit(2)) == bucket) for bucket in range(2)
    ]


def run_batches_with_replay(job: Job, lake: Lake, batches: list[DataFrame]) -> None:
    """Restart the job for each batch, then delete the last commit and rerun to simulate a crash before committing."""
    input_dir = lake.path("inbox")

    def run_job() -> None:
        with state_on_disk(lake.spark):
            run_available_now(
                job(
                    lake.spark.readStream.schema(batches[0].schema).parquet(input_dir),
                    lake,
                )
            )

    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        run_job()
    [commits_dir] = Path(lake.path("checkpoints")).glob("*/commits")
    for last_commit in commits_dir.glob(f"*{len(batches) - 1}*"):
        last_commit.unlink()
    run_job()


def test_bronze_loads_redelivered_file_only_once(spark, lake, odd_dir):
    records_df = inputs.read_csv_records(spark, odd_dir)
    run_batches_with_replay(
        layers.load_bronze,
        lake,
        [records_df.filter("file_name = 'plain.csv'"), records_df],
    )
    assert_matches_sql(
        lake.bronze.read().select("file_name", *BUSINESS_COLUMNS),
        layers_sql.BRONZE_FROM_CSV,
        odd_dir,
    )
    assert_matches_sql(
        rejected_records(lake).read().drop("delivery"),
        layers_sql.CSV_REJECTED_RECORDS,
        odd_dir,
    )


def test_bronze_loads_late_file_with_old_mtime(spark, lake, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, mtime in (("new", time.time()), ("old", 86_400)):
        csv_path = input_dir / f"{name}.csv"
        csv_path.write_text(
            f"{samples.csv_text(samples.HEADER)}\n{samples.make_csv_sale(branch=name)}\n",
            encoding="utf-8",
        )
        os.utime(csv_path, (mtime, mtime))
        run_available_now(
            layers.load_bronze(
                read_lines(inputs.create_file_stream_reader(spark), str(input_dir)),
                lake,
            )
        )
    assert_same_rows(lake.bronze.read().select("branch"), [("new",), ("old",)])


def test_stream_tables_reads_multiple_parquet_directories(spark, lake, tmp_path):
    names = ("raw_sales", "raw_sales_late")
    for name in names:
        samples.make_raw_df(spark, {"branch": name}).write.parquet(
            inputs.table_path(str(tmp_path), name)
        )
    run_available_now(
        append_to_table(
            inputs.stream_tables(spark, str(tmp_path), *names, files_per_batch=1),
            lake,
            "copy",
        )
    )
    assert_same_rows(lake.read("copy").select("branch"), [(name,) for name in names])


def test_silver_resolves_duplicate_keys_across_batches(spark, lake, odd_dir):
    run_batches_with_replay(
        layers.upsert_silver,
        lake,
        split_by_hash(inputs.raw_sales(spark, odd_dir), "row_id"),
    )
    assert_matches_sql(
        lake.silver.read().select(*SILVER_COLUMNS),
        layers_sql.SILVER_FROM_RAW_SALES,
        odd_dir,
    )


def test_monthly_sales_fill_nulls_and_drop_month_with_only_conflicting_rows(
    spark, lake
):
    completed, conflicting, unchanged = (
        {"sale_date": f"{month}/15/2024"} for month in (1, 2, 3)
    )
    first_batch_df = samples.make_raw_df(
        spark, completed | {"sale_amount": None}, conflicting, unchanged
    )
    run_batches_with_replay(
        layers.update_monthly_sales,
        lake,
        [
            first_batch_df,
            samples.make_raw_df(spark, completed, conflicting | {"sale_amount": "5"}),
        ],
    )
    monthly_df = (
        layers.get_monthly_sales_table(lake)
        .read()
        .selectExpr("month", "transactions", "int(total_sales)")
    )
    assert_same_rows(monthly_df, [(1, 1, 1200), (3, 1, 1200)])


def test_drop_duplicates_emits_each_distinct_row_once(spark, lake, odd_dir):
    raw_df = inputs.raw_sales(spark, odd_dir)
    run_batches_with_replay(
        rows.drop_duplicates,
        lake,
        [raw_df.filter("row_id < 50"), *split_by_hash(raw_df, "row_id")],
    )
    assert_matches_sql(
        lake.read(rows.DISTINCT_ROWS), streams_sql.DISTINCT_ROWS, odd_dir
    )
    assert (
        "RocksDB" in Path(lake.path("checkpoints/distinct_rows/offsets/0")).read_text()
    )


def test_load_quality_counts_out_of_order_rows(spark, lake, odd_dir, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    run_batches_with_replay(
        totals.monitor_load_quality,
        lake,
        split_by_hash(inputs.raw_sales(spark, odd_dir), "row_id"),
    )
    assert_matches_sql(
        lake.read(totals.LOAD_QUALITY), streams_sql.LOAD_QUALITY, odd_dir
    )


def test_daily_sales_include_late_arriving_rows(spark, lake, odd_dir):
    run_batches_with_replay(
        totals.update_daily_branch_sales,
        lake,
        split_by_hash(inputs.read_ledger(spark, odd_dir), "sale_id"),
    )
    assert_matches_sql(
        lake.read(totals.DAILY_BRANCH_SALES), streams_sql.DAILY_BRANCH_SALES, odd_dir
    )


def test_customer_totals_are_upserted(spark, lake, odd_dir):
    run_batches_with_replay(
        totals.upsert_customer_summary,
        lake,
        split_by_hash(inputs.read_ledger(spark, odd_dir), "sale_id"),
    )
    assert_matches_sql(
        totals.get_customer_summary_table(lake).read(),
        summaries_sql.SALES_BY_CUSTOMER,
        odd_dir,
    )


def test_batch_writes_only_affected_customers_and_replay_is_noop(spark, lake):
    batches = [
        samples.make_ledger_df(spark, *({"customer_id": n} for n in ids))
        for ids in (range(20), [3, 4], [4, 4, None])
    ]
    run_batches_with_replay(totals.upsert_customer_summary, lake, batches)
    table = totals.get_customer_summary_table(lake)
    assert_same_rows(
        table.versions.read().groupBy("version").count(), [(1, 20), (2, 2), (3, 2)]
    )
    expected = dict.fromkeys([*range(20), None], 1) | {3: 2, 4: 4}
    assert_same_rows(
        table.read().select("customer_id", "transactions"), expected.items()
    )


def test_checkpoint_reset_preserves_all_deliveries(spark, lake, tmp_path):
    for branch in ("first", "second"):
        delivery_df = samples.make_raw_df(spark, {"branch": branch})
        delivery_df.write.parquet(str(tmp_path / branch))
        run_available_now(
            layers.upsert_silver(
                spark.readStream.schema(delivery_df.schema).parquet(
                    str(tmp_path / branch)
                ),
                lake,
            )
        )
        Path(lake.path("checkpoints")).rename(
            tmp_path / f"checkpoints of the {branch} run"
        )
    for table in (lake.bronze, lake.silver):
        assert_same_rows(table.read().select("branch"), [("first",), ("second",)])


def test_new_rows_are_scored_once_with_scaler_fitted_on_historical_sales(
    spark, lake, odd_dir
):
    scaler = fit_scaler(with_margins(inputs.read_ledger(spark, odd_dir)))
    batches = split_by_hash(inputs.read_late_sales(spark, odd_dir), "row_id")
    run_batches_with_replay(
        lambda raw_df, lake: rows.score_segments(raw_df, lake, scaler, DEFAULT_CENTRES),
        lake,
        batches,
    )
    assert_matches_sql(
        lake.read(rows.SEGMENTED_SALES), streams_sql.LATE_SALES_SEGMENTS, odd_dir
    )
