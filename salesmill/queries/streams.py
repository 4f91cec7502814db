"""Streaming jobs that process all available input and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmill.ml.segments import DEFAULT_CENTRES, fit_scaler
from salesmill.operators.parsing import with_margins
from salesmill.schema import BUSINESS_COLUMNS
from salesmill.sources.inputs import read_ledger, stream_tables
from salesmill.sources.lake import Lake
from salesmill.streaming import layers, rows, totals
from salesmill.streaming.runner import run_available_now, state_on_disk


def stream_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load CSV files into Bronze, processing each file once."""
    lake = Lake.scratch(spark)
    run_available_now(
        layers.load_bronze(stream_tables(spark, data_dir, "sales_csv"), lake)
    )
    return lake.bronze.read().select("file_name", *BUSINESS_COLUMNS)


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly summary from a single stream of raw sales followed by late-arriving sales."""
    lake = Lake.scratch(spark)
    for source_tables in (["raw_sales"], ["raw_sales", "raw_sales_late"]):
        run_available_now(
            layers.update_monthly_sales(
                stream_tables(spark, data_dir, *source_tables), lake
            )
        )
    return layers.get_monthly_sales_table(lake).read().drop("period_key")


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw sales stream and drop exact duplicates."""
    lake = Lake.scratch(spark)
    with state_on_disk(spark):
        run_available_now(
            rows.drop_duplicates(stream_tables(spark, data_dir, "raw_sales"), lake)
        )
    return lake.read(rows.DISTINCT_ROWS)


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming raw rows and data quality issues per load date."""
    lake = Lake.scratch(spark)
    run_available_now(
        totals.monitor_load_quality(stream_tables(spark, data_dir, "raw_sales"), lake)
    )
    return lake.read(totals.LOAD_QUALITY)


def stream_daily_branch_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ledger stream by branch and sale date without dropping late-arriving records."""
    lake = Lake.scratch(spark)
    run_available_now(
        totals.update_daily_branch_sales(
            stream_tables(spark, data_dir, "sales_ledger"), lake
        )
    )
    return lake.read(totals.DAILY_BRANCH_SALES)


def stream_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert totals for each customer with new sales in the ledger stream."""
    lake = Lake.scratch(spark)
    with state_on_disk(spark):
        run_available_now(
            totals.upsert_customer_summary(
                stream_tables(spark, data_dir, "sales_ledger"), lake
            )
        )
    return totals.get_customer_summary_table(lake).read()


def stream_segment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each late-arriving sale to the nearest default centroid, using a scaler fitted on the ledger."""
    lake = Lake.scratch(spark)
    scaler = fit_scaler(with_margins(read_ledger(spark, data_dir)))
    run_available_now(
        rows.score_segments(
            stream_tables(spark, data_dir, "raw_sales_late"),
            lake,
            scaler,
            DEFAULT_CENTRES,
        )
    )
    return lake.read(rows.SEGMENTED_SALES)
