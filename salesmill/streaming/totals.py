"""Streaming aggregations written to tables. None uses a watermark, because late-arriving sales must always count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmill.operators.parsing import with_margins
from salesmill.operators.quality import load_quality
from salesmill.operators.summaries import BY_CUSTOMER, measures
from salesmill.sources.lake import Lake
from salesmill.sources.upserts import UpsertTable
from salesmill.streaming.runner import (
    make_batch_name,
    for_each_batch,
    overwrite_table_each_batch,
)

LOAD_QUALITY = "load_quality"
DAILY_BRANCH_SALES = "daily_branch_sales"
CUSTOMER_SUMMARY = "customer_summary"


def monitor_load_quality(raw_df: DataFrame, lake: Lake) -> DataStreamWriter:
    """Maintain raw row counts and data quality metrics per load date in the ``LOAD_QUALITY`` table."""
    return overwrite_table_each_batch(load_quality(raw_df), lake, LOAD_QUALITY)


def update_daily_branch_sales(sales: DataFrame, lake: Lake) -> DataStreamWriter:
    """Maintain totals of typed sales per sale date and branch in the ``DAILY_BRANCH_SALES`` table."""
    last_posted_date = F.max("posted_at").cast("date").alias("last_posted_date")
    totals_df = (
        with_margins(sales)
        .groupBy("sale_date", "branch")
        .agg(*measures("transactions", "total_sales", "total_margin"), last_posted_date)
    )
    return overwrite_table_each_batch(totals_df, lake, DAILY_BRANCH_SALES)


def get_customer_summary_table(lake: Lake) -> UpsertTable:
    """Return the table maintained by ``upsert_customer_summary``."""
    return UpsertTable(lake, CUSTOMER_SUMMARY, BY_CUSTOMER.schema, BY_CUSTOMER.keys)


def upsert_customer_summary(sales: DataFrame, lake: Lake) -> DataStreamWriter:
    """Maintain the customer summary of typed sales, upserting only the customers changed by each micro-batch.

    Start the stream within ``state_on_disk``.
    """

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        get_customer_summary_table(lake).upsert(
            updates_df, make_batch_name(lake, CUSTOMER_SUMMARY, batch_id)
        )

    return for_each_batch(
        BY_CUSTOMER.of(with_margins(sales)),
        lake,
        CUSTOMER_SUMMARY,
        process_batch,
        mode="update",
    )
