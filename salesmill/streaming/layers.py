"""Streaming writers for the Bronze, Silver and monthly summary tables.

Each micro-batch is ingested as a delivery identified by its stream and batch ID, so replays are detected. Key history
is stored in Bronze, not in streaming state: duplicates may arrive arbitrarily late, and no watermark drops rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmill.operators.summaries import BY_MONTH
from salesmill.plans import bronze, gold, medallion, silver
from salesmill.sources.csv_files import to_records
from salesmill.sources.inputs import spread
from salesmill.sources.lake import Lake, Table
from salesmill.streaming.runner import make_batch_name, for_each_batch


def load_bronze(stream_df: DataFrame, lake: Lake) -> DataStreamWriter:
    """Append incoming records to Bronze, quarantining those that cannot be loaded.

    ``stream_df`` holds raw rows, the records of whole CSV files, or the lines from ``csv_files.read_lines``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bronze.ingest_delivery(
            lake, *_prepare_delivery(lake, batch_df, "bronze", batch_id)
        )

    return for_each_batch(stream_df, lake, "bronze", process_batch)


def upsert_silver(stream_df: DataFrame, lake: Lake) -> DataStreamWriter:
    """Append incoming records to Bronze and recompute the affected keys in Silver."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver.merge_delivery(
            lake, *_prepare_delivery(lake, batch_df, "silver", batch_id)
        )

    return for_each_batch(stream_df, lake, "silver", process_batch)


def refresh_gold(stream_df: DataFrame, lake: Lake) -> DataStreamWriter:
    """Process incoming records through Bronze, Silver and Gold, which updates the published views."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        medallion.ingest(lake, *_prepare_delivery(lake, batch_df, "gold", batch_id))

    return for_each_batch(stream_df, lake, "gold", process_batch)


def get_monthly_sales_table(lake: Lake) -> Table:
    """Return the table maintained by ``update_monthly_sales``."""
    return lake.table(
        "monthly_sales", f"{BY_MONTH.schema}, period_key int", "period_key"
    )


def update_monthly_sales(stream_df: DataFrame, lake: Lake) -> DataStreamWriter:
    """Update Silver and re-aggregate the affected months, which retracts sales that have conflicting records.

    The first batch aggregates all months, in case the lake held sales before the stream started.
    """

    def aggregate_months(batch_id: int, months: list[int]) -> None:
        sales_df = (
            lake.silver.read() if batch_id == 0 else lake.silver.read_months(months)
        )
        totals_df = BY_MONTH.of(gold.build_from_silver(sales_df)).withColumn(
            "period_key", F.expr("year * 100 + month")
        )
        get_monthly_sales_table(lake).replace_partitions(
            totals_df, months, clustered=True
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver.merge_delivery(
            lake,
            *_prepare_delivery(lake, batch_df, "monthly_sales", batch_id),
            partial(aggregate_months, batch_id),
        )

    return for_each_batch(stream_df, lake, "monthly_sales", process_batch)


def _prepare_delivery(
    lake: Lake, batch_df: DataFrame, stream_name: str, batch_id: int
) -> tuple[DataFrame, str]:
    batch_name = make_batch_name(lake, stream_name, batch_id)
    if "row_id" in batch_df.columns:
        return spread(batch_df, "row_id"), batch_name
    records_df = (
        to_records(batch_df)
        if "line" in batch_df.columns
        else spread(batch_df, "file_name")
    )
    return bronze.exclude_loaded_files(lake, records_df, batch_name), batch_name
