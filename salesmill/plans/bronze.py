"""Bronze layer: all ingested rows as cleaned strings, partitioned by delivery and sale month.

Bronze holds the history from which any Silver key or month can be rebuilt. Each delivery is written to its own
partitions and is committed only once its commit record exists. That is written last and holds a content fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmill.operators.csv_records import ValidatedFiles
from salesmill.operators.lookup import Lookup
from salesmill.operators.parsing import clean_raw, with_sale_month
from salesmill.plans.stage import StageResult, build_if_needed
from salesmill.schema import BUSINESS_COLUMNS
from salesmill.session import run_concurrently
from salesmill.sources.lake import DeliveryPartitionedTable, Lake

INITIAL_DELIVERY = "initial"

# Partition value for rows whose date cannot be parsed.
UNDATED_PERIOD_KEY = 0

Source = Callable[[], DataFrame]


class DeliveryConflictError(ValueError):
    """Raised when a delivery name is reused with different content."""


def delivered_files(lake: Lake) -> DeliveryPartitionedTable:
    """Return the audit table with the header validation result of every CSV file received."""
    schema = "file_name string, header_fields int, missing_columns string, accepted boolean, delivery string"
    return lake.delivered_table("delivered_files", schema)


def rejected_records(lake: Lake) -> DeliveryPartitionedTable:
    """Return the quarantine table for CSV records that could not be loaded."""
    schema = "file_name string, record_no bigint, reason string, csv_text string, delivery string"
    return lake.delivered_table("rejected_records", schema)


def build(lake: Lake, read_source: Source) -> StageResult:
    """Ingest the source as the initial delivery. If Bronze already has rows, the source is not read."""

    def write() -> None:
        num_empty_deliveries = len(lake.deliveries())
        ingest_delivery(
            lake,
            read_source(),
            (
                f"{INITIAL_DELIVERY}-{num_empty_deliveries}"
                if num_empty_deliveries
                else INITIAL_DELIVERY
            ),
        )

    return build_if_needed(lake.bronze, write)


def ingest_delivery(
    lake: Lake, source: DataFrame, delivery: str, *, cleaned: bool = False
) -> bool:
    """Ingest CSV records, or rows with a ``row_id``, as ``delivery`` and return whether the delivery was new.

    Ingestion is idempotent. Reusing a delivery name with different content raises ``DeliveryConflictError``.
    Set ``cleaned`` for rows that are already cleaned, because a second pass would turn the string ``NA`` into null.
    """
    commit_record = lake.delivery(delivery)
    if (existing_commit := commit_record.read()) is not None:
        if existing_commit["fingerprint"] != _compute_fingerprint(source):
            raise DeliveryConflictError(
                f"The delivery {delivery} is stored already, with other content."
            )
        return False
    writes = []
    if "csv_text" in source.columns:
        files = ValidatedFiles(source)
        cleaned_rows = files.bronze_rows()
        writes.append(
            lambda: rejected_records(lake)
            .partition(delivery)
            .replace(files.rejected_records())
        )
        writes.append(
            lambda: delivered_files(lake).partition(delivery).replace(files.headers())
        )
    else:
        cleaned_rows = (source if cleaned else clean_raw(source)).withColumn(
            "file_name", F.lit(None).cast("string")
        )
    bronze_rows = (
        with_sale_month(cleaned_rows)
        .fillna(UNDATED_PERIOD_KEY, "period_key")
        .withColumn("loaded_at", F.current_timestamp())
    )
    writes.append(
        lambda: lake.bronze.partition(delivery).replace(bronze_rows, clustered=True)
    )
    *_, fingerprint = run_concurrently(
        source.sparkSession, *writes, lambda: _compute_fingerprint(source)
    )
    commit_record.write({"fingerprint": fingerprint})
    return True


def exclude_loaded_files(lake: Lake, records: DataFrame, delivery: str) -> DataFrame:
    """Drop CSV records from files already loaded by another delivery. Rejected files can be resubmitted."""
    if not lake.deliveries():
        return records
    loaded_files = (
        delivered_files(lake)
        .read()
        .filter(F.col("accepted") & (F.col("delivery") != delivery))
    )
    return Lookup(loaded_files.select("file_name").distinct(), ["file_name"]).join(
        records, "left_anti"
    )


def _compute_fingerprint(source: DataFrame) -> str:
    """Compute a fingerprint from the row count and sum of row hashes, independent of row order and load time."""
    content_columns = (
        ("record_no", "csv_text")
        if "csv_text" in source.columns
        else ("row_id", *BUSINESS_COLUMNS)
    )
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in content_columns)
    return source.selectExpr(
        f"concat_ws(':', count(*), sum(CAST(xxhash64({hash_args}) AS decimal(38))))"
    ).first()[0]
