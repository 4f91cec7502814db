"""Jobs for each step of cleaning, parsing and deduplicating raw sales, plus data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmill.operators import accounting, duplicates, quality
from salesmill.operators.parsing import (
    CONVERTED_COLUMNS,
    clean_raw,
    parse_bronze,
    parse_date_with_format,
    to_stored_types,
)
from salesmill.schema import BUSINESS_COLUMNS, MARGIN_COLUMNS, NUMBER_COLUMNS
from salesmill.sources.inputs import raw_sales
from salesmill.sources.lake import Lake


def _build_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_raw(raw_sales(spark, data_dir))


def clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value markers in the raw rows with null and trim all other values."""
    return _build_bronze(spark, data_dir).select("row_id", *BUSINESS_COLUMNS)


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's parsed date, its source format, and whether it could also be parsed as day-first."""
    parsed = parse_date_with_format(_build_bronze(spark, data_dir))
    return parsed.select("row_id", "sale_date", "date_format", "ambiguous")


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's quantity and four amounts as doubles. Non-numeric values become null."""
    return parse_bronze(_build_bronze(spark, data_dir)).select(
        "row_id", *NUMBER_COLUMNS
    )


def compute_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's unit and sale margins, as amounts and percentages."""
    return parse_bronze(_build_bronze(spark, data_dir)).select(
        "row_id", *MARGIN_COLUMNS
    )


def cast_storage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast IDs, numbers and margins to Silver's storage types. Values that do not fit become null."""
    return to_stored_types(parse_bronze(_build_bronze(spark, data_dir))).select(
        "row_id", *CONVERTED_COLUMNS
    )


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical cleaned rows, keeping the first along with its occurrence count."""
    return duplicates.drop_exact_duplicates(_build_bronze(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicated business key as exact, consolidated or contradictory."""
    return duplicates.duplicate_groups(parse_bronze(_build_bronze(spark, data_dir)))


def contradiction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the conflicting columns and values for each contradictory business key."""
    return duplicates.conflict_details(_build_bronze(spark, data_dir))


def silver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of metrics tracking raw rows through parsing and deduplication to Gold."""
    return accounting.silver_report(parse_bronze(_build_bronze(spark, data_dir)))


def gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the Silver row count and how many of those rows Gold excludes and keeps."""
    return accounting.gold_report(
        duplicates.resolve_duplicates(parse_bronze(_build_bronze(spark, data_dir)))
    )


def branch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue per branch, showing what reaches Gold and what is dropped."""
    return accounting.branch_reconciliation(
        parse_bronze(_build_bronze(spark, data_dir))
    )


def null_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that Silver drops for an incomplete key, keeping raw values so they can be repaired."""
    null_key_rows = quality.null_key_rows(raw_sales(spark, data_dir))
    return Lake.scratch(spark).store(
        "null_key_rows",
        null_key_rows.select("row_id", "missing_columns", *BUSINESS_COLUMNS),
    )


def storage_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that a database enforcing the declared column types would reject."""
    return quality.storage_limit_violations(_build_bronze(spark, data_dir))


def date_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats that each branch uses and how many of its dates are ambiguous."""
    return quality.date_format_report(_build_bronze(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each business column: null, empty, distinct and unparseable counts, and maximum length."""
    return quality.column_profile(_build_bronze(spark, data_dir))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent unparseable values per date or numeric column, so they can be fixed upstream."""
    return quality.unreadable_values(_build_bronze(spark, data_dir))
