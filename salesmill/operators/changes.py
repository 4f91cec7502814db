"""Change detection: the months, keys and Gold rows affected by an incremental batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmill.operators.duplicates import (
    HASHED_KEY,
    filter_by_key_hashes,
    merge_consistent_sales,
)
from salesmill.operators.lookup import Lookup
from salesmill.operators.parsing import (
    CONVERTED_COLUMNS,
    to_stored_types,
    with_calendar,
    filter_complete_keys,
)
from salesmill.schema import BUSINESS_KEY, DETAIL_COLUMNS, MARGIN_COLUMNS
from salesmill.session import checkpoint


def get_affected_months(batch_df: DataFrame) -> list[int]:
    """Collect the distinct months of Bronze rows with complete keys. The accepted years limit this to about 7,000."""
    months_df = (
        with_calendar(filter_complete_keys(batch_df), "period_key")
        .select("period_key")
        .distinct()
    )
    return sorted(row.period_key for row in months_df.collect())


def get_affected_keys(batch_df: DataFrame) -> Lookup:
    """Return the distinct key hashes of Bronze rows with complete keys.

    A hash collision is harmless: the unaffected key is reprocessed with the same result.
    """
    return Lookup(
        filter_complete_keys(batch_df).select("key_hash").distinct(), ["key_hash"]
    )


def gold_changes(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the Gold inserts, updates and deletes caused by adding the Bronze rows in ``batch_df`` to ``history_df``."""
    combined_df = history_df.withColumn("is_new", F.lit(False)).unionByName(
        batch_df.withColumn("is_new", F.lit(True))
    )
    affected_df = checkpoint(
        filter_by_key_hashes(combined_df, get_affected_keys(batch_df))
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        _gold_snapshot(affected_df.filter("NOT is_new"), "old")
        .join(_gold_snapshot(affected_df, "new"), list(HASHED_KEY), "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *BUSINESS_KEY,
            change_type.alias("change_type"),
            old.sale_amount.alias("old_sale_amount"),
            new.sale_amount.alias("new_sale_amount"),
            old.sale_margin.alias("old_sale_margin"),
            new.sale_margin.alias("new_sale_margin"),
        )
    )


def _gold_snapshot(parsed_df: DataFrame, struct_name: str) -> DataFrame:
    """Return each Gold row's unconverted key, with its other stored values in a struct named ``struct_name``."""
    non_key_columns = tuple(
        column for column in CONVERTED_COLUMNS if column not in BUSINESS_KEY
    )
    converted_df = to_stored_types(merge_consistent_sales(parsed_df), non_key_columns)
    return converted_df.select(
        *HASHED_KEY, F.struct(*DETAIL_COLUMNS, *MARGIN_COLUMNS).alias(struct_name)
    )
