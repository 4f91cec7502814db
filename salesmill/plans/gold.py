"""Gold layer: sales with a valid date and no conflicts, enriched with calendar columns for analysis."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmill.operators.accounting import gold_report
from salesmill.operators.changes import gold_changes, get_affected_months
from salesmill.operators.duplicates import merge_consistent_sales
from salesmill.operators.parsing import (
    as_gold,
    parse_bronze,
    to_stored_types,
    with_calendar,
)
from salesmill.plans.stage import StageResult, build_if_needed
from salesmill.schema import BUSINESS_COLUMNS, MARGIN_COLUMNS
from salesmill.session import balance_scan_partitions
from salesmill.sources.lake import Lake

log = logging.getLogger(__name__)


def build_from_silver(silver: DataFrame) -> DataFrame:
    """Keep the Silver rows that have a date and no conflicts, and add the calendar columns."""
    return with_calendar(
        silver.filter("sale_date IS NOT NULL AND NOT has_contradiction").drop(
            "has_contradiction"
        )
    )


def build_from_bronze(bronze: DataFrame) -> DataFrame:
    """Build Gold rows directly from Bronze in a single shuffle, for jobs that do not need Silver."""
    return with_calendar(to_stored_types(merge_consistent_sales(parse_bronze(bronze))))


def build(lake: Lake, *, refresh: bool = False) -> StageResult:
    """Build Gold from the Silver table if Gold is empty or ``refresh`` is set.

    Both tables are partitioned by month, so no shuffle is needed.
    """

    def write() -> None:
        silver = lake.silver.read()
        log.info("gold: %s", gold_report(silver).first().asDict())
        lake.gold.replace(_add_processed_at(build_from_silver(silver)), clustered=True)

    with balance_scan_partitions(lake.spark):
        return build_if_needed(lake.gold, write, refresh=refresh)


def refresh_months(lake: Lake, months: Collection[int]) -> None:
    """Overwrite the given month partitions from Silver, or run a full build if Gold is empty.

    Partitions for months with no sales are cleared.
    """
    if not lake.gold.has_months():
        build(lake)
    elif months:
        with balance_scan_partitions(lake.spark):
            lake.gold.replace_partitions(
                _add_processed_at(build_from_silver(lake.silver.read_months(months))),
                months,
                clustered=True,
            )


def compute_pending_changes(lake: Lake, delivery: DataFrame) -> DataFrame:
    """Compute how a cleaned delivery would change Gold, before ingesting it. Reads only the affected months."""
    history = lake.bronze.read_months(get_affected_months(delivery))
    return gold_changes(
        history.select(*BUSINESS_COLUMNS), delivery.select(*BUSINESS_COLUMNS)
    )


def backfill(lake: Lake, ledger: DataFrame) -> None:
    """Overwrite Gold's history with typed sales from prior years. They were accepted as is, so are not deduplicated."""
    lake.gold_history.replace(
        _add_processed_at(to_stored_types(as_gold(ledger), MARGIN_COLUMNS))
    )


def _add_processed_at(gold: DataFrame) -> DataFrame:
    return gold.withColumn("processed_at", F.current_timestamp())
