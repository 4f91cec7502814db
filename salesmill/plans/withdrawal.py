"""Roll back an incorrectly delivered file across all layers."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import functions as F

from salesmill.plans import gold, silver
from salesmill.session import balance_scan_partitions
from salesmill.sources.lake import Lake, Table

log = logging.getLogger(__name__)

_PLAN_PATH = "withdrawal/plan"


def withdraw_file(
    lake: Lake, file_name: str, from_deliveries: Collection[str] | None = None
) -> list[int]:
    """Delete a file's rows from Bronze, rebuild the affected months of Silver and Gold, and return those months.

    The remaining rows of those months are staged before Bronze is modified, so an interrupted withdrawal loses no data:
    the next call completes it first. The file stays marked as received, so a watched directory will not reload it.
    It is removed from every delivery that contains it, unless ``from_deliveries`` limits the scope.
    """
    complete_pending_withdrawal(lake)
    is_withdrawn = F.col("file_name").eqNullSafe(file_name)
    if from_deliveries is not None:
        is_withdrawn &= F.col("delivery").isin(list(from_deliveries))
    affected_partitions = (
        lake.bronze.read()
        .filter(is_withdrawn)
        .agg(F.collect_set("delivery"), F.collect_set("period_key"))
    )
    deliveries, months = map(sorted, affected_partitions.first())
    if months:
        remaining_rows = lake.bronze.read_months(months).filter(
            F.col("delivery").isin(deliveries) & ~is_withdrawn
        )
        with balance_scan_partitions(lake.spark):
            _get_staging_table(lake).replace(remaining_rows)
        lake.record(_PLAN_PATH).write({"deliveries": deliveries, "months": months})
        complete_pending_withdrawal(lake)
    log.info("withdrew %s from %d months", file_name, len(months))
    return months


def complete_pending_withdrawal(lake: Lake) -> None:
    """Apply the pending withdrawal plan, if there is one."""
    if not (plan := lake.record(_PLAN_PATH).read()):
        return
    for delivery in plan["deliveries"]:
        remaining_rows = (
            _get_staging_table(lake).read().filter(F.col("delivery") == delivery)
        )
        with balance_scan_partitions(lake.spark):
            lake.bronze.partition(delivery).replace_partitions(
                remaining_rows, plan["months"], clustered=True
            )
    silver.rebuild_months(lake, plan["months"])
    gold.refresh_months(lake, plan["months"])
    lake.record(_PLAN_PATH).write({})
    _get_staging_table(lake).clear()


def _get_staging_table(lake: Lake) -> Table:
    return lake.table("withdrawal/remaining_rows", lake.bronze.schema)
