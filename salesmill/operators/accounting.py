"""Reconciliation reports that count every input row as dropped, deduplicated, conflicting or loaded into Gold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from salesmill.functions.numbers import to_stored_type
from salesmill.operators.duplicates import aggregate_by_key
from salesmill.operators.summaries import total

# Per-row metrics. They are additive, so they can be re-aggregated from any grouping.
_ROW_METRICS = {
    "delivered": "1",
    "dated": "int(sale_date IS NOT NULL)",
    "unit_margin_sum": "unit_margin",
    "unit_margins": "int(unit_margin IS NOT NULL)",
    "percent_sum": "sale_margin_pct",
    "percents": "int(sale_margin_pct IS NOT NULL)",
}


def silver_report(parsed_df: DataFrame) -> DataFrame:
    """Return one row of parsing and deduplication metrics, computed in a single pass without building Silver."""
    grouped_df = aggregate_by_key(
        parsed_df,
        *(F.expr(f"sum({sql}) AS {name}") for name, sql in _ROW_METRICS.items()),
    )
    return grouped_df.withColumn("keys", F.lit(1)).agg(*_report_aggregates())


def observe_silver_report(classified_df: DataFrame) -> tuple[DataFrame, Observation]:
    """Observe the ``silver_report`` metrics on the output of ``classify_duplicates``. The first action collects them."""
    metrics_df = classified_df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _ROW_METRICS.items())
    )
    observation = Observation()
    return (
        metrics_df.selectExpr("*", "int(is_first) AS keys").observe(
            observation, *_report_aggregates()
        ),
        observation,
    )


def gold_report(silver_df: DataFrame) -> DataFrame:
    """Return one row with the Silver row count and the number of rows excluded from and kept in Gold."""
    gold_filter = "sale_date IS NOT NULL AND NOT has_contradiction"
    return silver_df.selectExpr(
        "count(*) AS silver_rows",
        f"count_if(NOT ({gold_filter})) AS excluded_rows",
        f"count_if({gold_filter}) AS kept_rows",
    )


def branch_reconciliation(parsed_df: DataFrame) -> DataFrame:
    """Return the row counts and revenue that reach Gold for each branch, with exclusions broken down by reason."""
    amount = to_stored_type("sale_amount", F.col("sale_amount"))
    row_count = F.col("row_count")
    is_resolved = F.col("is_settled")
    is_incomplete = _outcome_is("incomplete")
    has_conflict = _outcome_is("contradictory")
    grouped_df = aggregate_by_key(parsed_df, F.sum(amount).alias("delivered_sales"))
    return grouped_df.groupBy("branch").agg(
        F.sum(row_count).alias("raw_rows"),
        _sum_if(is_incomplete, row_count).alias("null_key_rows"),
        _sum_if(has_conflict, row_count).alias("contradictory_rows"),
        _sum_if(is_resolved, row_count - 1).alias("merged_away_rows"),
        F.count_if(is_resolved).alias("gold_rows"),
        total(F.when(is_incomplete, F.col("delivered_sales"))).alias("null_key_sales"),
        total(F.when(has_conflict, F.col("delivered_sales"))).alias(
            "contradictory_sales"
        ),
        total(F.when(is_resolved, amount)).alias("gold_sales"),
    )


def _report_aggregates() -> list[Column]:
    """Build the report aggregates. Each input row needs the row metrics, an ``outcome`` and a key count in ``keys``."""
    row_count = F.col("delivered")
    key_count = F.col("keys")
    conflicting_rows = _sum_if(_outcome_is("contradictory"), row_count)
    resolved_keys = _sum_if(
        ~F.col("outcome").isin("incomplete", "contradictory"), key_count
    )
    return [
        F.zeroifnull(F.sum(row_count)).alias("rows_in"),
        F.zeroifnull(F.sum("dated")).alias("valid_dates"),
        F.zeroifnull(F.sum(row_count) - F.sum("dated")).alias("invalid_dates"),
        F.try_divide(F.sum("unit_margin_sum"), F.sum("unit_margins")).alias(
            "mean_unit_margin"
        ),
        F.try_divide(F.sum("percent_sum"), F.sum("percents")).alias(
            "mean_sale_margin_pct"
        ),
        _sum_if(_outcome_is("incomplete"), row_count).alias("dropped_null_key"),
        _sum_if(_outcome_is("exact"), row_count - key_count).alias("exact_removed"),
        _sum_if(_outcome_is("consolidated"), key_count).alias("consolidated_keys"),
        _sum_if(_outcome_is("consolidated"), row_count - key_count).alias(
            "consolidated_removed"
        ),
        conflicting_rows.alias("contradictory_rows"),
        (resolved_keys + conflicting_rows).alias("silver_rows"),
        resolved_keys.alias("gold_rows"),
    ]


def _outcome_is(outcome: str) -> Column:
    return F.col("outcome") == outcome


def _sum_if(condition: Column, count: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, count)))
