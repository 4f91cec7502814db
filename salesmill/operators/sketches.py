"""Approximate aggregations using mergeable sketches, whose shuffle size does not grow with customers or sales."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-task frequent-item sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 256


def approx_customers_per_seller(sales: DataFrame) -> DataFrame:
    """Return the exact transaction count and approximate distinct customer count for each seller."""
    return sales.groupBy("seller_code").agg(
        F.count("*").alias("transactions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", _REGISTER_BITS)).alias(
            "approx_customers"
        ),
    )


def approx_ticket_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of sale amounts per category. Each estimate is an observed value."""
    estimates = F.percentile_approx(
        "sale_amount", list(QUANTILES.values()), _RANK_ACCURACY
    )
    return sales.groupBy("category_name").agg(
        F.count("sale_amount").alias("priced_rows"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_frequent_customers(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all customers with at least ``min_share`` of the transactions that have a customer ID.

    Customers below half that threshold are never returned. The sketch overcounts by at most
    3.5 / ``max_items_tracked`` of all rows, which is kept below a quarter of ``min_share``.
    """
    max_items_tracked = math.ceil(16 / min_share)
    num_candidates = math.ceil(2 / min_share)
    partial_sketches = (
        sales.filter("customer_id IS NOT NULL")
        .select("customer_id")
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(
                f"approx_top_k_accumulate(customer_id, {max_items_tracked}) AS sketch"
            ),
            F.count("*").alias("row_count"),
        )
    )
    # Group by a constant, because approx_top_k_combine fails as a global aggregate on empty input.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("row_count").alias("identified_rows"),
    )
    candidates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {num_candidates})) AS (customer_id, approx_transactions)",
        "identified_rows",
    )
    return candidates.filter(
        F.col("approx_transactions") >= 0.75 * min_share * F.col("identified_rows")
    )
