"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmill.operators import sketches
from salesmill.queries import summaries
from salesmill.sources.inputs import read_ledger
from tests.comparison import assert_same_rows


@pytest.fixture(params=["data_dir", "odd_dir", "many customers"])
def sales(spark, request):
    if request.param != "many customers":
        return read_ledger(spark, request.getfixturevalue(request.param))
    return spark.range(0, 200_000, 1, 7).selectExpr(
        """CASE WHEN id < 10 THEN NULL WHEN id % 200 = 10 THEN -1 WHEN id % 401 = 0 THEN -2
                WHEN id % 3 = 0 THEN -3 ELSE id END AS customer_id""",
        "if(id < 10, 'anonymous', string(id % 2)) AS seller_code",
        "if(id < 10, NULL, string(id % 2)) AS category_name",
        "if(id < 10, NULL, CAST(1e9 / (1 + id * 7919 % 200000) AS decimal(15,2))) AS sale_amount",
    )


def test_approx_customers_per_seller_is_within_five_percent(sales):
    exact_counts = sorted(
        sales.groupBy("seller_code")
        .agg(F.count("*"), F.count_distinct("customer_id"))
        .collect()
    )
    expected = [
        (seller, row_count, pytest.approx(customer_count, rel=0.05))
        for seller, row_count, customer_count in exact_counts
    ]
    assert sorted(sketches.approx_customers_per_seller(sales).collect()) == expected


def test_approx_quantiles_are_input_values_within_rank_tolerance(sales):
    amounts_by_category = dict(
        sales.groupBy("category_name")
        .agg(F.sort_array(F.collect_list("sale_amount")))
        .collect()
    )
    estimates = sketches.approx_ticket_quantiles(sales).collect()
    assert len(estimates) == len(amounts_by_category)
    for row in estimates:
        amounts = amounts_by_category[row.category_name]
        assert row.priced_rows == len(amounts)
        for name, quantile in sketches.QUANTILES.items():
            if not amounts:
                assert row[name] is None
                continue
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 0.002 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_approx_frequent_customers_includes_all_heavy_hitters_and_excludes_rare_customers(
    sales,
):
    exact_counts = Counter(
        row[0] for row in sales.select("customer_id").dropna().collect()
    )
    row_count = exact_counts.total()
    estimates = sketches.approx_frequent_customers(sales).collect()
    assert {
        customer
        for customer, count in exact_counts.items()
        if count >= 0.005 * row_count
    } <= {row[0] for row in estimates}
    for customer, estimate, identified_rows in estimates:
        assert identified_rows == row_count
        assert exact_counts[customer] >= 0.0025 * row_count
        assert estimate == pytest.approx(
            exact_counts[customer], abs=0.00125 * row_count
        )


def test_approx_frequent_customers_is_empty_when_all_customer_ids_are_null(sales):
    assert sketches.approx_frequent_customers(
        sales.filter("customer_id IS NULL")
    ).isEmpty()


@pytest.mark.parametrize(
    "name", ["customers_per_seller", "ticket_quantiles", "frequent_customers"]
)
def test_approx_queries_match_sketches_on_full_ledger(spark, data_dir, name):
    expected = getattr(sketches, f"approx_{name}")(
        read_ledger(spark, data_dir)
    ).collect()
    assert expected
    assert_same_rows(getattr(summaries, f"approx_{name}")(spark, data_dir), expected)
