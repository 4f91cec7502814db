"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest

from salesmill.operators.duplicates import resolve_duplicates
from salesmill.operators.parsing import clean_raw, parse_bronze
from salesmill.queries import cleaning, layers, summaries
from salesmill.sources import inputs


@pytest.fixture
def plan_of(spark, data_dir, capsys, monkeypatch):
    """Return a function that captures a query's physical plan, skipping input repartitioning as for large inputs."""
    monkeypatch.setattr(inputs, "spread", lambda df, *cols: df)

    def explain(query) -> str:
        query(spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (cleaning.cast_storage_types, 0),
        (cleaning.storage_limit_violations, 0),
        (cleaning.duplicate_groups, 1),
        (cleaning.branch_reconciliation, 2),
        (layers.raw_to_monthly_sales, 2),
        (summaries.sales_by_customer, 1),
        (summaries.top_customers, 1),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs_or_joins(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Join|Cartesian", plan)


def test_plan_uses_partial_aggregation_and_does_not_inline_parsing_into_filters(
    plan_of,
):
    plan = plan_of(layers.raw_to_monthly_sales)
    assert "partial_max(customer_name" in plan
    assert "Window" not in plan
    assert not re.search("Filter .*RLIKE", plan)


def test_silver_plan_has_one_scan_one_shuffle_and_no_checkpoint_with_broadcast_disabled(
    plan_of, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(
        lambda spark, input_dir: resolve_duplicates(
            parse_bronze(clean_raw(inputs.raw_sales(spark, input_dir)))
        )
    )
    assert plan.count("FileScan") == plan.count("Exchange") == plan.count("Sort [") == 1
    assert not re.search("Join|ExistingRDD", plan)


def test_building_plan_does_not_modify_spark_conf(spark, plan_of, set_conf):
    set_conf("spark.sql.codegen.hugeMethodLimit", 65535)
    original_conf = spark.conf.getAll
    plan_of(layers.raw_to_monthly_sales)
    assert spark.conf.getAll == original_conf


def test_summary_scan_prunes_unused_columns(plan_of):
    plan = plan_of(summaries.sales_by_weekday)
    assert re.search(
        r"FileScan parquet \[sale_date#\d+,sale_amount#\d+,cost_amount#\d+\]", plan
    )


@pytest.mark.parametrize(
    "query", [summaries.top_customers_per_branch, cleaning.unreadable_values]
)
def test_top_n_per_group_applies_limit_before_shuffle(plan_of, query):
    assert re.search("WindowGroupLimit .*Partial", plan_of(query))
