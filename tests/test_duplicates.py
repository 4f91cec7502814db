"""Tests for merging consistent duplicates and flagging conflicting ones."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmill.operators.accounting import silver_report, observe_silver_report
from salesmill.operators.changes import gold_changes
from salesmill.operators.duplicates import (
    classify_duplicates,
    conflict_details,
    duplicate_groups,
    resolve_duplicates,
)
from salesmill.operators.parsing import clean_raw, parse_bronze
from salesmill.queries.layers_sql import SILVER_FROM_RAW_SALES
from salesmill.schema import DETAIL_COLUMNS, SILVER_COLUMNS
from salesmill.sources.inputs import raw_sales
from tests import samples
from tests.comparison import assert_matches_sql, assert_same_rows

CASES = {
    "single": [{}],
    "respelled": [
        {},
        {
            "sale_date": "2024-3-4",
            "quantity": "2.0",
            "sale_amount": "1200",
            "branch": " NORTH ",
        },
    ],
    "gaps": [{"customer_name": None}, {"customer_type": "NA"}],
    "same gap": [{"customer_name": None}, {"customer_name": "null"}],
    "case": [{}, {}, {"customer_name": "Ana"}],
    "blank": [{}, {"customer_name": " "}],
    "zeros": [{}, {"customer_id": "007"}],
    "fractions": [{"quantity": "2.5"}, {"quantity": "2.25"}],
    "signed zero": [{"quantity": "0"}, {"quantity": "-0"}],
    "keyless": [
        {"quantity": "-"},
        {"quantity": "-"},
        {"sale_date": "soon", "branch": None},
    ],
}


@pytest.fixture
def bronze(spark):
    return clean_raw(
        samples.make_raw_df(
            spark,
            *(
                {"product_code": case, **row}
                for case, rows in CASES.items()
                for row in rows
            ),
        )
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_merges_consistent_duplicates_and_keeps_conflicting_rows(
    bronze, hashes_collide
):
    parsed_df = (
        parse_bronze(bronze).withColumn("key_hash", F.lit(1))
        if hashes_collide
        else parse_bronze(bronze)
    )
    assert_same_rows(
        resolve_duplicates(parsed_df).select(
            "product_code", "customer_name", "has_contradiction"
        ),
        [
            *(
                (case, "ANA", False)
                for case in ("single", "respelled", "gaps", "signed zero")
            ),
            *((case, "ANA", False) for case in ("zeros", "fractions") * 2),
            ("same gap", None, False),
            *(("case", name, True) for name in ("ANA", "ANA", "Ana")),
            *(("blank", name, True) for name in ("ANA", "")),
        ],
    )


def test_classifies_duplicate_keys(bronze):
    assert dict(
        duplicate_groups(parse_bronze(bronze))
        .select("product_code", "outcome")
        .collect()
    ) == {
        **dict.fromkeys(["respelled", "same gap", "signed zero"], "exact"),
        "gaps": "consolidated",
        **dict.fromkeys(["case", "blank"], "contradictory"),
    }


def test_aggregated_and_observed_reports_account_for_every_row(bronze):
    expected = [(21, 20, 1, 150.0, 25.0, 3, 3, 1, 1, 5, 14, 9)]
    assert_same_rows(silver_report(parse_bronze(bronze)), expected)
    classified_df, observation = observe_silver_report(
        classify_duplicates(parse_bronze(bronze))
    )
    classified_df.collect()
    assert_same_rows([observation.get.values()], expected)


def test_report_returns_zero_counts_for_empty_input(spark):
    assert_same_rows(
        silver_report(parse_bronze(samples.make_raw_df(spark))),
        [(0, 0, 0, None, None, 0, 0, 0, 0, 0, 0, 0)],
    )


def test_margins_are_merged_not_recomputed(spark):
    partial_df = samples.make_raw_df(
        spark, {"sale_amount": None}, {"cost_amount": None}
    )
    merged_df = resolve_duplicates(parse_bronze(partial_df)).select(
        "sale_amount", "cost_amount", "sale_margin", "unit_margin"
    )
    assert merged_df.collect() == [(1200, 900, None, 150)]


def test_loaded_at_is_compared_only_when_requested(spark):
    duplicates_df = parse_bronze(
        samples.make_raw_df(spark, {}, {"loaded_at": "2024-04-01 00:00:00"})
    )
    assert resolve_duplicates(duplicates_df).select("has_contradiction").collect() == [
        (False,)
    ]
    strict_df = resolve_duplicates(
        duplicates_df, compare=(*DETAIL_COLUMNS, "loaded_at")
    )
    assert strict_df.select("has_contradiction").collect() == [(True,), (True,)]


@pytest.mark.parametrize("rows_per_bucket", [20, 1_000_000])
def test_deduplication_of_skewed_data_is_independent_of_row_order(
    spark, odd_dir, monkeypatch, rows_per_bucket
):
    monkeypatch.setattr(
        "salesmill.operators.duplicates.ROWS_PER_BUCKET", rows_per_bucket
    )
    shuffled_df = (
        raw_sales(spark, odd_dir)
        .repartition(7, "customer_name")
        .sortWithinPartitions(F.desc("row_id"))
    )
    assert_matches_sql(
        resolve_duplicates(parse_bronze(clean_raw(shuffled_df))).select(
            *SILVER_COLUMNS
        ),
        SILVER_FROM_RAW_SALES,
        odd_dir,
    )


def test_hot_keys_are_salted_and_resolved_across_buckets(spark, monkeypatch):
    monkeypatch.setattr("salesmill.operators.duplicates.ROWS_PER_BUCKET", 20)
    consistent_rows = [{"product_code": "agreeing", "customer_name": None}] * 59 + [
        {"product_code": "agreeing"}
    ]
    conflicting_rows = [{"product_code": "disputed"}] * 59 + [
        {"product_code": "disputed", "customer_name": "EVA"}
    ]
    parsed_df = parse_bronze(
        samples.make_raw_df(
            spark,
            *consistent_rows,
            *conflicting_rows,
            *({"quantity": str(n)} for n in range(60)),
        )
    )
    assert (
        classify_duplicates(parsed_df)
        .groupBy("bucket")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 40
    )
    assert_same_rows(
        resolve_duplicates(parsed_df)
        .groupBy("product_code", "customer_name", "has_contradiction")
        .count(),
        [
            ("agreeing", "ANA", False, 1),
            ("disputed", "ANA", True, 59),
            ("disputed", "EVA", True, 1),
            ("P1", "ANA", False, 60),
        ],
    )


def test_conflict_details_compare_amounts_numerically_and_report_first_raw_value(spark):
    raw_df = samples.make_raw_df(
        spark,
        {"sale_amount": None},
        {},
        {"sale_amount": "1200"},
        {"sale_amount": "1e3"},
    )
    expected = [(1, "sale_amount", 2, "1,200.00", 2), (1, "sale_amount", 4, "1e3", 1)]
    assert_same_rows(conflict_details(raw_df), expected)


def test_late_arriving_rows_produce_inserts_updates_and_deletes(spark):
    history_rows = {
        "resent": {},
        "filled": {"sale_amount": None},
        "disputed": {},
        "unreadable": {"dept_code": None},
    }
    late_rows = {
        "resent": {},
        "filled": {},
        "disputed": {"line_name": "SAWS"},
        "unreadable": {"dept_code": "?"},
        "new": {},
    }
    history_df, late_df = (
        samples.make_raw_df(
            spark, *({"product_code": case, **row} for case, row in rows.items())
        )
        for rows in (history_rows, late_rows)
    )
    amount = Decimal("1200.00")
    assert_same_rows(
        gold_changes(history_df, late_df).select(
            "product_code", "change_type", "old_sale_amount", "new_sale_amount"
        ),
        [
            ("filled", "update", None, amount),
            ("disputed", "delete", amount, None),
            ("new", "insert", None, amount),
        ],
    )
