"""Tests for the customer-type classifier and the model stage, evaluated on held-out sales."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from salesmill.ml import FEATURE_COLUMNS
from salesmill.queries import layers_sql, models, models_sql
from salesmill.sources.inputs import read_ledger
from tests import brute_force
from tests.comparison import assert_matches_sql, assert_same_rows


def accuracy_gain_over_baseline(rows) -> float:
    """Return prediction accuracy minus the accuracy of the majority-class baseline."""
    num_correct = sum(row.customer_type == row.predicted_type for row in rows)
    return (
        num_correct - max(Counter(row.customer_type for row in rows).values())
    ) / len(rows)


@pytest.fixture(scope="module")
def predictions(spark, data_dir):
    return models.forest_predictions(spark, data_dir).collect()


def test_predicts_known_type_for_every_sale_and_beats_baseline_on_test_split(
    spark, data_dir, predictions
):
    assert_same_rows(
        [row[:2] for row in predictions],
        read_ledger(spark, data_dir).select("sale_id", "customer_type"),
    )
    assert {row.predicted_type for row in predictions} <= {
        row.customer_type for row in predictions
    } - {None}
    assert (
        accuracy_gain_over_baseline([row for row in predictions if row.split == "test"])
        > 0.2
    )


def test_evaluation_metrics_match_predictions(spark, data_dir, predictions):
    test_rows = [row for row in predictions if row.split == "test"]
    label_counts = Counter(
        row.customer_type for row in predictions if row.customer_type is not None
    )
    actual = Counter(row.customer_type for row in test_rows)
    predicted = Counter(row.predicted_type for row in test_rows)
    correct = Counter(
        row.customer_type
        for row in test_rows
        if row.customer_type == row.predicted_type
    )
    expected = [
        (
            label,
            count,
            actual[label],
            predicted[label],
            correct[label],
            correct[label] / actual[label],
        )
        + (
            correct[label] / predicted[label] if predicted[label] else None,
            correct.total() / len(test_rows),
        )
        for label, count in label_counts.items()
    ]
    assert_same_rows(models.forest_evaluation(spark, data_dir), expected)


def test_imputes_customer_type_only_for_unlabelled_sales(spark, data_dir, predictions):
    amounts = dict(
        read_ledger(spark, data_dir).select("sale_id", "sale_amount").collect()
    )
    summary_rows = models.sales_by_completed_type(spark, data_dir).collect()
    assert sum(row.known_rows + row.filled_rows for row in summary_rows) == len(amounts)
    for label, *totals in summary_rows:
        known_amounts = [
            amounts[row.sale_id] or 0
            for row in predictions
            if row.customer_type == label
        ]
        imputed_amounts = [
            amounts[row.sale_id] or 0
            for row in predictions
            if row[2:] == ("unlabelled", label)
        ]
        assert totals == [
            len(known_amounts),
            sum(known_amounts),
            len(imputed_amounts),
            sum(imputed_amounts),
        ]


def test_saved_model_beats_baseline_on_new_sales(spark, data_dir):
    scored_df = models.forest_score_new_sales(spark, data_dir)
    sales_df = scored_df.drop("predicted_type")
    assert_matches_sql(
        sales_df,
        f"SELECT {', '.join(sales_df.columns)} FROM ({layers_sql.GOLD_FROM_RAW_SALES})",
        data_dir,
    )
    rows = scored_df.collect()
    assert None not in {row.predicted_type for row in rows}
    assert (
        accuracy_gain_over_baseline(
            [row for row in rows if row.customer_type is not None]
        )
        > 0.15
    )


def test_metrics_match_scored_table(spark, data_dir):
    scored_df = models.ml_scored_table(spark, data_dir).checkpoint()
    assert_matches_sql(
        scored_df.select("sale_id", scored_df.colRegex("`.*_z`")),
        models_sql.SCALE_FEATURES,
        data_dir,
    )
    flag_exprs = [
        f"array({', '.join(name for name in scored_df.columns if name.startswith('branch_'))}) AS branch_flags"
    ]
    one_hot_sql = f"SELECT sale_id, branch_flags FROM ({models_sql.ONE_HOT_ENCODE})"
    assert_matches_sql(
        scored_df.selectExpr("sale_id", *flag_exprs), one_hot_sql, data_dir
    )

    clustered = np.array(
        scored_df.filter("cluster >= 0")
        .select(*FEATURE_COLUMNS, "cluster", "sale_amount")
        .collect(),
        dtype=float,
    )
    points = clustered[:, :3]
    labels = clustered[:, 3]
    amounts = clustered[:, 4]
    is_correct = (
        scored_df.filter("split = 'test'")
        .selectExpr("customer_type = predicted_type")
        .collect()
    )
    expected = {
        "Silhouette_Score": brute_force.silhouette(points, labels).mean(),
        "Accuracy": np.mean(is_correct),
        **{f"Cluster_{i}_Count": (labels == i).sum() for i in range(3)},
        **{f"Cluster_{i}_AvgVenta": amounts[labels == i].mean() for i in range(3)},
    }
    metrics = {
        row.metric: float(row.value)
        for row in models.ml_metrics_build(spark, data_dir).collect()
    }
    assert metrics == pytest.approx(expected, abs=0.01)
