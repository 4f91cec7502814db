"""Tests for K-Means clustering and silhouette scores against brute-force reference implementations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrame

from salesmill.ml import FEATURE_COLUMNS, kmeans, segments
from salesmill.operators.parsing import as_gold
from salesmill.queries import models
from salesmill.sources.inputs import read_ledger
from tests import brute_force, samples
from tests.comparison import assert_matches_sql, assert_same_rows


def to_numpy(df: DataFrame) -> np.ndarray:
    return np.array(df.collect(), dtype=float)


def standardise(values: np.ndarray) -> np.ndarray:
    return (values - np.nanmean(values, axis=0)) / np.nanstd(values, axis=0)


def load_sale_features(spark, input_dir: str) -> np.ndarray:
    sales_df = read_ledger(spark, input_dir).orderBy("sale_id")
    return standardise(
        to_numpy(
            sales_df.selectExpr("sale_amount", "sale_amount - cost_amount", "quantity")
        )
    )


def drop_nan_rows(points: np.ndarray) -> np.ndarray:
    return points[~np.isnan(points).any(axis=1)]


def points_to_df(spark, points: np.ndarray) -> DataFrame:
    schema = ", ".join(f"{name} double" for name in FEATURE_COLUMNS)
    return samples.make_df(
        spark, (dict(zip(FEATURE_COLUMNS, point)) for point in points.tolist()), schema
    ).checkpoint()


def assert_near_optimal_clustering(points: np.ndarray, labels: np.ndarray) -> None:
    assert np.array_equal(labels == -1, np.isnan(points).any(axis=1))
    points = drop_nan_rows(points)
    labels = labels[labels >= 0]
    assert set(labels) == {0, 1, 2}
    nearest_labels = brute_force.pairwise_distances(
        points, brute_force.cluster_means(points, labels)
    ).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.995
    best_labels = brute_force.best_kmeans_labels(points, 3)
    assert brute_force.within_ss(points, labels) <= 1.02 * brute_force.within_ss(
        points, best_labels
    )


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_sale_segments_are_near_optimal(spark, folder):
    labels = to_numpy(models.kmeans_segments(spark, folder).orderBy("sale_id"))[:, 1]
    assert_near_optimal_clustering(load_sale_features(spark, folder), labels)


def test_customer_segments_are_near_optimal(spark, folder):
    customers_df = models.customer_segments(spark, folder)
    means_sql = """SELECT customer_id, avg(sale_amount) AS avg_sale, avg(sale_amount - cost_amount) AS avg_margin,
                      avg(quantity) AS avg_quantity FROM sales_ledger WHERE customer_id NOTNULL GROUP BY ALL"""
    assert_matches_sql(customers_df.drop("cluster"), means_sql, folder)
    customer_matrix = to_numpy(customers_df)
    assert_near_optimal_clustering(
        standardise(customer_matrix[:, 1:4]), customer_matrix[:, 4]
    )


def test_k_sweep_is_near_optimal_for_every_k(spark, odd_dir):
    points = drop_nan_rows(load_sale_features(spark, odd_dir))
    fits = models.kmeans_k_sweep(spark, odd_dir).collect()
    assert [fit.k for fit in fits] == [2, 3, 4, 5, 6]
    assert fits == sorted(fits, key=lambda fit: -fit.within_ss)
    for fit in fits:
        best_labels = brute_force.best_kmeans_labels(points, fit.k, starts=100)
        assert fit.clustered_rows == len(points) and fit.smallest_cluster_rows >= 1
        assert fit.within_ss == pytest.approx(
            brute_force.within_ss(points, best_labels), rel=0.02
        )
        assert fit.silhouette == pytest.approx(
            brute_force.silhouette(points, best_labels).mean(), abs=0.03
        )


def test_k_sweep_is_near_optimal_on_sample_data(spark, data_dir, monkeypatch):
    fits_by_k, original_fit = {}, kmeans.fit
    monkeypatch.setattr(
        kmeans, "fit", lambda *args: fits_by_k.update(original_fit(*args)) or fits_by_k
    )
    points = drop_nan_rows(load_sale_features(spark, data_dir))
    for fit in models.kmeans_k_sweep(spark, data_dir).collect():
        assert fit.within_ss <= 1.1 * brute_force.within_ss(
            points, brute_force.best_kmeans_labels(points, fit.k, starts=10)
        )
        labels = brute_force.pairwise_distances(
            points, fits_by_k[fit.k].centres
        ).argmin(axis=1)
        assert fit.silhouette == pytest.approx(
            brute_force.silhouette(points, labels).mean(), abs=0.01
        )


def test_default_segment_silhouettes_match_brute_force(spark, folder):
    points = drop_nan_rows(load_sale_features(spark, folder))
    labels = brute_force.pairwise_distances(
        points, np.array(segments.DEFAULT_CENTRES)
    ).argmin(axis=1)
    exact_score = brute_force.silhouette(points, labels).mean()
    assert models.silhouette_estimate(spark, folder).collect() == [
        (len(points), pytest.approx(exact_score, abs=0.005))
    ]
    sq_dist_scores = brute_force.silhouette(points, labels, power=2)
    expected = [
        (int(n), int((labels == n).sum()), float(sq_dist_scores[labels == n].mean()))
        for n in np.unique(labels)
    ]
    assert_same_rows(models.silhouette_squared(spark, folder), expected)


def test_fit_runs_ten_distinct_initialisations_on_full_data_and_logs_non_convergence(
    spark, monkeypatch, caplog
):
    fits, original_lloyd = [], kmeans._lloyd
    monkeypatch.setattr(
        kmeans, "_lloyd", lambda *args: fits.extend(original_lloyd(*args)) or fits
    )
    best_fit = kmeans.fit(
        points_to_df(spark, np.random.default_rng(5).normal(size=(500, 3))),
        [3],
        max_iterations=1,
    )[3]
    assert len({fit.centres.tobytes() for fit in fits if fit.sizes.sum() == 500}) == 10
    assert best_fit.cost == pytest.approx(min(fit.cost for fit in fits))
    assert "had not settled after 1 iterations" in caplog.text


@pytest.mark.parametrize(
    ("quantities", "clusters"),
    [
        ([None], [-1]),
        ([5, 5, None], [0, 0, -1]),
        ([9, 1, 9], [1, 0, 1]),
        ([1, 2, 2, 10**9], [0, 1, 1, 2]),
    ],
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, quantities, clusters):
    gold_df = as_gold(
        samples.make_ledger_df(
            spark, *({"quantity": quantity} for quantity in quantities)
        )
    )
    assert [
        row.cluster
        for row in segments.segment(segments.standardise_features(gold_df)).collect()
    ] == clusters
