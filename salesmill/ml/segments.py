"""Sales and customer segmentation by amount, margin and quantity."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmill.functions.literals import create_literal_df
from salesmill.ml import FEATURE_COLUMNS, kmeans, silhouette
from salesmill.ml.scaling import SCALED_COLUMNS, Scaler
from salesmill.operators.summaries import measures, total
from salesmill.session import checkpoint, run_concurrently

NUM_SEGMENTS = 3

# Ordinary, large and very large sales, in standard deviations of amount, margin and quantity.
DEFAULT_CENTRES = ((0, 0, 0), (2, 2, 2), (8, 8, 4))


def fit_scaler(gold_df: DataFrame) -> Scaler:
    """Fit a scaler on the three segmentation features."""
    return Scaler.fit(gold_df, {name: SCALED_COLUMNS[name] for name in FEATURE_COLUMNS})


def standardise_features(gold_df: DataFrame) -> DataFrame:
    """Add the three standardised features, using a scaler fitted on the same Gold rows."""
    return fit_scaler(gold_df).transform(gold_df)


def select_complete_features(scaled_df: DataFrame) -> DataFrame:
    """Select the feature columns and drop rows with any null feature."""
    return scaled_df.select(*FEATURE_COLUMNS).dropna()


@contextmanager
def cached_points(scaled_df: DataFrame) -> Iterator[DataFrame]:
    """Cache the result of ``select_complete_features`` for reuse. Blocks lost with an executor are recomputed."""
    points = select_complete_features(scaled_df).persist()
    try:
        yield points
    finally:
        points.unpersist()


def segment(scaled_df: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Fit ``k`` clusters to scaled rows, and add each row's ``cluster`` and ``distance``."""
    return kmeans.assign(
        scaled_df, kmeans.fit(select_complete_features(scaled_df), [k])[k].centres
    )


def customer_segments(gold_df: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster customers by mean amount, margin and quantity, returning one row per non-null ``customer_id``."""
    mean_columns = ("avg_sale", "avg_margin", "avg_quantity")
    customers_df = checkpoint(
        gold_df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(*measures(*mean_columns))
    )
    scaled_df = Scaler.fit(
        customers_df, dict(zip(FEATURE_COLUMNS, mean_columns))
    ).transform(customers_df)
    return segment(scaled_df, k).select("customer_id", *mean_columns, "cluster")


def warm_start(scaled_df: DataFrame, centres: ArrayLike) -> DataFrame:
    """Refit from existing centres and return one row per cluster with its new centre, size and cost."""
    fit = kmeans.refit(select_complete_features(scaled_df), centres)
    rows = [
        {
            "cluster": cluster,
            **dict(zip(FEATURE_COLUMNS, centre)),
            "row_count": int(size),
            "within_ss": within_ss,
        }
        for cluster, (centre, size, within_ss) in enumerate(
            zip(fit.centres, fit.sizes, fit.within_ss)
        )
    ]
    features_ddl = ", ".join(f"{name} double" for name in FEATURE_COLUMNS)
    return create_literal_df(
        scaled_df.sparkSession,
        rows,
        f"cluster int, {features_ddl}, row_count bigint, within_ss double",
    )


def sweep_k(scaled_df: DataFrame, k_values: Iterable[int] = range(2, 7)) -> DataFrame:
    """Return one row per ``k`` with the cost, smallest cluster size and silhouette score of its best fit."""
    with cached_points(scaled_df) as points:
        fits = kmeans.fit(points, k_values)
        scoring_jobs = (
            partial(silhouette.estimate, kmeans.assign(points, fit.centres))
            for fit in fits.values()
        )
        estimates = run_concurrently(scaled_df.sparkSession, *scoring_jobs)
    rows = [
        {
            "k": k,
            "within_ss": fit.cost,
            "smallest_cluster_rows": int(fit.sizes.min()) if len(fit.sizes) == k else 0,
            **estimate._asdict(),
        }
        for (k, fit), estimate in zip(fits.items(), estimates)
    ]
    schema = "k int, clustered_rows bigint, within_ss double, smallest_cluster_rows bigint, silhouette double"
    return create_literal_df(scaled_df.sparkSession, rows, schema)


def profile_clusters(clustered_df: DataFrame) -> DataFrame:
    """Summarise each cluster of Gold rows in original units, including its most frequent customer type."""
    features = {
        "avg_sale": "sale_amount",
        "avg_margin": "sale_margin",
        "avg_quantity": "quantity",
    }
    by_type_df = clustered_df.groupBy("cluster", "customer_type").agg(
        F.count("*").alias("type_rows"),
        *(F.sum(name).alias(f"{name}_sum") for name in features.values()),
        *(F.count(name).alias(f"{name}_rows") for name in features.values()),
    )
    mean_exprs = (
        f"try_divide(double(sum({name}_sum)), sum({name}_rows)) AS {alias}"
        for alias, name in features.items()
    )
    frequency_order = F.when(
        F.isnotnull("customer_type"), F.struct(-F.col("type_rows"), "customer_type")
    )
    return by_type_df.groupBy("cluster").agg(
        F.sum("type_rows").alias("row_count"),
        total("sale_amount_sum").alias("total_sales"),
        *map(F.expr, mean_exprs),
        F.min_by("customer_type", frequency_order).alias("top_customer_type"),
    )
