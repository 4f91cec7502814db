"""Feature engineering, clustering and customer type prediction, using the typed sales ledger as Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmill.functions.literals import create_literal_df
from salesmill.ml import LABEL_COLUMN, encoding, forest, kmeans, segments, silhouette
from salesmill.ml.scaling import SCALED_COLUMNS, Scaler
from salesmill.ml.split import with_split
from salesmill.operators.parsing import as_gold, clean_raw
from salesmill.plans import models
from salesmill.plans.gold import build_from_bronze
from salesmill.session import checkpoint
from salesmill.sources.inputs import read_ledger, raw_sales, spread
from salesmill.sources.lake import Lake


def _build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_gold(read_ledger(spark, data_dir))


def _build_repartitioned_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_gold(spread(read_ledger(spark, data_dir), "sale_id"))


def _build_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.fit_scaler(_build_gold(spark, data_dir)).transform(
        _build_repartitioned_gold(spark, data_dir)
    )


def _assign_standard_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans.assign(
        segments.select_complete_features(_build_scaled_features(spark, data_dir)),
        segments.DEFAULT_CENTRES,
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the six numeric features of each sale."""
    gold_df = _build_gold(spark, data_dir)
    return Scaler.fit(gold_df).transform(gold_df).select("sale_id", *SCALED_COLUMNS)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each sale's customer type, branch and category as indicator arrays."""
    sales_df = read_ledger(spark, data_dir).select("sale_id", *encoding.ENCODED_FIELDS)
    return (
        encoding.Encoder(sales_df)
        .with_flag_lists(sales_df)
        .drop(*encoding.ENCODED_FIELDS)
    )


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's one-hot index and the number of indicator columns per field."""
    return encoding.encoding_report(read_ledger(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split labelled sales 80/20 into training and test sets, stratified by customer type."""
    return with_split(
        read_ledger(spark, data_dir).select("sale_id", LABEL_COLUMN).dropna()
    )


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale to a cluster using the best of ten K-Means fits with k=3."""
    return segments.segment(_build_scaled_features(spark, data_dir)).select(
        "sale_id", "cluster"
    )


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start K-Means from the default centroids to keep cluster IDs stable, and return the new centroids."""
    return segments.warm_start(
        _build_scaled_features(spark, data_dir), segments.DEFAULT_CENTRES
    )


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare K-Means fits for k=2 to k=6 to help choose the number of clusters."""
    return segments.sweep_k(_build_scaled_features(spark, data_dir))


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale to the nearest default centroid and return its cluster and distance."""
    return kmeans.assign(
        _build_scaled_features(spark, data_dir), segments.DEFAULT_CENTRES
    ).select("sale_id", "cluster", "distance")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each default cluster by unscaled amounts, quantity and most frequent customer type."""
    return segments.profile_clusters(
        kmeans.assign(_build_scaled_features(spark, data_dir), segments.DEFAULT_CENTRES)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers by mean sale amount, margin and quantity."""
    return segments.customer_segments(_build_gold(spark, data_dir))


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Euclidean silhouette score of the default clusters."""
    estimate = silhouette.estimate(_assign_standard_clusters(spark, data_dir))
    return create_literal_df(
        spark, [estimate._asdict()], "clustered_rows bigint, silhouette double"
    )


def silhouette_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score of each default cluster using squared Euclidean distance."""
    return silhouette.squared_by_cluster(_assign_standard_clusters(spark, data_dir))


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and return each sale's split and predicted customer type."""
    gold_df = with_split(_build_repartitioned_gold(spark, data_dir))
    return forest.predict(forest.train(gold_df), gold_df).select(
        "sale_id", LABEL_COLUMN, "split", "predicted_type"
    )


def forest_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the classifier's recall, precision and accuracy on the test set."""
    gold_df = with_split(_build_repartitioned_gold(spark, data_dir))
    return forest.evaluation(forest.train(gold_df), gold_df)


def forest_score_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the ledger, save and reload the model, and predict customer types for Gold built from raw sales."""
    lake = Lake.scratch(spark)
    models.store_classifier(
        lake, forest.train(with_split(_build_gold(spark, data_dir)))
    )
    sale_cols = (
        "sale_date",
        "customer_id",
        "branch",
        "seller_code",
        "product_code",
        "quantity",
        "sale_amount",
        LABEL_COLUMN,
    )
    new_gold_df = build_from_bronze(clean_raw(raw_sales(spark, data_dir))).select(
        *sale_cols, "sale_margin", "month", "weekday"
    )
    return forest.predict(models.load_classifier(lake), checkpoint(new_gold_df)).select(
        *sale_cols, "predicted_type"
    )


def sales_by_completed_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer type, imputing missing types with the model's predictions."""
    gold_df = _build_gold(spark, data_dir)
    return forest.sales_by_completed_type(forest.train(with_split(gold_df)), gold_df)


def ml_metrics_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ML stage and return the eight metrics it writes."""
    lake = Lake.scratch(spark)
    models.build(lake, _build_gold(spark, data_dir), id_column="sale_id")
    return lake.ml_metrics.read().drop("run_at")


def ml_scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its scaled features, cluster, predicted customer type and one-hot columns."""
    return models.scored_table(_build_repartitioned_gold(spark, data_dir))
