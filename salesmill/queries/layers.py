"""Jobs that ingest source data and build or update the medallion layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmill.functions.literals import create_literal_df
from salesmill.operators.csv_records import ValidatedFiles, validate_headers
from salesmill.operators.parsing import clean_raw
from salesmill.operators.summaries import BY_CUSTOMER, BY_MONTH
from salesmill.plans import bronze, exchange, gold, medallion, silver, views, withdrawal
from salesmill.schema import BUSINESS_COLUMNS, GOLD_COLUMNS, SILVER_COLUMNS
from salesmill.session import checkpoint, make_scratch_path
from salesmill.sources.database import Database
from salesmill.sources.inputs import (
    read_csv_records,
    read_late_sales,
    read_ledger,
    raw_sales,
    spread,
    table_path,
)
from salesmill.sources.lake import Lake


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers, models and views from the source CSV files and return the run summary."""
    settings = medallion.Settings(
        table_path(data_dir, "sales_csv"),
        make_scratch_path(spark, "lake"),
        source_format="records",
    )
    return medallion.run(spark, settings)


def medallion_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after Silver, rerun twice with additional source rows, and return both reruns' stage results."""
    lake = Lake.scratch(spark)
    raw_df = raw_sales(spark, data_dir)
    medallion.run_stages(lake, lambda: raw_df, last_stage="silver")
    lake.gold.clear()
    results = [
        {"run_no": run_no, **result._asdict()}
        for run_no in (2, 3)
        for result in medallion.run_stages(
            lake, lambda: raw_df.union(read_late_sales(spark, data_dir))
        )
    ]
    return create_literal_df(
        spark, results, "run_no int, stage string, action string, row_count bigint"
    )


def medallion_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw sales, ingest late-arriving sales, and return before and after row counts per layer and view."""
    lake = _build_lake_through_gold(raw_sales(spark, data_dir))

    def compute_totals() -> DataFrame:
        return medallion.layer_totals(lake).union(
            views.totals(spark).drop("transactions")
        )

    before_df = checkpoint(
        compute_totals().selectExpr("object_name", "row_count AS rows_before")
    )
    medallion.ingest(lake, read_late_sales(spark, data_dir), "late")
    return before_df.join(
        compute_totals().withColumnRenamed("row_count", "rows_after"), "object_name"
    )


def medallion_withdraw_file(
    spark: SparkSession, data_dir: str, file_name: str | None = None
) -> DataFrame:
    """Load the CSV files, roll back one (the largest by default), and compare layer totals before and after."""
    lake = _build_lake_through_gold(read_csv_records(spark, data_dir))
    if file_name is None:
        largest_file = (
            lake.bronze.read()
            .groupBy("file_name")
            .count()
            .orderBy(F.desc("count"), "file_name")
            .first()
        )
        file_name = largest_file and largest_file.file_name

    def compute_totals(suffix: str) -> DataFrame:
        return medallion.layer_totals(lake).toDF(
            "layer", f"rows_{suffix}", f"sales_{suffix}", f"margin_{suffix}"
        )

    before_df = checkpoint(compute_totals("before"))
    if file_name is not None:
        withdrawal.withdraw_file(lake, file_name)
    measure_cols = (
        f"{measure}_{suffix}"
        for measure in ("rows", "sales", "margin")
        for suffix in ("before", "after")
    )
    withdrawn_file_col = F.lit(file_name).cast("string").alias("withdrawn_file")
    return before_df.join(compute_totals("after"), "layer").select(
        "layer", withdrawn_file_col, *measure_cols
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each CSV header contains all business columns and report any that are missing."""
    return validate_headers(read_csv_records(spark, data_dir))


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the invalid CSV records with their rejection reasons."""
    return Lake.scratch(spark).store(
        "rejected_records",
        ValidatedFiles(read_csv_records(spark, data_dir)).rejected_records(),
    )


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source CSV files into Bronze and return the file name and business columns."""
    lake = Lake.scratch(spark)
    bronze.build(lake, lambda: read_csv_records(spark, data_dir))
    return lake.bronze.read().select("file_name", *BUSINESS_COLUMNS)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from raw sales and return it."""
    lake = Lake.scratch(spark)
    silver.build(lake, clean_raw(raw_sales(spark, data_dir)))
    return lake.silver.read().select(*SILVER_COLUMNS)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from raw sales, build Gold from the Silver table, and return Gold."""
    lake = Lake.scratch(spark)
    silver.build(lake, clean_raw(raw_sales(spark, data_dir)))
    gold.build(lake)
    return lake.gold.read().select(*GOLD_COLUMNS)


def silver_upsert_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw sales, upsert late-arriving sales into Silver, and return Silver."""
    lake = Lake.scratch(spark)
    bronze.build(lake, lambda: raw_sales(spark, data_dir))
    silver.build(lake)
    silver.merge_delivery(lake, read_late_sales(spark, data_dir), "late")
    return lake.silver.read().select(*SILVER_COLUMNS)


def gold_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that Gold replicas must apply for late-arriving sales."""
    lake = Lake.scratch(spark)
    bronze.build(lake, lambda: raw_sales(spark, data_dir))
    return gold.compute_pending_changes(
        lake, clean_raw(read_late_sales(spark, data_dir))
    )


def gold_refresh_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold, overwrite the months affected by late-arriving sales, and compare monthly totals before and after."""
    lake = _build_lake_through_gold(raw_sales(spark, data_dir))

    def compute_totals(suffix: str) -> DataFrame:
        agg_exprs = F.count("*").alias(f"rows_{suffix}"), F.sum("sale_amount").alias(
            f"sales_{suffix}"
        )
        return lake.gold.read().groupBy("period_key").agg(*agg_exprs)

    before_df = checkpoint(compute_totals("before"))
    is_refreshed = (
        F.col("period_key")
        .isin(medallion.ingest(lake, read_late_sales(spark, data_dir), "late"))
        .alias("touched")
    )
    comparison_df = before_df.join(
        compute_totals("after"), "period_key", "full"
    ).fillna(0, ["rows_before", "rows_after"])
    return comparison_df.select(
        "period_key",
        is_refreshed,
        "rows_before",
        "rows_after",
        "sales_before",
        "sales_after",
    )


def gold_backfill_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Gold history from the ledger, adding margin and calendar columns, and return it."""
    lake = Lake.scratch(spark)
    gold.backfill(lake, spread(read_ledger(spark, data_dir), "sale_id"))
    return lake.gold_history.read().select("sale_id", *GOLD_COLUMNS)


def raw_to_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw sales and aggregate by month without writing any layer."""
    return BY_MONTH.of(gold.build_from_bronze(clean_raw(raw_sales(spark, data_dir))))


def csv_to_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the CSV records and return the top 20 customers by sales without writing any layer."""
    return BY_CUSTOMER.top(
        gold.build_from_bronze(
            ValidatedFiles(read_csv_records(spark, data_dir)).bronze_rows()
        ),
        20,
    )


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table in the session's database with the ledger sales and read it back."""
    database = Database.from_settings(spark) or Database.embedded(spark)
    database.replace(
        "sales_ledger_copy",
        read_ledger(spark, data_dir).select("sale_id", *BUSINESS_COLUMNS),
    )
    return database.read("sales_ledger_copy", split_by="sale_id")


def database_export_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from raw sales, export them to the session's database, and summarise the four tables."""
    database = Database.from_settings(spark) or Database.embedded(spark)
    lake = Lake.scratch(spark)
    medallion.run_stages(lake, lambda: raw_sales(spark, data_dir))
    return exchange.export(lake, database)


def _build_lake_through_gold(source_df: DataFrame) -> Lake:
    lake = Lake.scratch(source_df.sparkSession)
    medallion.run_stages(lake, lambda: source_df, last_stage="gold")
    return lake
