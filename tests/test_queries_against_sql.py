"""Tests that each deterministic query returns the same rows as its DuckDB reference SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from operator import itemgetter

import pytest

from salesmill.queries import (
    cleaning,
    cleaning_sql,
    layers,
    layers_sql,
    models,
    models_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
)
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    layers.medallion_run: layers_sql.RUN_SUMMARY,
    layers.medallion_resume: layers_sql.RESUMED_STAGES,
    layers.medallion_ingest: layers_sql.TOTALS_BEFORE_AFTER_INGEST,
    layers.medallion_withdraw_file: layers_sql.TOTALS_BEFORE_AFTER_WITHDRAWAL,
    layers.csv_header_check: layers_sql.CSV_HEADER_CHECK,
    layers.csv_rejected_records: layers_sql.CSV_REJECTED_RECORDS,
    layers.bronze_load: layers_sql.BRONZE_FROM_CSV,
    layers.silver_build: layers_sql.SILVER_FROM_RAW_SALES,
    layers.gold_build: layers_sql.GOLD_FROM_RAW_SALES,
    layers.silver_upsert_late: layers_sql.SILVER_FROM_BOTH_DELIVERIES,
    layers.gold_late_changes: layers_sql.GOLD_LATE_CHANGES,
    layers.gold_refresh_months: layers_sql.GOLD_REFRESH_MONTHS,
    layers.gold_backfill_ledger: layers_sql.GOLD_FROM_LEDGER,
    layers.raw_to_monthly_sales: layers_sql.RAW_TO_MONTHLY_SALES,
    layers.csv_to_top_customers: layers_sql.CSV_TO_TOP_CUSTOMERS,
    layers.database_round_trip: layers_sql.LEDGER_SALES,
    layers.database_export_layers: layers_sql.EXPORTED_TABLES,
    cleaning.clean_cells: cleaning_sql.CLEAN_CELLS,
    cleaning.parse_sale_dates: cleaning_sql.PARSE_SALE_DATES,
    cleaning.parse_numbers: cleaning_sql.PARSE_NUMBERS,
    cleaning.compute_margins: cleaning_sql.COMPUTE_MARGINS,
    cleaning.cast_storage_types: cleaning_sql.CAST_STORAGE_TYPES,
    cleaning.drop_exact_duplicates: cleaning_sql.DROP_EXACT_DUPLICATES,
    cleaning.duplicate_groups: cleaning_sql.DUPLICATE_GROUPS,
    cleaning.contradiction_details: cleaning_sql.CONTRADICTION_DETAILS,
    cleaning.silver_report: cleaning_sql.SILVER_REPORT,
    cleaning.gold_report: cleaning_sql.GOLD_REPORT,
    cleaning.branch_reconciliation: cleaning_sql.BRANCH_RECONCILIATION,
    cleaning.null_key_quarantine: cleaning_sql.NULL_KEY_QUARANTINE,
    cleaning.storage_limit_violations: cleaning_sql.STORAGE_LIMIT_VIOLATIONS,
    cleaning.date_format_report: cleaning_sql.DATE_FORMAT_REPORT,
    cleaning.raw_column_profile: cleaning_sql.RAW_COLUMN_PROFILE,
    cleaning.unreadable_values: cleaning_sql.UNREADABLE_VALUES,
    summaries.sales_by_month: summaries_sql.SALES_BY_MONTH,
    summaries.sales_by_category: summaries_sql.SALES_BY_CATEGORY,
    summaries.sales_by_branch: summaries_sql.SALES_BY_BRANCH,
    summaries.sales_by_customer: summaries_sql.SALES_BY_CUSTOMER,
    summaries.sales_by_line: summaries_sql.SALES_BY_LINE,
    summaries.sales_by_seller: summaries_sql.SALES_BY_SELLER,
    summaries.sales_by_quarter: summaries_sql.SALES_BY_QUARTER,
    summaries.sales_by_weekday: summaries_sql.SALES_BY_WEEKDAY,
    summaries.top_months: summaries_sql.TOP_MONTHS,
    summaries.top_categories_by_margin: summaries_sql.TOP_CATEGORIES_BY_MARGIN,
    summaries.top_customers: summaries_sql.TOP_CUSTOMERS,
    summaries.top_sellers: summaries_sql.TOP_SELLERS,
    summaries.branches_ranked: summaries_sql.BRANCHES_RANKED,
    summaries.weekdays_ranked: summaries_sql.WEEKDAYS_RANKED,
    summaries.lines_ranked: summaries_sql.LINES_RANKED,
    summaries.quarterly_trend: summaries_sql.QUARTERLY_TREND,
    summaries.calendar_rollup: summaries_sql.CALENDAR_ROLLUP,
    summaries.top_customers_per_branch: summaries_sql.TOP_CUSTOMERS_PER_BRANCH,
    summaries.branch_monthly_growth: summaries_sql.BRANCH_MONTHLY_GROWTH,
    summaries.loss_making_products: summaries_sql.LOSS_MAKING_PRODUCTS,
    summaries.customer_identity_conflicts: summaries_sql.CUSTOMER_IDENTITY_CONFLICTS,
    summaries.branch_category_mart: summaries_sql.BRANCH_CATEGORY_MART,
    summaries.views_publish: summaries_sql.VIEW_TOTALS,
    summaries.views_in_spanish: summaries_sql.SPANISH_VIEW_ROWS,
    models.scale_features: models_sql.SCALE_FEATURES,
    models.one_hot_encode: models_sql.ONE_HOT_ENCODE,
    models.encoding_report: models_sql.ENCODING_REPORT,
    models.kmeans_warm_start: models_sql.KMEANS_WARM_START,
    models.assign_segments: models_sql.ASSIGN_SEGMENTS,
    models.segment_profile: models_sql.SEGMENT_PROFILE,
    models.silhouette_squared: models_sql.SILHOUETTE_SQUARED,
    streams.stream_bronze_load: layers_sql.BRONZE_FROM_CSV,
    streams.stream_monthly_sales: streams_sql.MONTHLY_SALES_FROM_BOTH_DELIVERIES,
    streams.stream_drop_duplicates: streams_sql.DISTINCT_ROWS,
    streams.stream_load_quality: streams_sql.LOAD_QUALITY,
    streams.stream_daily_branch_sales: streams_sql.DAILY_BRANCH_SALES,
    streams.stream_customer_summary: summaries_sql.SALES_BY_CUSTOMER,
    streams.stream_segment_scoring: streams_sql.LATE_SALES_SEGMENTS,
}


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons four at a time in separate sessions, as query planning dominates on small tables."""

    def compare(query, input_dir: str) -> None:
        assert_matches_sql(
            query(spark.newSession(), input_dir), REFERENCE_SQL[query], input_dir
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (query, fixture_name): pool.submit(
                compare, query, request.getfixturevalue(fixture_name)
            )
            for query, fixture_name in map(
                itemgetter("query", "tables"), selected_params
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
