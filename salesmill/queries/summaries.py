"""Business summaries, rankings and approximate aggregations, using the typed sales ledger as Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmill.operators import reports, sketches, summaries
from salesmill.operators.parsing import as_gold
from salesmill.operators.ranking import ranked
from salesmill.plans import views
from salesmill.sources.inputs import read_ledger, table_path
from salesmill.sources.lake import Lake


def _build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_gold(read_ledger(spark, data_dir))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, cost, margin and average ticket size."""
    return summaries.BY_MONTH.of(_build_gold(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, quantity, cost and margin per product category."""
    return summaries.BY_CATEGORY.of(_build_gold(spark, data_dir))


def sales_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, quantity, cost and margin per branch."""
    return summaries.BY_BRANCH.of(_build_gold(spark, data_dir))


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and last purchase date per customer; a customer with multiple names or types has multiple rows."""
    return summaries.BY_CUSTOMER.of(_build_gold(spark, data_dir))


def sales_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, quantity and margin per product line and category."""
    return summaries.BY_LINE.of(_build_gold(spark, data_dir))


def sales_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, margin and the exact distinct customer count per seller."""
    return summaries.BY_SELLER.of(_build_gold(spark, data_dir))


def sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, margin and average ticket size per calendar quarter."""
    return summaries.BY_QUARTER.of(_build_gold(spark, data_dir))


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per day of the week, with Spanish day names."""
    return summaries.BY_WEEKDAY.of(_build_gold(spark, data_dir))


def top_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 months by total sales."""
    return summaries.BY_MONTH.top(_build_gold(spark, data_dir), 10)


def top_categories_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 categories by total margin."""
    return summaries.BY_CATEGORY.top(_build_gold(spark, data_dir), 5, by="total_margin")


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by total sales."""
    return summaries.BY_CUSTOMER.top(_build_gold(spark, data_dir), 20)


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sellers by total sales."""
    return summaries.BY_SELLER.top(_build_gold(spark, data_dir), 10)


def branches_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all branches by total sales, descending."""
    return summaries.BY_BRANCH.ranked(_build_gold(spark, data_dir))


def weekdays_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of the week by total sales, descending."""
    return summaries.BY_WEEKDAY.ranked(_build_gold(spark, data_dir))


def lines_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all product lines by total sales, descending."""
    return summaries.BY_LINE.ranked(_build_gold(spark, data_dir))


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly summary in chronological order."""
    return ranked(
        summaries.BY_QUARTER.of(_build_gold(spark, data_dir)), "year", "quarter"
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales to month, quarter, year and grand total, with distinct customer counts at each level."""
    return reports.calendar_rollup(_build_gold(spark, data_dir))


def top_customers_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 customers per branch to show customer concentration."""
    return reports.top_customers_per_branch(_build_gold(spark, data_dir))


def branch_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year growth per branch."""
    return reports.branch_monthly_growth(_build_gold(spark, data_dir))


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products sold below cost and the resulting losses."""
    return reports.loss_making_products(_build_gold(spark, data_dir))


def customer_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers recorded with multiple names or types."""
    return reports.customer_identity_conflicts(_build_gold(spark, data_dir))


def branch_category_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard data mart, aggregated by month, branch and category."""
    mart = summaries.BRANCH_CATEGORY_MART
    return Lake.scratch(spark).store(mart.name, mart.of(_build_gold(spark, data_dir)))


def views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight views and return per-view totals to verify that no sales are dropped."""
    views.publish(
        spark, views.ledger_query(table_path(data_dir, "sales_ledger")), refresh=True
    )
    return views.totals(spark)


def views_in_spanish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight views under the Spanish names used by dashboards and return the union of their rows."""
    views.publish(
        spark, views.ledger_query(table_path(data_dir, "sales_ledger")), refresh=True
    )
    views.publish_in_spanish(spark)
    return views.spanish_rows(spark).select(
        "view_name", "column_names", *summaries.VIEW_COLUMNS
    )


def approx_customers_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count per seller without shuffling customer IDs."""
    return sketches.approx_customers_per_seller(read_ledger(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile sale amounts per category."""
    return sketches.approx_ticket_quantiles(read_ledger(spark, data_dir))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with at least 0.5% of the transactions that have a customer ID, without counting every customer."""
    return sketches.approx_frequent_customers(read_ledger(spark, data_dir))
