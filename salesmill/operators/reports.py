"""Gold reports that require multi-step aggregation."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmill.operators.ranking import top_n_per_group
from salesmill.operators.summaries import BY_CUSTOMER, measures, total


class _Period(NamedTuple):
    """SQL expressions for a period's number, unique within its rollup level, and its label."""

    number: str
    label: str


_PERIODS = {
    "month": _Period("year * 12 + month", "format_string('%04d-%02d', year, month)"),
    "quarter": _Period(
        "year * 4 + quarter", "format_string('%04d-Q%d', year, quarter)"
    ),
    "year": _Period("year", "format_string('%04d', year)"),
    "all": _Period("0", "'all'"),
}


def calendar_rollup(gold: DataFrame) -> DataFrame:
    """Compute totals and distinct customer counts by month, quarter and year, plus a grand total.

    Each customer is counted only in their first active month of a period. This makes the distinct counts additive,
    so only the monthly aggregates are replicated per level, rather than the sales or customer rows.
    """
    count_columns = ("transactions", "priced_rows")
    total_columns = ("total_sales", "total_cost", "total_margin")
    sum_exprs = [
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
        *(total(name).alias(name) for name in total_columns),
    ]
    month_keys = ("year", "quarter", "month")
    customer_window = Window.partitionBy("customer_id").orderBy(*month_keys)
    period_numbers = {
        level: F.expr(period.number) for level, period in _PERIODS.items()
    }
    monthly_totals = (
        gold.groupBy(*month_keys, "customer_id")
        .agg(*measures(*count_columns, *total_columns))
        .withColumns(
            {
                f"opens_{level}": ~F.lag(n).over(customer_window).eqNullSafe(n)
                for level, n in period_numbers.items()
            }
        )
        .groupBy(*month_keys)
        .agg(
            *sum_exprs,
            *(
                F.expr(
                    f"count(customer_id) FILTER (WHERE opens_{level}) AS new_{level}"
                )
                for level in _PERIODS
            ),
        )
    )
    stack_args = ", ".join(
        f"'{level}', {period.label}, new_{level}" for level, period in _PERIODS.items()
    )
    default_grand_total = gold.sparkSession.sql(
        "SELECT 'all' AS level, 'all' AS period, 0L AS customers"
    )
    return (
        monthly_totals.selectExpr(
            f"stack({len(_PERIODS)}, {stack_args}) AS (level, period, customers)",
            *count_columns,
            *total_columns,
        )
        .unionByName(default_grand_total, allowMissingColumns=True)
        .groupBy("level", "period")
        .agg(*sum_exprs, F.sum("customers").alias("customers"))
        .withColumn("avg_sale", _ratio(F.col("total_sales"), F.col("priced_rows")))
        .select(
            "level", "period", "transactions", "customers", *total_columns, "avg_sale"
        )
    )


def top_customers_per_branch(gold: DataFrame, n: int = 5) -> DataFrame:
    """Return each branch's top ``n`` customers with a non-null ID, and their share of total branch sales.

    The branch subtotal is ranked as a separate row ahead of its customers, which avoids a second scan and a join.
    """
    customers = gold.groupBy("branch", "customer_id").agg(
        *measures("transactions", "total_sales")
    )
    with_totals = customers.groupingSets(
        [["branch", "customer_id"], ["branch"]], "branch", "customer_id"
    ).agg(
        (F.grouping("customer_id") == 1).alias("is_total"),
        F.sum("transactions").alias("transactions"),
        total("total_sales").alias("total_sales"),
    )
    order_by = (F.desc("is_total"), F.desc("total_sales"), "customer_id")
    top_rows = top_n_per_group(
        with_totals.filter("is_total OR customer_id IS NOT NULL"),
        "branch",
        n + 1,
        *order_by,
    )
    branch_sales = F.first("total_sales").over(
        Window.partitionBy("branch").orderBy("rank_no")
    )
    return (
        top_rows.withColumn("branch_share", _ratio(F.col("total_sales"), branch_sales))
        .filter("NOT is_total")
        .selectExpr(
            "branch",
            "rank_no - 1 AS rank_no",
            "customer_id",
            "transactions",
            "total_sales",
            "branch_share",
        )
    )


def branch_monthly_growth(gold: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year sales growth for each branch and calendar month."""
    branch_window = Window.partitionBy("branch").orderBy(
        F.expr("period_key DIV 100 * 12 + period_key % 100")
    )
    sales = F.col("total_sales")
    previous_month, previous_year = (
        F.max(sales).over(branch_window.rangeBetween(-offset, -offset))
        for offset in (1, 12)
    )
    monthly_sales = (
        gold.groupBy("branch", "period_key")
        .agg(*measures("total_sales"))
        .withColumns(
            {
                "previous_month_sales": previous_month,
                "previous_year_sales": previous_year,
            }
        )
    )
    previous_sales = {
        period: F.col(f"previous_{period}_sales") for period in ("month", "year")
    }
    growth_columns = {
        f"{period}_growth_pct": _ratio(100 * (sales - previous), previous)
        for period, previous in previous_sales.items()
    }
    return monthly_sales.withColumns(growth_columns)


def loss_making_products(gold: DataFrame) -> DataFrame:
    """Find products sold below cost, with their lost margin and worst sale. Returns do not count as losses.

    Grouping by loss amount first breaks ties without ordering by a struct, which would force a sort of all sales.
    """
    loss = F.when(
        (F.col("quantity") > 0) & (F.col("sale_margin") < 0), F.col("sale_margin")
    ).alias("loss")
    by_loss = gold.groupBy("product_code", loss).agg(
        *measures("transactions", "total_margin"), F.min("sale_id").alias("sale_id")
    )
    is_loss = F.col("loss").isNotNull()
    products = by_loss.groupBy("product_code").agg(
        F.sum("transactions").alias("transactions"),
        F.sum(F.when(is_loss, F.col("transactions"))).alias("loss_transactions"),
        total(F.when(is_loss, F.col("total_margin"))).alias("lost_margin"),
        total("total_margin").alias("total_margin"),
        F.min_by("sale_id", "loss").alias("worst_sale_id"),
    )
    return products.filter("loss_transactions > 0")


def customer_identity_conflicts(gold: DataFrame) -> DataFrame:
    """Find customer IDs that have more than one combination of name and type in the customer summary."""
    identities = BY_CUSTOMER.of(gold.filter("customer_id IS NOT NULL"))
    customers = identities.groupBy("customer_id").agg(
        F.count("*").alias("identities"),
        F.count_distinct("customer_name").alias("distinct_names"),
        F.count_distinct("customer_type").alias("distinct_types"),
        F.sum("transactions").alias("transactions"),
        total("total_sales").alias("total_sales"),
        F.max("transactions").alias("largest_identity_rows"),
    )
    return customers.filter("identities > 1")


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
