"""Business summaries over Gold. Each is defined once and available as both a DataFrame and a SQL view."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmill.functions.calendar import WEEKDAY_NAME_SQL
from salesmill.operators import ranking
from salesmill.schema import STORED_TYPES, TOTAL_TYPE


class Measure(NamedTuple):
    """A SQL aggregate expression over Gold rows and its result type."""

    sql: str
    data_type: str


# Monetary sums are exact. Averages are doubles, because a decimal average would be limited to six decimal places.
MEASURES = {
    "transactions": Measure("count(*)", "bigint"),
    "customers": Measure("count(DISTINCT customer_id)", "bigint"),
    "priced_rows": Measure("count(sale_amount)", "bigint"),
    "total_quantity": Measure("sum(quantity)", "bigint"),
    "total_sales": Measure("sum(sale_amount)", TOTAL_TYPE),
    "total_cost": Measure("sum(cost_amount)", TOTAL_TYPE),
    "total_margin": Measure("sum(sale_margin)", TOTAL_TYPE),
    "avg_sale": Measure(
        "try_divide(double(sum(sale_amount)), count(sale_amount))", "double"
    ),
    "avg_margin": Measure(
        "try_divide(double(sum(sale_margin)), count(sale_margin))", "double"
    ),
    "avg_quantity": Measure("avg(quantity)", "double"),
    "avg_margin_pct": Measure("avg(double(sale_margin_pct))", "double"),
    "last_purchase": Measure("max(sale_date)", "date"),
    "weekday_name": Measure(WEEKDAY_NAME_SQL, "string"),
}


def _measure_expr(name: str) -> str:
    return f"CAST({MEASURES[name].sql} AS {MEASURES[name].data_type}) AS {name}"


def measures(*names: str) -> list[Column]:
    """Return the aggregate expressions for the named measures, for use in ``agg``."""
    return [F.expr(_measure_expr(name)) for name in names]


def total(amount: Column | str) -> Column:
    """Sum amounts or subtotals and cast the result to ``TOTAL_TYPE``."""
    return F.sum(amount).cast(TOTAL_TYPE)


@dataclass(frozen=True)
class Summary:
    """An aggregation over Gold, defined by its grouping keys and measures."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The DDL schema for a table that stores this summary."""
        key_fields = (f"{name} {STORED_TYPES[name]}" for name in self.keys)
        return ", ".join(
            [
                *key_fields,
                *(f"{name} {MEASURES[name].data_type}" for name in self.measures),
            ]
        )

    def of(self, gold: DataFrame) -> DataFrame:
        """Aggregate ``gold`` by the grouping keys. The result is unordered."""
        return gold.groupBy(*self.keys).agg(*measures(*self.measures))

    def ranked(self, gold: DataFrame, by: str = "total_sales") -> DataFrame:
        """Rank all summary rows in descending order of ``by``, breaking ties by key."""
        return ranking.ranked(self.of(gold), F.desc(by), *self.keys)

    def top(self, gold: DataFrame, n: int, by: str = "total_sales") -> DataFrame:
        """Return the top ``n`` summary rows in descending order of ``by``, breaking ties by key."""
        return ranking.top(self.of(gold), n, F.desc(by), *self.keys)

    def sql(self, source: str) -> str:
        """Return the SQL query for this summary over the table or view ``source``."""
        keys_sql = ", ".join(self.keys)
        measures_sql = ", ".join(map(_measure_expr, self.measures))
        return f"SELECT {keys_sql}, {measures_sql} FROM {source} GROUP BY {keys_sql}"


_ALL_MEASURES = (
    "transactions",
    "total_quantity",
    "total_sales",
    "total_cost",
    "total_margin",
    "avg_margin_pct",
    "avg_sale",
)

BY_MONTH = Summary(
    "sales_by_month",
    ("year", "month"),
    (
        "total_sales",
        "total_cost",
        "total_margin",
        "transactions",
        "avg_sale",
        "avg_margin_pct",
    ),
)
BY_CATEGORY = Summary("sales_by_category", ("category_name",), _ALL_MEASURES)
BY_BRANCH = Summary("sales_by_branch", ("branch",), _ALL_MEASURES)
BY_CUSTOMER = Summary(
    "sales_by_customer",
    ("customer_id", "customer_name", "customer_type"),
    (
        "transactions",
        "total_sales",
        "total_cost",
        "total_margin",
        "avg_margin_pct",
        "avg_sale",
        "last_purchase",
    ),
)
BY_LINE = Summary(
    "sales_by_line",
    ("line_name", "category_name"),
    ("transactions", "total_quantity", "total_sales", "total_margin", "avg_margin_pct"),
)
BY_SELLER = Summary(
    "sales_by_seller",
    ("seller_code",),
    (
        "transactions",
        "customers",
        "total_sales",
        "total_margin",
        "avg_margin_pct",
        "avg_sale",
    ),
)
BY_QUARTER = Summary(
    "sales_by_quarter",
    ("year", "quarter"),
    ("transactions", "total_sales", "total_margin", "avg_margin_pct", "avg_sale"),
)
BY_WEEKDAY = Summary(
    "sales_by_weekday",
    ("weekday",),
    ("weekday_name", "transactions", "total_sales", "avg_sale", "total_margin"),
)

VIEWS = (
    BY_MONTH,
    BY_CATEGORY,
    BY_BRANCH,
    BY_CUSTOMER,
    BY_LINE,
    BY_SELLER,
    BY_QUARTER,
    BY_WEEKDAY,
)

# All columns used in the views: the calendar, product, branch, seller and customer dimensions, then the measures.
VIEW_COLUMNS = (
    *("year", "month", "quarter", "weekday", "weekday_name"),
    *("category_name", "line_name"),
    *("branch", "seller_code", "customer_id", "customer_name", "customer_type"),
    *("transactions", "customers", *_ALL_MEASURES[1:], "last_purchase"),
)

BRANCH_CATEGORY_MART = Summary(
    "branch_category_mart", ("period_key", "branch", "category_name"), _ALL_MEASURES
)
