"""DuckDB SQL queries that produce exactly the same results as ``queries.summaries``."""

from __future__ import annotations

from salesmill.queries.rules_sql import LEDGER_AS_GOLD

_COUNT = "count(*) AS transactions"
_CUSTOMERS = "count(DISTINCT customer_id) AS customers"
_QUANTITY = "sum(quantity)::BIGINT AS total_quantity"
_SALES = "sum(sale_amount) AS total_sales"
_COST = "sum(cost_amount) AS total_cost"
_MARGIN = "sum(sale_margin) AS total_margin"
_AVG_SALE = "avg(sale_amount) AS avg_sale"
_AVG_MARGIN_PCT = "avg(sale_margin_pct) AS avg_margin_pct"
_ALL_MEASURES = f"{_COUNT}, {_QUANTITY}, {_SALES}, {_COST}, {_MARGIN}, {_AVG_MARGIN_PCT}, {_AVG_SALE}"
_DAY_NAME = "['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][weekday + 1] AS weekday_name"

_VIEW_COLUMNS = {
    "month": f"year, month, {_SALES}, {_COST}, {_MARGIN}, {_COUNT}, {_AVG_SALE}, {_AVG_MARGIN_PCT}",
    "category": f"category_name, {_ALL_MEASURES}",
    "branch": f"branch, {_ALL_MEASURES}",
    "customer": f"""customer_id, customer_name, customer_type, {_COUNT}, {_SALES}, {_COST}, {_MARGIN}, {_AVG_MARGIN_PCT},
                    {_AVG_SALE}, max(sale_date) AS last_purchase""",
    "line": f"line_name, category_name, {_COUNT}, {_QUANTITY}, {_SALES}, {_MARGIN}, {_AVG_MARGIN_PCT}",
    "seller": f"seller_code, {_COUNT}, {_CUSTOMERS}, {_SALES}, {_MARGIN}, {_AVG_MARGIN_PCT}, {_AVG_SALE}",
    "quarter": f"year, quarter, {_COUNT}, {_SALES}, {_MARGIN}, {_AVG_MARGIN_PCT}, {_AVG_SALE}",
    "weekday": f"weekday, {_DAY_NAME}, {_COUNT}, {_SALES}, {_AVG_SALE}, {_MARGIN}",
}

# The eight summary queries over the gold table, keyed by dimension.
GOLD_SUMMARIES = {
    dimension: f"SELECT {columns} FROM gold GROUP BY ALL"
    for dimension, columns in _VIEW_COLUMNS.items()
}


def ranking_sql(
    dimension: str,
    tie_breakers: str,
    limit: int | str = "ALL",
    by: str = "total_sales DESC NULLS LAST",
) -> str:
    """Build a query that ranks a gold summary by ``by``, then by the ``tie_breakers`` columns with nulls first."""
    order_by = ", ".join(
        [by, *(f"{name} NULLS FIRST" for name in tie_breakers.split())]
    )
    return f"""SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS rank_no, *
               FROM ({GOLD_SUMMARIES[dimension]}) ORDER BY rank_no LIMIT {limit}"""


TOP_CUSTOMERS_FROM_GOLD = ranking_sql(
    "customer", "customer_id customer_name customer_type", 20
)

SALES_BY_MONTH = f"{LEDGER_AS_GOLD} {GOLD_SUMMARIES['month']}"
SALES_BY_CATEGORY = f"{LEDGER_AS_GOLD} {GOLD_SUMMARIES['category']}"
SALES_BY_BRANCH = f"{LEDGER_AS_GOLD} {GOLD_SUMMARIES['branch']}"
SALES_BY_CUSTOMER = f"{LEDGER_AS_GOLD} {GOLD_SUMMARIES['customer']}"
SALES_BY_LINE = f"{LEDGER_AS_GOLD} {GOLD_SUMMARIES['line']}"
SALES_BY_SELLER = f"{LEDGER_AS_GOLD} {GOLD_SUMMARIES['seller']}"
SALES_BY_QUARTER = f"{LEDGER_AS_GOLD} {GOLD_SUMMARIES['quarter']}"
SALES_BY_WEEKDAY = f"{LEDGER_AS_GOLD} {GOLD_SUMMARIES['weekday']}"

TOP_MONTHS = f"{LEDGER_AS_GOLD} {ranking_sql('month', 'year month', 10)}"
TOP_CATEGORIES_BY_MARGIN = f"{LEDGER_AS_GOLD} {ranking_sql('category', 'category_name', 5, 'total_margin DESC NULLS LAST')}"
TOP_CUSTOMERS = f"{LEDGER_AS_GOLD} {TOP_CUSTOMERS_FROM_GOLD}"
TOP_SELLERS = f"{LEDGER_AS_GOLD} {ranking_sql('seller', 'seller_code', 10)}"
BRANCHES_RANKED = f"{LEDGER_AS_GOLD} {ranking_sql('branch', 'branch')}"
WEEKDAYS_RANKED = f"{LEDGER_AS_GOLD} {ranking_sql('weekday', 'weekday')}"
LINES_RANKED = f"{LEDGER_AS_GOLD} {ranking_sql('line', 'line_name category_name')}"
QUARTERLY_TREND = f"{LEDGER_AS_GOLD} {ranking_sql('quarter', 'quarter', by='year')}"

BRANCH_CATEGORY_MART = f"{LEDGER_AS_GOLD} SELECT period_key, branch, category_name, {_ALL_MEASURES} FROM gold GROUP BY ALL"

VIEW_TOTALS = LEDGER_AS_GOLD + " UNION ALL ".join(
    f"""SELECT 'sales_by_{dimension}' AS view_name, (SELECT count(*) FROM ({summary_sql})) AS row_count,
               {_COUNT}, {_SALES}, {_MARGIN} FROM gold"""
    for dimension, summary_sql in GOLD_SUMMARIES.items()
)

_SPANISH_TOTALS = "Num_Transacciones,Total_Cantidad,Total_Ventas,Total_Costos,Total_Margen,Margen_Promedio_Pct"
_SPANISH_MARGINS = "Total_Ventas,Total_Margen,Margen_Promedio_Pct"

# Each Spanish view's name and columns.
_SPANISH_VIEWS = {
    "month": (
        "Vista_Ventas_Mes",
        "Año,Mes,Total_Ventas,Total_Costos,Total_Margen,Num_Transacciones,Ticket_Promedio,Margen_Promedio_Pct",
    ),
    "category": (
        "Vista_Ventas_Categoria",
        f"Nombre_Categoria,{_SPANISH_TOTALS},Venta_Promedio",
    ),
    "branch": ("Vista_Ventas_Sucursal", f"Sucursal,{_SPANISH_TOTALS},Venta_Promedio"),
    "customer": (
        "Vista_Top_Clientes",
        "Nit,Nombre_Cliente,Tipo_Cliente,Num_Transacciones,Total_Ventas,Total_Costos,Total_Margen,"
        "Margen_Promedio_Pct,Ticket_Promedio,Ultima_Compra",
    ),
    "line": (
        "Vista_Ventas_Linea",
        f"Nombre_Linea,Nombre_Categoria,Num_Transacciones,Total_Cantidad,{_SPANISH_MARGINS}",
    ),
    "seller": (
        "Vista_Ventas_Vendedor",
        f"Cod_Vendedor,Num_Transacciones,Num_Clientes_Unicos,{_SPANISH_MARGINS},Venta_Promedio",
    ),
    "quarter": (
        "Vista_Ventas_Trimestre",
        f"Año,Trimestre,Num_Transacciones,{_SPANISH_MARGINS},Ticket_Promedio",
    ),
    "weekday": (
        "Vista_Ventas_DiaSemana",
        "Dia_Semana,Nombre_Dia,Num_Transacciones,Total_Ventas,Venta_Promedio,Total_Margen",
    ),
}

_ALL_VIEW_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS view_name, '{columns}' AS column_names, * FROM ({GOLD_SUMMARIES[dimension]})"
    for dimension, (name, columns) in _SPANISH_VIEWS.items()
)

SPANISH_VIEW_ROWS = f"""{LEDGER_AS_GOLD}
SELECT view_name, column_names, year, month, quarter, weekday, weekday_name, category_name, line_name, branch,
       seller_code, customer_id, customer_name, customer_type, transactions, customers, total_quantity, total_sales,
       total_cost, total_margin, avg_margin_pct, avg_sale, last_purchase
FROM ({_ALL_VIEW_ROWS})"""

_PERIODS = {
    "month": "year_month",
    "quarter": "year || '-Q' || quarter",
    "year": "year::VARCHAR",
    "all": "'all'",
}

CALENDAR_ROLLUP = LEDGER_AS_GOLD + " UNION ALL ".join(
    f"""SELECT '{level}' AS level, {period_expr} AS period, {_COUNT}, {_CUSTOMERS}, {_SALES}, {_COST}, {_MARGIN}, {_AVG_SALE}
        FROM gold GROUP BY ALL"""
    for level, period_expr in _PERIODS.items()
)

TOP_CUSTOMERS_PER_BRANCH = f"""
SELECT branch,
       (row_number() OVER (PARTITION BY branch ORDER BY total_sales DESC NULLS LAST, customer_id))::INT AS rank_no,
       customer_id, transactions, total_sales,
       CASE WHEN branch_sales > 0 THEN total_sales / branch_sales END AS branch_share
FROM (SELECT branch, customer_id, {_COUNT}, {_SALES} FROM sales_ledger WHERE customer_id NOTNULL GROUP BY ALL)
JOIN (SELECT branch, sum(sale_amount) AS branch_sales FROM sales_ledger GROUP BY ALL) USING (branch)
QUALIFY rank_no <= 5"""

BRANCH_MONTHLY_GROWTH = f"""
WITH months AS (SELECT branch, date_trunc('month', sale_date) AS first_day, {_SALES} FROM sales_ledger GROUP BY ALL)
SELECT now.branch, strftime(now.first_day, '%Y%m')::INT AS period_key, now.total_sales,
       m.total_sales AS previous_month_sales, y.total_sales AS previous_year_sales,
       CASE WHEN m.total_sales > 0 THEN 100 * (now.total_sales - m.total_sales) / m.total_sales END AS month_growth_pct,
       CASE WHEN y.total_sales > 0 THEN 100 * (now.total_sales - y.total_sales) / y.total_sales END AS year_growth_pct
FROM months now
LEFT JOIN months m ON m.branch = now.branch AND m.first_day = now.first_day - INTERVAL 1 MONTH
LEFT JOIN months y ON y.branch = now.branch AND y.first_day = now.first_day - INTERVAL 1 YEAR"""

LOSS_MAKING_PRODUCTS = f"""{LEDGER_AS_GOLD}
SELECT product_code, {_COUNT}, count(*) FILTER (is_loss) AS loss_transactions,
       sum(sale_margin) FILTER (is_loss) AS lost_margin, {_MARGIN},
       first(sale_id ORDER BY sale_margin, sale_id) FILTER (is_loss) AS worst_sale_id
FROM (SELECT *, quantity > 0 AND sale_margin < 0 AS is_loss FROM gold)
GROUP BY product_code HAVING bool_or(is_loss)"""

CUSTOMER_IDENTITY_CONFLICTS = f"""
SELECT customer_id, count(DISTINCT row(customer_name, customer_type)) AS identities,
       count(DISTINCT customer_name) AS distinct_names, count(DISTINCT customer_type) AS distinct_types,
       {_COUNT}, {_SALES}, max(identity_rows) AS largest_identity_rows
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, customer_name, customer_type) AS identity_rows
      FROM sales_ledger WHERE customer_id NOTNULL)
GROUP BY customer_id HAVING identities > 1"""
