"""Cleaning, parsing and deduplication rules as DuckDB common table expressions.

These deliberately use different techniques from the Spark code (regular expressions, ``strptime``, distinct counts),
so the two implementations are unlikely to share a bug.
"""

from __future__ import annotations

from collections.abc import Iterable

from salesmill.functions.cells import MISSING_MARKERS
from salesmill.schema import (
    BUSINESS_COLUMNS,
    BUSINESS_KEY,
    DETAIL_COLUMNS,
    GOLD_COLUMNS,
    ID_COLUMNS,
    MARGIN_COLUMNS,
    MONEY_COLUMNS,
    NUMBER_COLUMNS,
    SALE_COLUMNS,
    STORED_TYPES,
)

BUSINESS_KEY_SQL = ", ".join(BUSINESS_KEY)
BOTH_DELIVERIES = "(FROM raw_sales UNION ALL FROM raw_sales_late)"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


_NULL_MARKERS = expand_template("'@'", MISSING_MARKERS)
_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]+"
CLEANED_CELLS = expand_template(
    f"CASE WHEN @ NOT IN ({_NULL_MARKERS}) THEN regexp_replace(@, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') END AS @",
    BUSINESS_COLUMNS,
)


def _parse_date_expr(regex: str, date_format: str) -> str:
    date_expr = f"try_strptime(sale_date, '{date_format}')::DATE"
    return f"CASE WHEN regexp_full_match(sale_date, '{regex}') AND year({date_expr}) BETWEEN 1678 AND 2261 THEN {date_expr} END"


DATE_PARSE_EXPRS = {
    "mdy_slash": _parse_date_expr(r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    "dmy_slash": _parse_date_expr(r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    "iso": _parse_date_expr(r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    "mdy_dash": _parse_date_expr(r"\d\d?-\d\d?-\d{4}", "%m-%d-%Y"),
}

_STRIP_SEPARATORS_TEMPLATE = "regexp_replace(@, '[, ]', '', 'g')"
_PARSE_NUMBER_TEMPLATE = rf"""CASE WHEN regexp_full_match({_STRIP_SEPARATORS_TEMPLATE}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(try_cast({_STRIP_SEPARATORS_TEMPLATE} AS DOUBLE)) THEN try_cast({_STRIP_SEPARATORS_TEMPLATE} AS DOUBLE) + 0 END"""


def _margin_pct_expr(revenue: str, cost: str) -> str:
    ratio_expr = f"({revenue}::DOUBLE - {cost}::DOUBLE) / {revenue}::DOUBLE"
    return f"CASE WHEN {revenue} > 0 THEN round_even({ratio_expr} * 100 * 100, 0) / 100 END"


_MARGIN_EXPRS = f"""unit_price - unit_cost AS unit_margin, {_margin_pct_expr("unit_price", "unit_cost")} AS unit_margin_pct,
    sale_amount - cost_amount AS sale_margin, {_margin_pct_expr("sale_amount", "cost_amount")} AS sale_margin_pct"""

_CALENDAR_EXPRS = """year(sale_date)::INT AS year, month(sale_date)::INT AS month, day(sale_date)::INT AS day,
    quarter(sale_date)::INT AS quarter, (isodow(sale_date) - 1)::INT AS weekday, monthname(sale_date) AS month_name,
    strftime(sale_date, '%Y-%m') AS year_month, strftime(sale_date, '%Y%m')::INT AS period_key"""


def storage_cast_expr(column: str, expr: str | None = None) -> str:
    """Build SQL that casts the parsed ``column``, or ``expr`` if given, to the column's storage type."""
    expr = expr or column
    if column in ID_COLUMNS:
        expr = rf"nullif(regexp_extract({expr}, '^([+-]?\d+)(\.\d*)?$', 1), '')"
    elif column == "quantity":
        expr = f"trunc({expr})"
    elif column in (*MONEY_COLUMNS, *MARGIN_COLUMNS):
        expr = f"{expr}::VARCHAR"
    return f"try_cast({expr} AS {STORED_TYPES[column]})"


def storage_cast_list(columns: Iterable[str]) -> str:
    """Build a SELECT list that casts ``columns`` to their storage types."""
    return ", ".join(f"{storage_cast_expr(column)} AS {column}" for column in columns)


# Requires a bronze relation. Defines parsed, keyed, verdicts, resolved (Silver before casting), silver and gold.
TRANSFORM_CTES = f"""
parsed AS (
    SELECT *, {_MARGIN_EXPRS}
    FROM (SELECT * REPLACE (coalesce({", ".join(DATE_PARSE_EXPRS.values())}) AS sale_date,
                            {expand_template(_PARSE_NUMBER_TEMPLATE + " AS @", NUMBER_COLUMNS)}) FROM bronze)),
keyed AS (FROM parsed WHERE {expand_template("@ IS NOT NULL", BUSINESS_KEY, " AND ")}),
verdicts AS (
    SELECT min(row_id) AS first_row_id, {BUSINESS_KEY_SQL}, count(*) AS row_count,
           CASE WHEN {expand_template("count(DISTINCT @) > 1", DETAIL_COLUMNS, " OR ")} THEN 'contradictory'
                WHEN count(DISTINCT row({", ".join(DETAIL_COLUMNS)})) = 1 THEN 'exact'
                ELSE 'consolidated' END AS outcome
    FROM keyed GROUP BY {BUSINESS_KEY_SQL}),
resolved AS (
    SELECT {", ".join(SALE_COLUMNS)}, true AS has_contradiction
    FROM keyed JOIN verdicts USING ({BUSINESS_KEY_SQL}) WHERE outcome = 'contradictory'
    UNION ALL BY NAME
    SELECT {BUSINESS_KEY_SQL}, {expand_template("any_value(@) AS @", (*DETAIL_COLUMNS, *MARGIN_COLUMNS))}, false AS has_contradiction
    FROM keyed JOIN verdicts USING ({BUSINESS_KEY_SQL}) WHERE outcome != 'contradictory' GROUP BY {BUSINESS_KEY_SQL}),
silver AS (SELECT {storage_cast_list(SALE_COLUMNS)}, has_contradiction FROM resolved),
gold AS (SELECT {", ".join(GOLD_COLUMNS)} FROM (SELECT *, {_CALENDAR_EXPRS} FROM silver WHERE NOT has_contradiction))
"""


def build_pipeline_ctes(raw_relation: str) -> str:
    """Build a WITH clause that derives all layers from ``raw_relation``."""
    return f"WITH bronze AS (SELECT row_id, {CLEANED_CELLS}, loaded_at FROM {raw_relation}), {TRANSFORM_CTES}"


RAW_SALES_PIPELINE_CTES = build_pipeline_ctes("raw_sales")
LEDGER_AS_GOLD = (
    f"WITH gold AS (SELECT *, {_MARGIN_EXPRS}, {_CALENDAR_EXPRS} FROM sales_ledger)"
)
