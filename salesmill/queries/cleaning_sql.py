"""DuckDB reference queries for ``queries.cleaning``."""

from __future__ import annotations

from salesmill.queries.rules_sql import (
    DATE_PARSE_EXPRS,
    BUSINESS_KEY_SQL,
    RAW_SALES_PIPELINE_CTES,
    storage_cast_list,
    expand_template,
    storage_cast_expr,
)
from salesmill.schema import (
    BUSINESS_COLUMNS,
    BUSINESS_KEY,
    DETAIL_COLUMNS,
    FIELDS,
    ID_COLUMNS,
    MARGIN_COLUMNS,
    NUMBER_COLUMNS,
    PERCENT_COLUMNS,
)

_UNION = " UNION ALL "
_BRONZE_PARSED_JOIN = "bronze b JOIN parsed p USING (row_id)"
_PARSED_COLUMNS = ("sale_date", *NUMBER_COLUMNS)

CLEAN_CELLS = f"{RAW_SALES_PIPELINE_CTES} SELECT * EXCLUDE (loaded_at) FROM bronze"

_PARSED_DATES = f"""
SELECT row_id, branch, coalesce({", ".join(DATE_PARSE_EXPRS)}) AS sale_date,
       CASE {expand_template("WHEN @ IS NOT NULL THEN '@'", DATE_PARSE_EXPRS, " ")} END AS date_format,
       coalesce(mdy_slash != dmy_slash, false) AS ambiguous
FROM (SELECT row_id, branch, {", ".join(f"{sql} AS {name}" for name, sql in DATE_PARSE_EXPRS.items())} FROM bronze)"""

PARSE_SALE_DATES = (
    f"{RAW_SALES_PIPELINE_CTES} SELECT * EXCLUDE (branch) FROM ({_PARSED_DATES})"
)

DATE_FORMAT_REPORT = f"""{RAW_SALES_PIPELINE_CTES}
SELECT branch, coalesce(date_format, 'invalid') AS date_format, count(*) AS row_count,
       count(*) FILTER (ambiguous) AS ambiguous_rows, min(sale_date) AS first_date, max(sale_date) AS last_date
FROM ({_PARSED_DATES}) GROUP BY ALL"""

PARSE_NUMBERS = (
    f"{RAW_SALES_PIPELINE_CTES} SELECT row_id, {', '.join(NUMBER_COLUMNS)} FROM parsed"
)

COMPUTE_MARGINS = (
    f"{RAW_SALES_PIPELINE_CTES} SELECT row_id, {', '.join(MARGIN_COLUMNS)} FROM parsed"
)

CAST_STORAGE_TYPES = f"""{RAW_SALES_PIPELINE_CTES}
SELECT row_id, {storage_cast_list((*ID_COLUMNS, *NUMBER_COLUMNS, *MARGIN_COLUMNS))} FROM parsed"""

DROP_EXACT_DUPLICATES = f"""{RAW_SALES_PIPELINE_CTES}
SELECT min(row_id) AS row_id, count(*) AS copies, {", ".join(BUSINESS_COLUMNS)} FROM bronze GROUP BY ALL"""

DUPLICATE_GROUPS = f"{RAW_SALES_PIPELINE_CTES} FROM verdicts WHERE row_count > 1"

_CONFLICTING_VALUES = f"""(
SELECT first_row_id AS key_row_id, '@' AS column_name, min(k.row_id) AS value_row_id,
       arg_min(b.@, k.row_id) AS value_text, count(*) AS value_rows
FROM keyed k JOIN verdicts USING ({BUSINESS_KEY_SQL}) JOIN bronze b ON b.row_id = k.row_id
WHERE k.@ IS NOT NULL GROUP BY first_row_id, k.@ QUALIFY count(*) OVER (PARTITION BY first_row_id) > 1)"""

CONTRADICTION_DETAILS = f"{RAW_SALES_PIPELINE_CTES} FROM ({expand_template(_CONFLICTING_VALUES, DETAIL_COLUMNS, _UNION)})"

SILVER_REPORT = f"""{RAW_SALES_PIPELINE_CTES}
SELECT count(*) AS rows_in, count(sale_date) AS valid_dates, count(*) - count(sale_date) AS invalid_dates,
       avg(unit_margin) AS mean_unit_margin, avg(sale_margin_pct) AS mean_sale_margin_pct,
       count(*) - (SELECT count(*) FROM keyed) AS dropped_null_key,
       (SELECT coalesce(sum(row_count - 1), 0) FROM verdicts WHERE outcome = 'exact')::BIGINT AS exact_removed,
       (SELECT count(*) FROM verdicts WHERE outcome = 'consolidated') AS consolidated_keys,
       (SELECT coalesce(sum(row_count - 1), 0) FROM verdicts WHERE outcome = 'consolidated')::BIGINT
           AS consolidated_removed,
       (SELECT count(*) FROM silver WHERE has_contradiction) AS contradictory_rows,
       (SELECT count(*) FROM silver) AS silver_rows, (SELECT count(*) FROM gold) AS gold_rows
FROM parsed"""

GOLD_REPORT = f"""{RAW_SALES_PIPELINE_CTES}
SELECT count(*) AS silver_rows, count(*) FILTER (has_contradiction) AS excluded_rows,
       (SELECT count(*) FROM gold) AS kept_rows
FROM silver"""

BRANCH_RECONCILIATION = f"""{RAW_SALES_PIPELINE_CTES},
fates AS (
    SELECT branch, coalesce(outcome, 'dropped') AS fate, {storage_cast_expr("sale_amount")} AS amount
    FROM parsed LEFT JOIN verdicts USING ({BUSINESS_KEY_SQL})
    UNION ALL SELECT branch, 'gold', sale_amount FROM gold)
SELECT branch, count(*) FILTER (fate != 'gold') AS raw_rows, count(*) FILTER (fate = 'dropped') AS null_key_rows,
       count(*) FILTER (fate = 'contradictory') AS contradictory_rows,
       count(*) FILTER (fate IN ('exact', 'consolidated')) - count(*) FILTER (fate = 'gold') AS merged_away_rows,
       count(*) FILTER (fate = 'gold') AS gold_rows, sum(amount) FILTER (fate = 'dropped') AS null_key_sales,
       sum(amount) FILTER (fate = 'contradictory') AS contradictory_sales,
       sum(amount) FILTER (fate = 'gold') AS gold_sales
FROM fates GROUP BY branch"""

NULL_KEY_QUARANTINE = f"""{RAW_SALES_PIPELINE_CTES}
SELECT row_id, concat_ws(',', {expand_template("CASE WHEN p.@ IS NULL THEN '@' END", BUSINESS_KEY)}) AS missing_columns,
       {expand_template("r.@", BUSINESS_COLUMNS)}
FROM raw_sales r JOIN parsed p USING (row_id) WHERE missing_columns != ''"""

_CAST_FAILURE_CONDITIONS = {
    name: f"p.{name} NOTNULL AND {storage_cast_expr(name, f'p.{name}')} ISNULL"
    for name in (*ID_COLUMNS, *NUMBER_COLUMNS)
}
_STORAGE_LIMIT_CHECKS = (
    *(
        (field.name, "too_long", f"length(b.{field.name}) > {field.text_width}")
        for field in FIELDS
    ),
    *((name, "bad_id", _CAST_FAILURE_CONDITIONS[name]) for name in ID_COLUMNS),
    *((name, "overflow", _CAST_FAILURE_CONDITIONS[name]) for name in NUMBER_COLUMNS),
    *((name, "overflow", f"abs({name}) > 999.99") for name in PERCENT_COLUMNS),
)

STORAGE_LIMIT_VIOLATIONS = RAW_SALES_PIPELINE_CTES + _UNION.join(
    f"SELECT row_id, '{name}' AS column_name, '{violation}' AS violation FROM {_BRONZE_PARSED_JOIN} WHERE {condition}"
    for name, violation, condition in _STORAGE_LIMIT_CHECKS
)

RAW_COLUMN_PROFILE = RAW_SALES_PIPELINE_CTES + _UNION.join(
    f"""SELECT '{name}' AS column_name, count(*) - count(b.{name}) AS null_cells,
               count(*) FILTER (b.{name} = '') AS empty_cells, count(DISTINCT b.{name}) AS distinct_values,
               max(length(b.{name}))::INT AS max_length,
               count(b.{name}) - count({storage_cast_expr(name, f"p.{name}") if name in ID_COLUMNS else f"p.{name}"})
                   AS unreadable_cells
        FROM {_BRONZE_PARSED_JOIN}""" for name in BUSINESS_COLUMNS
)

_UNPARSEABLE_TEMPLATE = f"SELECT '@' AS column_name, b.@ AS cell_text FROM {_BRONZE_PARSED_JOIN} WHERE b.@ NOTNULL AND p.@ ISNULL"

UNREADABLE_VALUES = f"""{RAW_SALES_PIPELINE_CTES}
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell_text))::INT AS rank_no,
       cell_text, count(*) AS row_count
FROM ({expand_template(_UNPARSEABLE_TEMPLATE, _PARSED_COLUMNS, _UNION)}) GROUP BY column_name, cell_text QUALIFY rank_no <= 10"""
