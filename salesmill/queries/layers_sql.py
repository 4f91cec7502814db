"""DuckDB reference queries for ``queries.layers``."""

from __future__ import annotations

from salesmill.plans.spanish import COLUMN_NAMES
from salesmill.queries.rules_sql import (
    BOTH_DELIVERIES,
    CLEANED_CELLS,
    BUSINESS_KEY_SQL,
    LEDGER_AS_GOLD,
    RAW_SALES_PIPELINE_CTES,
    TRANSFORM_CTES,
    storage_cast_list,
    expand_template,
    build_pipeline_ctes,
)
from salesmill.queries.summaries_sql import TOP_CUSTOMERS_FROM_GOLD, GOLD_SUMMARIES
from salesmill.schema import (
    BUSINESS_COLUMNS,
    DETAIL_COLUMNS,
    FIELDS,
    GOLD_COLUMNS,
    MARGIN_COLUMNS,
    SILVER_COLUMNS,
)

_HEADER_POSITIONS = ", ".join(
    f"""least(list_position(fields, '{field.header}'),
              list_position(fields, strip_accents(replace('{field.header}', ' ', '_')))) AS {field.name}_at"""
    for field in FIELDS
)
_MISSING_HEADERS = ", ".join(
    f"CASE WHEN {field.name}_at IS NULL THEN '{field.header}' END" for field in FIELDS
)


def _build_csv_pipeline_ctes(predicate: str = "true") -> str:
    """Build a WITH clause that derives all layers from the CSV records matching ``predicate``."""
    return f"""
WITH records AS (
    SELECT *, list_transform(
        regexp_extract_all(if(record_no = 0, ltrim(csv_text, chr(65279)), csv_text) || ',', '(("[^"]*")+|[^,]*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM sales_csv WHERE csv_text != ''),
headers AS (
    SELECT *, concat_ws(',', {_MISSING_HEADERS}) AS missing_columns
    FROM (SELECT file_name, coalesce(len(fields), 0)::INT AS header_fields, {_HEADER_POSITIONS}
          FROM (SELECT DISTINCT file_name FROM sales_csv)
          LEFT JOIN (FROM records WHERE record_no = 0) USING (file_name))),
checked AS (
    SELECT *, CASE WHEN missing_columns != '' THEN 'bad_header'
                   WHEN len(fields) > header_fields THEN 'too_many_fields' END AS reason
    FROM records JOIN headers USING (file_name) WHERE record_no != 0),
bronze AS (
    SELECT file_name, record_no AS row_id, {CLEANED_CELLS}
    FROM (SELECT file_name, record_no, {expand_template("fields[@_at] AS @", BUSINESS_COLUMNS)}
          FROM checked WHERE reason ISNULL AND {predicate})),
{TRANSFORM_CTES}"""


CSV_PIPELINE_CTES = _build_csv_pipeline_ctes()

CSV_HEADER_CHECK = f"""{CSV_PIPELINE_CTES}
SELECT file_name, header_fields, missing_columns, missing_columns = '' AS accepted,
       (SELECT count(*) FROM checked WHERE checked.file_name = headers.file_name) AS data_records
FROM headers"""

CSV_REJECTED_RECORDS = f"""{CSV_PIPELINE_CTES}
SELECT file_name, record_no, reason, csv_text FROM checked WHERE reason NOTNULL"""

BRONZE_FROM_CSV = f"{CSV_PIPELINE_CTES} SELECT * EXCLUDE (row_id) FROM bronze"

CSV_TO_TOP_CUSTOMERS = f"{CSV_PIPELINE_CTES} {TOP_CUSTOMERS_FROM_GOLD}"

_VIEW_STATS = " UNION ALL ".join(
    f"SELECT 'sales_by_{dimension}', count(*), sum(total_sales) FROM ({summary_sql})"
    for dimension, summary_sql in GOLD_SUMMARIES.items()
)

RUN_SUMMARY = f"""{CSV_PIPELINE_CTES}
SELECT 'silver' AS object_name, count(*) AS row_count, sum(sale_amount) AS total_sales FROM silver
UNION ALL SELECT 'gold', count(*), sum(sale_amount) FROM gold
UNION ALL SELECT 'bronze', count(*), NULL FROM bronze
UNION ALL SELECT 'ml_metrics', 8, NULL
UNION ALL {_VIEW_STATS}"""

RESUMED_STAGES = f"""{RAW_SALES_PIPELINE_CTES},
stages AS (
    SELECT 'bronze' AS stage, count(*) AS row_count FROM bronze
    UNION ALL SELECT 'silver', count(*) FROM silver
    UNION ALL SELECT 'gold', count(*) FROM gold
    UNION ALL SELECT 'ml_metrics', 8)
SELECT run_no, stage, if(run_no = 2 AND stage IN ('gold', 'ml_metrics'), 'built', 'reused') AS action, row_count
FROM (SELECT unnest([2, 3]) AS run_no, * FROM stages)"""

SILVER_FROM_RAW_SALES = f"{RAW_SALES_PIPELINE_CTES} FROM silver"
GOLD_FROM_RAW_SALES = f"{RAW_SALES_PIPELINE_CTES} FROM gold"
SILVER_FROM_BOTH_DELIVERIES = f"{build_pipeline_ctes(BOTH_DELIVERIES)} FROM silver"
RAW_TO_MONTHLY_SALES = f"{RAW_SALES_PIPELINE_CTES} {GOLD_SUMMARIES['month']}"

_VALUE_COLUMNS = (*DETAIL_COLUMNS, *MARGIN_COLUMNS)
_GOLD_BY_KEY = f"SELECT {BUSINESS_KEY_SQL}, {storage_cast_list(_VALUE_COLUMNS)}, true AS present FROM resolved WHERE NOT has_contradiction"

GOLD_LATE_CHANGES = f"""
SELECT {BUSINESS_KEY_SQL},
       CASE WHEN earlier.present ISNULL THEN 'insert' WHEN later.present ISNULL THEN 'delete' ELSE 'update' END
           AS change_type,
       earlier.sale_amount AS old_sale_amount, later.sale_amount AS new_sale_amount,
       earlier.sale_margin AS old_sale_margin, later.sale_margin AS new_sale_margin
FROM ({RAW_SALES_PIPELINE_CTES} {_GOLD_BY_KEY}) earlier
FULL JOIN ({build_pipeline_ctes(BOTH_DELIVERIES)} {_GOLD_BY_KEY}) later USING ({BUSINESS_KEY_SQL})
WHERE {expand_template("earlier.@ IS DISTINCT FROM later.@", ("present", *_VALUE_COLUMNS), " OR ")}"""

_MONTH_TOTALS = "SELECT period_key, count(*) AS row_count, sum(sale_amount) AS sales FROM gold GROUP BY ALL"

GOLD_REFRESH_MONTHS = f"""
SELECT period_key,
       period_key IN ({build_pipeline_ctes("raw_sales_late")} SELECT strftime(sale_date, '%Y%m')::INT FROM keyed) AS touched,
       coalesce(earlier.row_count, 0) AS rows_before, coalesce(later.row_count, 0) AS rows_after,
       earlier.sales AS sales_before, later.sales AS sales_after
FROM ({RAW_SALES_PIPELINE_CTES} {_MONTH_TOTALS}) earlier
FULL JOIN ({build_pipeline_ctes(BOTH_DELIVERIES)} {_MONTH_TOTALS}) later USING (period_key)"""

GOLD_FROM_LEDGER = f"""{LEDGER_AS_GOLD}
SELECT sale_id, {", ".join(GOLD_COLUMNS)} FROM (SELECT * REPLACE ({storage_cast_list(MARGIN_COLUMNS)}) FROM gold)"""

LEDGER_SALES = "SELECT * EXCLUDE (posted_at) FROM sales_ledger"

_LAYER_TOTALS = """
SELECT 'silver' AS name, count(*) AS row_count, sum(sale_amount) AS sales, sum(sale_margin) AS margin FROM silver
UNION ALL SELECT 'gold', count(*), sum(sale_amount), sum(sale_margin) FROM gold
UNION ALL SELECT 'bronze', count(*), NULL, NULL FROM bronze"""

_ALL_TOTALS = _LAYER_TOTALS + "".join(
    f" UNION ALL SELECT 'sales_by_{dimension}', count(*), sum(total_sales), sum(total_margin) FROM ({summary_sql})"
    for dimension, summary_sql in GOLD_SUMMARIES.items()
)

TOTALS_BEFORE_AFTER_INGEST = f"""
SELECT name AS object_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
       later.sales AS total_sales, later.margin AS total_margin
FROM ({RAW_SALES_PIPELINE_CTES} {_ALL_TOTALS}) earlier JOIN ({build_pipeline_ctes(BOTH_DELIVERIES)} {_ALL_TOTALS}) later USING (name)"""

_LARGEST_FILE = "SELECT file_name FROM checked WHERE reason ISNULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"

TOTALS_BEFORE_AFTER_WITHDRAWAL = f"""
SELECT name AS layer, ({CSV_PIPELINE_CTES} {_LARGEST_FILE}) AS withdrawn_file,
       earlier.row_count AS rows_before, later.row_count AS rows_after, earlier.sales AS sales_before,
       later.sales AS sales_after, earlier.margin AS margin_before, later.margin AS margin_after
FROM ({CSV_PIPELINE_CTES} {_LAYER_TOTALS}) earlier
JOIN ({_build_csv_pipeline_ctes(f"file_name != ({_LARGEST_FILE})")} {_LAYER_TOTALS}) later USING (name)"""


def _export_summary_sql(layer: str, columns: tuple[str, ...]) -> str:
    is_typed = layer != "Bronze"
    string_fields = (
        field for field in FIELDS if field.stored_type == "string" or not is_typed
    )
    overflow_conditions = [
        f"length({field.name}) > {field.text_width}" for field in string_fields
    ]
    overflow_conditions += (
        ["abs(unit_margin_pct) >= 1000", "abs(sale_margin_pct) >= 1000"]
        if is_typed
        else []
    )
    return f"""
        SELECT '{layer}' AS table_name, '{",".join(map(COLUMN_NAMES.get, columns))}' AS column_names,
               count(*) FILTER (fits) AS row_count, count(*) FILTER (NOT fits) AS rejected_rows,
               {"sum(sale_amount) FILTER (fits)" if is_typed else "NULL"} AS total_sales
        FROM (SELECT *, ({" OR ".join(overflow_conditions)}) IS NOT TRUE AS fits FROM {layer})"""


EXPORTED_TABLES = f"""{RAW_SALES_PIPELINE_CTES}
{_export_summary_sql("Silver", SILVER_COLUMNS)}
UNION ALL {_export_summary_sql("Gold", GOLD_COLUMNS)}
UNION ALL {_export_summary_sql("Bronze", BUSINESS_COLUMNS)}
UNION ALL SELECT 'Gold_ML_Metricas', 'Modelo,Metrica,Valor,Descripcion', 8, 0, NULL"""
