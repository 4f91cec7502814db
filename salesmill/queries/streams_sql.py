"""DuckDB reference queries for the final output tables of ``queries.streams``. For Bronze, see ``layers_sql``."""

from __future__ import annotations

from salesmill.queries.models_sql import assign_segments_sql
from salesmill.queries.rules_sql import (
    BOTH_DELIVERIES,
    LEDGER_AS_GOLD,
    RAW_SALES_PIPELINE_CTES,
    build_pipeline_ctes,
)
from salesmill.queries.summaries_sql import GOLD_SUMMARIES

MONTHLY_SALES_FROM_BOTH_DELIVERIES = (
    f"{build_pipeline_ctes(BOTH_DELIVERIES)} {GOLD_SUMMARIES['month']}"
)

DISTINCT_ROWS = f"{RAW_SALES_PIPELINE_CTES} SELECT DISTINCT * EXCLUDE (row_id, loaded_at) FROM bronze"

LOAD_QUALITY = f"""{RAW_SALES_PIPELINE_CTES}
SELECT loaded_at::DATE AS load_date, count(*) AS rows_loaded, count(*) - count(sale_date) AS invalid_dates,
       count(*) - count(sale_amount) AS missing_amounts,
       count(*) FILTER (row_id NOT IN (SELECT row_id FROM keyed)) AS null_key_rows,
       max(loaded_at::DATE - sale_date)::INT AS max_delay_days
FROM parsed GROUP BY load_date"""

DAILY_BRANCH_SALES = f"""{LEDGER_AS_GOLD}
SELECT sale_date, branch, count(*) AS transactions, sum(sale_amount) AS total_sales, sum(sale_margin) AS total_margin,
       max(posted_at)::DATE AS last_posted_date
FROM gold GROUP BY ALL"""

_PARSED_LATE_SALES = f"({build_pipeline_ctes('raw_sales_late')} FROM parsed)"

LATE_SALES_SEGMENTS = f"{LEDGER_AS_GOLD} SELECT row_id, cluster, distance FROM ({assign_segments_sql(_PARSED_LATE_SALES)})"
