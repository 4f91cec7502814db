"""DuckDB reference queries for the jobs in ``queries.models`` that involve no randomness."""

from __future__ import annotations

from salesmill.queries.rules_sql import LEDGER_AS_GOLD, expand_template

_CATEGORICAL_COLUMNS = ("customer_type", "branch", "category_name")


def _z_score_expr(column: str) -> str:
    stddev_expr = (
        f"(SELECT if(min({column}) = max({column}), 1, stddev_pop({column})) FROM gold)"
    )
    return f"({column}::DOUBLE - (SELECT avg({column}) FROM gold)) / {stddev_expr}"


def assign_segments_sql(relation: str) -> str:
    """Build a query that scales ``relation`` using ``gold`` statistics and finds each row's nearest default centroid."""
    return f"""
    SELECT *, coalesce(list_position(distances, list_min(distances)) - 1, -1)::INT AS cluster,
           list_min(distances) AS distance
    FROM (SELECT *, CASE WHEN x + y + z NOTNULL THEN list_transform([[0, 0, 0], [2, 2, 2], [8, 8, 4]],
                    lambda c: sqrt((x - c[1]) ^ 2 + (y - c[2]) ^ 2 + (z - c[3]) ^ 2)) END AS distances
          FROM (SELECT *, {_z_score_expr("sale_amount")} AS x, {_z_score_expr("sale_margin")} AS y, {_z_score_expr("quantity")} AS z
                FROM {relation}))"""


_SEGMENTED_CTES = (
    f"{LEDGER_AS_GOLD}, segmented AS MATERIALIZED ({assign_segments_sql('gold')})"
)

_NUMERIC_FEATURES = (
    "quantity",
    "unit_price",
    "unit_cost",
    "sale_amount",
    "cost_amount",
)

SCALE_FEATURES = f"""{LEDGER_AS_GOLD}
SELECT sale_id, {", ".join(f"{_z_score_expr(column)} AS {column}_z" for column in _NUMERIC_FEATURES)}, {_z_score_expr("sale_margin")} AS margin_z
FROM gold"""

_CATEGORIES_TEMPLATE = "(SELECT coalesce(list(DISTINCT @ ORDER BY @) FILTER (@ NOTNULL), []) FROM sales_ledger) AS @_values"
_ONE_HOT_TEMPLATE = "list_transform(@_values[2:], lambda category: (category IS NOT DISTINCT FROM @)::INT) AS @_flags"

ONE_HOT_ENCODE = f"""
SELECT sale_id, {expand_template(_ONE_HOT_TEMPLATE, _CATEGORICAL_COLUMNS)} FROM (SELECT *, {expand_template(_CATEGORIES_TEMPLATE, _CATEGORICAL_COLUMNS)} FROM sales_ledger)"""

ENCODING_REPORT = expand_template(
    """SELECT '@' AS field, @ AS category, nullif(row_number() OVER (ORDER BY @) - 1, 0)::INT AS indicator_no,
              count(*) AS row_count, (count(*) OVER () - 1)::INT AS field_columns
       FROM sales_ledger WHERE @ NOTNULL GROUP BY @""",
    _CATEGORICAL_COLUMNS,
    " UNION ALL ",
)

ASSIGN_SEGMENTS = f"{_SEGMENTED_CTES} SELECT sale_id, cluster, distance FROM segmented"

SEGMENT_PROFILE = f"""{_SEGMENTED_CTES}
SELECT cluster, count(*) AS row_count, sum(sale_amount) AS total_sales, avg(sale_amount) AS avg_sale,
       avg(sale_margin) AS avg_margin, avg(quantity) AS avg_quantity,
       (SELECT customer_type FROM segmented peers WHERE peers.cluster = sales.cluster AND customer_type NOTNULL
        GROUP BY customer_type ORDER BY count(*) DESC, customer_type LIMIT 1) AS top_customer_type
FROM segmented sales GROUP BY cluster"""

SILHOUETTE_SQUARED = f"""{_SEGMENTED_CTES},
points AS (SELECT sale_id, cluster, x, y, z, x * x + y * y + z * z AS norm FROM segmented WHERE cluster >= 0),
sums AS (SELECT cluster AS other, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(z) AS sz, sum(norm) AS norms
         FROM points GROUP BY ALL),
gaps AS (
    SELECT cluster,
           (SELECT max((n * norm - 2 * (x * sx + y * sy + z * sz) + norms) / (n - 1))
            FROM sums WHERE other = cluster AND n > 1) AS a,
           (SELECT min((n * norm - 2 * (x * sx + y * sy + z * sz) + norms) / n) FROM sums WHERE other != cluster) AS b
    FROM points)
SELECT cluster, count(*) AS row_count,
       avg(CASE WHEN b NOTNULL THEN coalesce((b - a) / greatest(a, b), 0) END) AS silhouette
FROM gaps GROUP BY cluster"""


def _build_kmeans_iteration_ctes(number: int) -> str:
    """Build the CTEs for K-Means iteration ``number``: assign points to clusters, then update the centroids."""
    return f"""
    nearest_{number} AS MATERIALIZED (
        SELECT x, y, z, list_position(gaps, list_min(gaps)) - 1 AS cluster, list_min(gaps) AS gap
        FROM (SELECT *, list_transform(centres, lambda c: (x - c[1]) ^ 2 + (y - c[2]) ^ 2 + (z - c[3]) ^ 2) AS gaps
              FROM (SELECT x, y, z, (SELECT list(centre ORDER BY cluster) FROM centres_{number}) AS centres
                    FROM segmented WHERE cluster >= 0))),
    centres_{number + 1} AS MATERIALIZED (
        SELECT cluster, if(count(x) > 0, [avg(x), avg(y), avg(z)], centre) AS centre
        FROM centres_{number} LEFT JOIN nearest_{number} USING (cluster) GROUP BY cluster, centre)"""


KMEANS_WARM_START = f"""{_SEGMENTED_CTES},
centres_0 (cluster, centre) AS (VALUES (0, [0, 0, 0]::DOUBLE[]), (1, [2, 2, 2]), (2, [8, 8, 4])),
{", ".join(map(_build_kmeans_iteration_ctes, range(21)))}
SELECT cluster, centre[1] AS sale_amount_z, centre[2] AS margin_z, centre[3] AS quantity_z,
       count(x) AS row_count, coalesce(sum(gap), 0) AS within_ss
FROM centres_20 LEFT JOIN nearest_20 USING (cluster) GROUP BY ALL"""
