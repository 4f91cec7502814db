"""SQL expressions for absolute and percentage margins, shared by DataFrames and published views."""

from __future__ import annotations


def _margin_pct_sql(revenue: str, cost: str) -> str:
    """Build SQL for margin as a percent of revenue, rounded half-even to two decimals; null unless revenue is positive.

    The order of the floating-point operations is part of the definition: ``round`` and ``bround``
    operate on the decimal representation and round some near-tie values in the opposite direction.
    """
    margin_ratio = f"(double({revenue}) - double({cost})) / double({revenue})"
    return f"CASE WHEN {revenue} > 0 THEN rint({margin_ratio} * 100 * 100) / 100 END"


MARGIN_SQL = {
    "unit_margin": "unit_price - unit_cost",
    "unit_margin_pct": _margin_pct_sql("unit_price", "unit_cost"),
    "sale_margin": "sale_amount - cost_amount",
    "sale_margin_pct": _margin_pct_sql("sale_amount", "cost_amount"),
}
