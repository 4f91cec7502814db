"""Calendar columns derived from the sale date.

They are defined as SQL strings so that DataFrames and published views share one definition. None uses a timestamp
or a formatter, so none depends on the session's time zone or locale.
"""

from __future__ import annotations

from collections.abc import Sequence

MONTH_NAMES = "January February March April May June July August September October November December".split()

# Spanish weekday names shown to business users, starting with Monday.
WEEKDAY_NAMES = (
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
    "Domingo",
)


def _element_at_sql(position: str, names: Sequence[str]) -> str:
    choices = ", ".join(f"'{name}'" for name in names)
    return f"elt({position}, {choices})"


CALENDAR_SQL = {
    "year": "year(sale_date)",
    "month": "month(sale_date)",
    "day": "day(sale_date)",
    "quarter": "quarter(sale_date)",
    "weekday": "weekday(sale_date)",
    "month_name": _element_at_sql("month(sale_date)", MONTH_NAMES),
    "year_month": "substring_index(string(sale_date), '-', 2)",
    "period_key": "year(sale_date) * 100 + month(sale_date)",
}

WEEKDAY_NAME_SQL = _element_at_sql("weekday + 1", WEEKDAY_NAMES)
