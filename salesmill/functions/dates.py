"""Sale date parsing.

Values are never converted to timestamps, so parsing does not depend on the session's time zone or locale.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years outside this range are treated as data entry errors.
FIRST_YEAR, LAST_YEAR = 1678, 2261


class DateFormat(NamedTuple):
    """A date format: a regex (``shape``) and a replacement (``as_iso``) that orders its groups as year-month-day."""

    name: str
    shape: str
    as_iso: str


_YEAR = r"(\d{4})"
_MONTH = r"(0?[1-9]|1[0-2])"
_DAY = r"(\d\d?)"

# Accepted formats, in order of precedence. The first matching pattern is used with no fallback:
# a day that is invalid when parsed month-first cannot be a valid month either.
DATE_FORMATS = (
    DateFormat("mdy_slash", rf"^{_MONTH}/{_DAY}/{_YEAR}\z", "$3-$1-$2"),
    DateFormat("dmy_slash", rf"^{_DAY}/{_MONTH}/{_YEAR}\z", "$3-$2-$1"),
    DateFormat("iso", rf"^{_YEAR}-{_MONTH}-{_DAY}\z", "$1-$2-$3"),
    DateFormat("mdy_dash", rf"^{_MONTH}-{_DAY}-{_YEAR}\z", "$3-$1-$2"),
)


def parse_date(text: Column) -> Column:
    """Parse a stripped cell as a date, preferring month-first when ambiguous. Return null if invalid."""
    iso_candidates = [
        F.when(text.rlike(f.shape), F.regexp_replace(text, f.shape, f.as_iso))
        for f in DATE_FORMATS
    ]
    parsed = F.coalesce(*iso_candidates).try_cast("date")
    return F.when(F.year(parsed).between(FIRST_YEAR, LAST_YEAR), parsed)


def detect_date_format(text: Column, parsed: Column) -> Column:
    """Return the name of the format used to parse ``text``, or null if ``parsed`` is null."""
    return F.when(
        parsed.isNotNull(),
        F.coalesce(*[F.when(text.rlike(f.shape), f.name) for f in DATE_FORMATS]),
    )


def is_ambiguous(text: Column, parsed: Column) -> Column:
    """Return whether parsing ``text`` day-first would give a valid date other than ``parsed``."""
    day = F.dayofmonth(parsed)
    return F.coalesce(
        text.contains("/") & (day <= 12) & (day != F.month(parsed)), F.lit(False)
    )
