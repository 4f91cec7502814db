"""Cleaning of raw cell values for the Bronze layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and DataFrame libraries use to represent a missing value.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The code points with the Unicode property White_Space.
_WHITESPACE_CODE_POINTS = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace.

    Trimming by a set of characters is slow, so it is skipped for text that starts and ends with visible ASCII.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    has_visible_ascii_ends = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(has_visible_ascii_ends, text).otherwise(
        F.btrim(text, F.lit(WHITESPACE))
    )


def clean_cell(cell: Column) -> Column:
    """Return null for a missing-value marker, otherwise the stripped text.

    Markers are matched before stripping, so ``' NA '`` becomes ``NA`` and a whitespace-only cell becomes empty.
    This is not idempotent: a second pass would turn both into nulls, so clean each cell only once.
    """
    return F.when(~cell.isin(*MISSING_MARKERS), strip(cell))
