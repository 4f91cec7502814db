"""Parse numbers from spreadsheet text and cast them to their storage types."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmill.functions.evaluation import evaluate_once
from salesmill.schema import ID_COLUMNS, STORED_TYPES

# Stricter than Spark's cast, which also accepts 5f, 1d, 0x1p3, inf and nan.
_NUMBER_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_ID_PATTERN = r"^[+-]?\d+(?:\.\d*)?\z"


def finite_or_null(number: Column) -> Column:
    """Replace non-finite values with null and normalise negative zero to zero."""
    return F.when(number.between(-sys.float_info.max, sys.float_info.max), number + 0.0)


def drop_separators(text: Column) -> Column:
    """Remove thousands separators (commas and ASCII spaces).

    A decimal comma is also treated as a separator, so ``1.234,56`` becomes ``1.23456``.
    """
    empty_string = F.lit("")
    return F.replace(
        F.replace(text, F.lit(","), empty_string), F.lit(" "), empty_string
    )


def digits_to_double(digits: Column) -> Column:
    """Parse text without separators as a double, or return null if invalid. Never returns NaN or infinity."""
    return finite_or_null(
        evaluate_once(F.when(digits.rlike(_NUMBER_PATTERN), digits).cast("double"))
    )


def parse_number(text: Column) -> Column:
    """Parse a stripped cell as a double, or return null if invalid."""
    return digits_to_double(drop_separators(text))


def to_stored_type(column_name: str, value: Column) -> Column:
    """Cast a cleaned or parsed value to the storage type of ``column_name``, or return null if the cast fails.

    Ids and quantities are truncated to integers; monetary amounts are rounded half away from zero.
    """
    if column_name in ID_COLUMNS:
        value = F.when(value.rlike(_ID_PATTERN), F.substring_index(value, ".", 1))
    return value.try_cast(STORED_TYPES[column_name])
