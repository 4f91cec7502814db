"""Split CSV records into string fields.

``from_csv`` needs the field count up front and cannot distinguish an empty last field from a missing one. Source
files vary in column count and order, so each record is split into a variable-length array instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTE = '"'
_FIELD_AND_COMMA = r'\G((?:"[^"]*")++|[^,]*),'


def split_record(record: Column) -> Column:
    """Split a record into an array of string fields, preserving any quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains(_QUOTE), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes inside them."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner, F.lit(_QUOTE * 2), F.lit(_QUOTE))
    return F.when(
        field.startswith(_QUOTE) & field.endswith(_QUOTE), unescaped
    ).otherwise(field)
