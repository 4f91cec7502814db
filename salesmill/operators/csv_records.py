"""Convert CSV records to Bronze rows: validate each file's header and resolve the business columns by name.

The input has one row per record: ``file_name``, ``record_no`` (0 for the header) and ``csv_text``. An optional
``fault`` column holds reader errors. Every field is read as a string, so ``007`` keeps its leading zeros.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmill.functions.csv_fields import split_record, unquote
from salesmill.functions.evaluation import evaluate_once
from salesmill.functions.literals import typed_literal
from salesmill.operators.lookup import Lookup
from salesmill.operators.parsing import clean_raw, where_parsed
from salesmill.schema import BUSINESS_COLUMNS, FIELDS

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_IS_HEADER = "record_no = 0"
_IS_DATA = "record_no != 0 AND csv_text != ''"


def validate_headers(records_df: DataFrame) -> DataFrame:
    """Return one row per file with its header field count, missing required columns and data record count."""
    header = F.when(F.expr(_IS_HEADER), F.col("csv_text")).alias("header")
    counts_df = records_df.groupBy("file_name", header).agg(
        F.count_if(F.expr(_IS_DATA)).alias("records")
    )
    files_df = counts_df.groupBy("file_name").agg(
        F.max("header").alias("csv_text"), F.sum("records").alias("data_records")
    )
    return _with_layout(files_df).select(
        "file_name", "header_fields", "missing_columns", "accepted", "data_records"
    )


class ValidatedFiles:
    """Input files with their headers validated and their records split into valid and rejected."""

    def __init__(self, records_df: DataFrame) -> None:
        layouts_df = _with_layout(records_df.filter(_IS_HEADER))
        self._layouts = Lookup(
            layouts_df.select(
                "file_name", "header_fields", "missing_columns", "accepted", "positions"
            ),
            ["file_name"],
        )
        rejection_reason = (
            F.when(~F.coalesce("accepted", F.lit(False)), "bad_header")
            .when(F.col("fault").isNotNull(), F.col("fault"))
            .when(F.size("fields") > F.col("header_fields"), "too_many_fields")
            .alias("reason")
        )
        fault_sql = (
            "fault" if "fault" in records_df.columns else "string(NULL) AS fault"
        )
        data_df = records_df.filter(_IS_DATA).selectExpr(
            "file_name", "record_no", "csv_text", fault_sql
        )
        joined_df = self._layouts.join(data_df, "left", reused=True)
        self._records = joined_df.withColumn(
            "fields", split_record(F.col("csv_text"))
        ).select("*", rejection_reason)

    def headers(self) -> DataFrame:
        """Return the validation result for each file that has a header."""
        return self._layouts.table.drop("positions")

    def bronze_rows(self) -> DataFrame:
        """Return the cleaned fields of each valid record, with its file name and its record number as ``row_id``."""
        field_exprs = (
            f"get(fields, positions[{index}] - 1) AS {name}"
            for index, name in enumerate(BUSINESS_COLUMNS)
        )
        valid_df = where_parsed(self._records, F.col("reason").isNull())
        return clean_raw(
            valid_df.selectExpr(
                "file_name", "record_no AS row_id", *field_exprs
            ).withColumns(_unquote_projection())
        )

    def rejected_records(self) -> DataFrame:
        """Return the raw records rejected for an invalid file header, a reader error or too many fields."""
        rejected_df = where_parsed(self._records, F.col("reason").isNotNull())
        return rejected_df.select("file_name", "record_no", "reason", "csv_text")


def _with_layout(headers_df: DataFrame) -> DataFrame:
    for step in _layout_steps():
        headers_df = headers_df.withColumns(step)
    return headers_df


@cache
def _layout_steps() -> tuple[dict[str, Column], ...]:
    """Build the projections that validate a header's ``csv_text`` and find the business columns' 1-based ``positions``."""
    header_text = F.regexp_replace("csv_text", f"^{_BYTE_ORDER_MARK}", "")
    header_names = F.when(
        header_text != "", F.transform(split_record(header_text), unquote)
    ).otherwise(typed_literal([], "array<string>"))
    required = typed_literal(
        [[field.header, field.plain_header] for field in FIELDS], "array<array<string>>"
    )

    def find_position(aliases: Column) -> Column:
        return F.array_position(
            F.transform("names", lambda name: F.array_contains(aliases, name)), True
        ).cast("int")

    missing = F.zip_with(
        required,
        "positions",
        lambda aliases, position: F.when(position == 0, aliases[0]),
    )
    return (
        {"names": header_names},
        {
            "header_fields": F.size("names"),
            "positions": F.transform(required, find_position),
        },
        {
            "missing_columns": F.array_join(missing, ","),
            "accepted": ~F.array_contains("positions", 0),
        },
    )


@cache
def _unquote_projection() -> dict[str, Column]:
    return {name: evaluate_once(unquote(F.col(name))) for name in BUSINESS_COLUMNS}
