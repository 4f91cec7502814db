"""Row-level sales transformations: clean values, parse them, add margins and cast to storage types.

Every step passes other columns through and supports streaming DataFrames. Column expressions are cached
per process, because building them takes several hundred JVM calls.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmill.functions.calendar import CALENDAR_SQL
from salesmill.functions.cells import clean_cell
from salesmill.functions.dates import detect_date_format, is_ambiguous, parse_date
from salesmill.functions.evaluation import evaluate_once
from salesmill.functions.margins import MARGIN_SQL
from salesmill.functions.numbers import (
    drop_separators,
    finite_or_null,
    digits_to_double,
    to_stored_type,
)
from salesmill.schema import (
    BUSINESS_COLUMNS,
    BUSINESS_KEY,
    CALENDAR_COLUMNS,
    ID_COLUMNS,
    MARGIN_COLUMNS,
    MONEY_COLUMNS,
    NUMBER_COLUMNS,
)

Projection = dict[str, Column]

CONVERTED_COLUMNS = (*ID_COLUMNS, *NUMBER_COLUMNS, *MARGIN_COLUMNS)


def clean_raw(raw: DataFrame) -> DataFrame:
    """Clean raw rows for Bronze: replace missing-value markers with null and trim all other values."""
    return _apply_projections(raw, _clean_projection())


def parse_bronze(bronze: DataFrame) -> DataFrame:
    """Parse the date and the five numeric columns, and add the four margins, without rounding.

    Also adds ``key_hash`` and ``has_key``, which is true when no business key column is null. IDs remain strings,
    because ``007`` and ``7`` are different customers until after deduplication.
    """
    return _apply_projections(
        bronze,
        _digits_projection(NUMBER_COLUMNS),
        _numbers_projection(NUMBER_COLUMNS) | _date_projection(),
        _margins_projection() | _key(),
    )


def parse_key(bronze: DataFrame) -> DataFrame:
    """Parse only the business key columns. Use this when most rows will then be filtered out by key."""
    return _apply_projections(
        bronze,
        _digits_projection(("quantity",)),
        _numbers_projection(("quantity",)) | _date_projection(),
        _key(),
    )


def parse_amounts(bronze: DataFrame) -> DataFrame:
    """Parse the monetary columns and add margins: the steps of ``parse_bronze`` that ``parse_key`` skips."""
    return _apply_projections(
        bronze,
        _digits_projection(MONEY_COLUMNS),
        _numbers_projection(MONEY_COLUMNS),
        _margins_projection(),
    )


def filter_complete_keys(bronze: DataFrame) -> DataFrame:
    """Apply ``parse_key`` and keep only the rows with a complete business key."""
    return where_parsed(parse_key(bronze), F.col("has_key"))


def parse_date_with_format(bronze: DataFrame) -> DataFrame:
    """Parse only the date, adding ``date_format`` and the ``ambiguous`` flag."""
    date_text = F.col("date_text")
    sale_date = F.col("sale_date")
    format_columns = {
        "date_format": detect_date_format(date_text, sale_date),
        "ambiguous": is_ambiguous(date_text, sale_date),
    }
    return _apply_projections(
        bronze, {"date_text": sale_date}, _date_projection(), format_columns
    ).drop("date_text")


def with_sale_month(bronze: DataFrame) -> DataFrame:
    """Add ``period_key`` to rows whose date is still a string; it is null if the date cannot be parsed."""
    parsed = _apply_projections(
        bronze, {"date_text": F.col("sale_date")}, _date_projection()
    )
    return (
        with_calendar(parsed, "period_key")
        .withColumn("sale_date", F.col("date_text"))
        .drop("date_text")
    )


def to_stored_types(
    parsed: DataFrame, columns: tuple[str, ...] = CONVERTED_COLUMNS
) -> DataFrame:
    """Cast parsed columns to Silver's storage types. Values that do not fit become null."""
    return _apply_projections(parsed, _stored_types_projection(columns))


def with_margins(typed_sales: DataFrame) -> DataFrame:
    """Add the four margins to sales whose monetary columns are already decimals, so subtraction is exact."""
    return typed_sales.withColumns(
        {name: F.expr(sql) for name, sql in MARGIN_SQL.items()}
    )


def with_calendar(sales: DataFrame, *columns: str) -> DataFrame:
    """Add the given calendar columns, derived from ``sale_date``. Defaults to all eight."""
    return sales.withColumns(
        {name: F.expr(CALENDAR_SQL[name]) for name in columns or CALENDAR_COLUMNS}
    )


def as_gold(typed_sales: DataFrame) -> DataFrame:
    """Enrich typed sales with the margin and calendar columns that the summaries and models require."""
    return with_calendar(with_margins(typed_sales))


def where_parsed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on newly parsed columns without triggering predicate pushdown.

    Spark would push a plain filter below the projection, inlining the parsing expressions many times.
    A generator that emits zero or one row is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def _apply_projections(df: DataFrame, *projections: Projection) -> DataFrame:
    for projection in projections:
        df = df.withColumns(projection)
    return df


@cache
def _clean_projection() -> Projection:
    return {name: evaluate_once(clean_cell(F.col(name))) for name in BUSINESS_COLUMNS}


@cache
def _date_projection() -> Projection:
    return {"sale_date": evaluate_once(parse_date(F.col("sale_date")))}


@cache
def _digits_projection(columns: tuple[str, ...]) -> Projection:
    """Strip separators in a separate projection, so the work is not repeated for each reference to the result."""
    return {name: evaluate_once(drop_separators(F.col(name))) for name in columns}


@cache
def _numbers_projection(columns: tuple[str, ...]) -> Projection:
    return {name: digits_to_double(F.col(name)) for name in columns}


@cache
def _key() -> Projection:
    has_key_sql = " AND ".join(f"{name} IS NOT NULL" for name in BUSINESS_KEY)
    return {"key_hash": F.xxhash64(*BUSINESS_KEY), "has_key": F.expr(has_key_sql)}


@cache
def _margins_projection() -> Projection:
    return {
        name: evaluate_once(finite_or_null(F.expr(sql)))
        for name, sql in MARGIN_SQL.items()
    }


@cache
def _stored_types_projection(columns: tuple[str, ...]) -> Projection:
    return {name: evaluate_once(to_stored_type(name, F.col(name))) for name in columns}
