"""Builders for small test inputs. All names and amounts are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmill.functions.literals import create_literal_df
from salesmill.schema import (
    BUSINESS_COLUMNS,
    CSV_RECORD_SCHEMA,
    FIELDS,
    LEDGER_SCHEMA,
    RAW_SCHEMA,
)

HEADER = [field.header for field in FIELDS]
LOAD_TIMESTAMP = datetime(2024, 3, 5, 23, 30)

RAW_SALE = {
    "sale_date": "03/04/2024",
    "customer_id": "7",
    "customer_name": "ANA",
    "customer_type": "RETAIL",
    "branch": "NORTH",
    "dept_code": "5",
    "municipality_code": "5001",
    "seller_code": "V1",
    "category_code": "C1",
    "category_name": "TOOLS",
    "line_code": "L1",
    "line_name": "DRILLS",
    "product_code": "P1",
    "quantity": "2",
    "unit_price": "600",
    "unit_cost": "450",
    "sale_amount": "1,200.00",
    "cost_amount": "900",
}

TYPED_SALE = RAW_SALE | {
    "sale_date": date(2023, 3, 4),
    "customer_id": 7,
    "dept_code": 5,
    "municipality_code": 5001,
    "quantity": 2,
    "unit_price": Decimal("600.00"),
    "unit_cost": Decimal("450.00"),
    "sale_amount": Decimal("1200.00"),
    "cost_amount": Decimal("900.00"),
}


def make_df(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    string_rows = [
        {name: None if value is None else str(value) for name, value in row.items()}
        for row in rows
    ]
    fields = StructType.fromDDL(schema)
    string_df = create_literal_df(
        spark, string_rows, ", ".join(f"{field.name} string" for field in fields)
    )
    return string_df.selectExpr(
        *(f"CAST({field.name} AS {field.dataType.simpleString()})" for field in fields)
    )


def make_raw_rows(overrides: Iterable[Mapping]) -> list[dict]:
    return [
        {"row_id": n, **RAW_SALE, "loaded_at": LOAD_TIMESTAMP, **override}
        for n, override in enumerate(overrides, 1)
    ]


def make_ledger_rows(overrides: Iterable[Mapping]) -> list[dict]:
    return [
        {"sale_id": n, **TYPED_SALE, "posted_at": LOAD_TIMESTAMP, **override}
        for n, override in enumerate(overrides, 1)
    ]


def make_record_rows(files: Mapping[str, Sequence[str | None]]) -> list[dict]:
    """Build one row per CSV record, numbered from 0 within each file. A None entry skips that record number."""
    return [
        {
            "file_name": name,
            "record_no": n,
            "csv_text": text,
            "received_at": LOAD_TIMESTAMP,
        }
        for name, texts in files.items()
        for n, text in enumerate(texts)
        if text is not None
    ]


def make_raw_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build a raw DataFrame with one row per mapping, each overriding the defaults in RAW_SALE."""
    return make_df(spark, make_raw_rows(overrides), RAW_SCHEMA)


def make_ledger_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build a typed ledger DataFrame with one row per mapping, each overriding the defaults in TYPED_SALE."""
    return make_df(spark, make_ledger_rows(overrides), LEDGER_SCHEMA)


def make_records_df(
    spark: SparkSession, files: Mapping[str, Sequence[str | None]]
) -> DataFrame:
    return make_df(spark, make_record_rows(files), CSV_RECORD_SCHEMA)


def csv_text(fields: Iterable[str | None], quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_csv_sale(**overrides: str | None) -> str:
    return csv_text((RAW_SALE | overrides)[name] for name in BUSINESS_COLUMNS)
