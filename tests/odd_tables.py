"""Small input tables in which almost every row is an edge case. The data is synthetic and deliberately corrupted."""

from __future__ import annotations

import csv
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from salesmill.schema import BUSINESS_COLUMNS, ID_COLUMNS, MONEY_COLUMNS, NUMBER_COLUMNS
from salesmill.sources.inputs import SCHEMAS, table_path
from tests.samples import (
    HEADER,
    RAW_SALE,
    csv_text,
    make_ledger_rows,
    make_raw_rows,
    make_record_rows,
)

MISSING_VALUES = [
    None,
    "",
    "NA",
    "#N/A N/A",
    "null",
    " NA ",
    "  ",
    "\N{NO-BREAK SPACE}",
]
PADDING = [" ", "\t", "\r\n", "\N{EM SPACE}", "\N{IDEOGRAPHIC SPACE}", "\x85"]
DATES = [
    "3/4/2024",
    "2024-3-4",
    "03-04-2024",
    "13/01/2024",
    "2/29/2024",
    "1/1/1678",
    "12/31/2261",
    "2025-01-01",
]
BAD_DATES = [
    "2/29/2023",
    "13-01-2024",
    "1/1/1677",
    "1/1/2262",
    "0/0/2024",
    "3/4/24",
    "2024-03-04 10:00",
    "today",
]
NUMBERS = [
    "2.0",
    "2.5",
    "-1.5",
    "0",
    "-0",
    "1 200",
    "1.2e3",
    "10.125",
    "1.005",
    ".5",
    "1.234,56",
    "7702001001234",
]
BAD_NUMBERS = [
    "-",
    "(5)",
    "$5",
    "5f",
    "1d",
    "0x1p3",
    "inf",
    "1e999",
    "1.2.3",
    "\N{ARABIC-INDIC DIGIT FIVE}",
    "5\x01",
]
IDS = ["007", "7.0", "+7.", "-7", "8", "7-4", "abc", "1e3", "2147483648", "9" * 25]
TEXTS = [
    "ana",
    "AÑA",
    "AN\N{COMBINING TILDE}A",
    'A "B", C\\',
    '"',
    "two\nlines",
    "O'NEIL",
    "\N{HAMMER}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "~",
    "é" * 255,
]


def write_edge_case_tables(output_dir: str) -> None:
    rng = random.Random(5)
    tables = {
        "raw_sales": make_raw_rows(
            _random_dirty_sale(rng) | {"loaded_at": _random_timestamp(rng)}
            for _ in range(900)
        ),
        "raw_sales_late": make_raw_rows(_random_dirty_sale(rng) for _ in range(300)),
        "sales_csv": make_record_rows(_files(rng)),
        "sales_ledger": make_ledger_rows(_random_typed_sale(rng) for _ in range(600)),
    }
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, _arrow_schema(SCHEMAS[name])),
            table_path(output_dir, name),
        )


def _arrow_schema(schema_ddl: str) -> pa.Schema:
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE TABLE shape ({schema_ddl.replace('timestamp_ntz', 'timestamp')})"
        )
        return conn.table("shape").to_arrow_table().schema


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 3, 1) + timedelta(
        days=rng.randrange(9), microseconds=-rng.randrange(2)
    )


def _random_dirty_value(rng: random.Random, column: str) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(MISSING_VALUES)
    if rng.random() < 0.3:
        return rng.choice(PADDING) + RAW_SALE[column] + rng.choice(PADDING)
    if column == "sale_date":
        return rng.choice(DATES + BAD_DATES)
    return rng.choice(
        NUMBERS + BAD_NUMBERS
        if column in NUMBER_COLUMNS
        else IDS if column in ID_COLUMNS else TEXTS
    )


def _random_dirty_sale(rng: random.Random) -> dict[str, str | None]:
    """Generate a dirty sale. About a third share one hot key; the rest use a small key space, so duplicates are common."""
    key_id = 0 if rng.random() < 1 / 3 else rng.randrange(300)
    key = {
        "product_code": f"P{key_id}",
        "sale_date": DATES[key_id % len(DATES)],
        "customer_id": str(key_id % 30),
    }
    return (
        RAW_SALE
        | key
        | {
            column: _random_dirty_value(rng, column)
            for column in rng.sample(BUSINESS_COLUMNS, rng.randrange(4))
        }
    )


def _files(rng: random.Random) -> dict[str, list[str | None]]:
    def generate_sales(count: int) -> list[list[str | None]]:
        return [list(_random_dirty_sale(rng).values()) for _ in range(count)]

    header = csv_text(HEADER)
    return {
        "plain.csv": [
            header,
            *map(csv_text, generate_sales(200)),
            "",
            "," * 17,
            "," * 18,
            "short,record",
            " ",
            header,
        ],
        "marked.csv": [
            f"\N{ZERO WIDTH NO-BREAK SPACE}{csv_text(HEADER, csv.QUOTE_ALL)}"
        ]
        + [csv_text(sale, csv.QUOTE_ALL) for sale in generate_sales(60)],
        "reversed.csv": [
            csv_text(["Note", *fields[::-1]])
            for fields in [HEADER, *generate_sales(60)]
        ],
        "underscores.csv": [
            header.replace(" ", "_").replace("í", "i"),
            *map(csv_text, generate_sales(30)),
        ],
        "twice.csv": [
            csv_text([*HEADER, "Nit"]),
            *(csv_text([*sale, "99"]) for sale in generate_sales(10)),
        ],
        "misspelled.csv": [
            header.replace("Nit", "NIT").replace("í", "i"),
            *map(csv_text, generate_sales(5)),
            "",
        ],
        "headless.csv": [None, *map(csv_text, generate_sales(3))],
        "blank_header.csv": ["", *map(csv_text, generate_sales(3))],
        "header_only.csv": [header],
    }


def _random_typed_sale(rng: random.Random) -> dict:
    amounts = [
        0,
        1,
        100,
        100,
        799,
        800,
        -100,
        Decimal("0.01"),
        rng.randrange(10 ** rng.randrange(1, 7)),
    ]
    sale = {
        "sale_date": date(
            rng.choice([2021, 2022]), rng.choice([1, 2, 6, 12]), rng.randrange(1, 29)
        ),
        "customer_id": rng.choice([None, 7, rng.randrange(40)]),
        "quantity": rng.choice([None, -1, 0, 1, 2, 50, rng.randrange(400)]),
        "posted_at": _random_timestamp(rng),
    }
    sale |= {
        column: None if rng.random() < 0.15 else Decimal(rng.choice(amounts))
        for column in MONEY_COLUMNS
    }
    sale |= {
        column: rng.choice(["", " ", *TEXTS])
        for column in ("branch", "seller_code", "product_code")
    }
    nullable_columns = ("customer_name", "customer_type", "category_name", "line_name")
    return sale | {
        column: rng.choice([None, "", *TEXTS]) for column in nullable_columns
    }
