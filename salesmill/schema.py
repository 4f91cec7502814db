"""Column definitions and schemas for the sales tables."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Field(NamedTuple):
    """A business column's name, CSV header, storage type and maximum text length in a database."""

    name: str
    header: str
    stored_type: str
    text_width: int

    @property
    def plain_header(self) -> str:
        """The CSV header with spaces replaced by underscores and the accent removed."""
        return self.header.replace(" ", "_").replace("í", "i")


# Columns of the sales extract, in source order.
FIELDS = (
    Field("sale_date", "Fecha Venta", "date", 50),
    Field("customer_id", "Nit", "bigint", 50),
    Field("customer_name", "Nombre Cliente", "string", 255),
    Field("customer_type", "Tipo Cliente", "string", 100),
    Field("branch", "Sucursal", "string", 50),
    Field("dept_code", "Cod_Depto", "int", 50),
    Field("municipality_code", "Cod_Municipio", "int", 50),
    Field("seller_code", "Cod_Vendedor", "string", 30),
    Field("category_code", "Cod_Categoria", "string", 30),
    Field("category_name", "Nombre Categoría", "string", 100),
    Field("line_code", "Cod_Linea", "string", 30),
    Field("line_name", "Nombre Linea", "string", 100),
    Field("product_code", "Cod_Producto", "string", 30),
    Field("quantity", "Cantidad", "int", 50),
    Field("unit_price", "Precio Unit", "decimal(12,2)", 50),
    Field("unit_cost", "Costo Unit", "decimal(12,2)", 50),
    Field("sale_amount", "Venta", "decimal(15,2)", 50),
    Field("cost_amount", "Costos", "decimal(15,2)", 50),
)

BUSINESS_COLUMNS = tuple(field.name for field in FIELDS)
ID_COLUMNS = ("customer_id", "dept_code", "municipality_code")
MONEY_COLUMNS = ("unit_price", "unit_cost", "sale_amount", "cost_amount")
NUMBER_COLUMNS = ("quantity", *MONEY_COLUMNS)
MARGIN_COLUMNS = ("unit_margin", "unit_margin_pct", "sale_margin", "sale_margin_pct")
PERCENT_COLUMNS = ("unit_margin_pct", "sale_margin_pct")
CALENDAR_COLUMNS = (
    "year",
    "month",
    "day",
    "quarter",
    "weekday",
    "month_name",
    "year_month",
    "period_key",
)

# Deduplication key: rows that match on these columns represent the same sale.
BUSINESS_KEY = (
    "customer_id",
    "branch",
    "seller_code",
    "product_code",
    "quantity",
    "sale_date",
)
DETAIL_COLUMNS = tuple(name for name in BUSINESS_COLUMNS if name not in BUSINESS_KEY)

SALE_COLUMNS = (*BUSINESS_COLUMNS, *MARGIN_COLUMNS)
SILVER_COLUMNS = (*SALE_COLUMNS, "has_contradiction")
GOLD_COLUMNS = ("sale_date", *CALENDAR_COLUMNS, *SALE_COLUMNS[1:])

# Margin percentages use the same precision as amounts, since a sale far below cost can lose more than 999.99%.
MARGIN_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(25,2)"
STORED_TYPES = {
    **{field.name: field.stored_type for field in FIELDS},
    **dict.fromkeys(MARGIN_COLUMNS, MARGIN_TYPE),
    **dict.fromkeys(
        ("year", "month", "day", "quarter", "weekday", "period_key"), "int"
    ),
    **dict.fromkeys(("month_name", "year_month"), "string"),
    "has_contradiction": "boolean",
}


def _build_schema_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {STORED_TYPES[name]}" for name in columns)


_STRING_COLUMNS_DDL = ", ".join(f"{name} string" for name in BUSINESS_COLUMNS)

# Input tables.
RAW_SCHEMA = f"row_id bigint, {_STRING_COLUMNS_DDL}, loaded_at timestamp_ntz"
LEDGER_SCHEMA = (
    f"sale_id bigint, {_build_schema_ddl(BUSINESS_COLUMNS)}, posted_at timestamp_ntz"
)
CSV_RECORD_SCHEMA = (
    "file_name string, record_no bigint, csv_text string, received_at timestamp_ntz"
)

# Lake layers. key_hash is the hash of the business key before it is cast to the storage types.
BRONZE_SCHEMA = f"file_name string, row_id bigint, {_STRING_COLUMNS_DDL}, loaded_at timestamp, period_key int, delivery string"
SILVER_SCHEMA = f"{_build_schema_ddl(SILVER_COLUMNS)}, key_hash bigint, processed_at timestamp, period_key int"
GOLD_SCHEMA = (
    f"{_build_schema_ddl(GOLD_COLUMNS)}, key_hash bigint, processed_at timestamp"
)
GOLD_HISTORY_SCHEMA = (
    f"sale_id bigint, {_build_schema_ddl(GOLD_COLUMNS)}, processed_at timestamp"
)
METRICS_SCHEMA = "model string, metric string, value decimal(18,2), description string, run_at timestamp"
