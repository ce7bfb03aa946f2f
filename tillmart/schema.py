"""Warehouse table definitions, with their column types and constraints.

There are three layers. *Staging* holds order lines as they were received. The *operational* layer holds them
normalised into customers (``cliente``), products (``produto``), orders (``pedido``) and order lines
(``pedido_item``). The *star schema* holds one sales fact table and its four dimensions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

AMOUNT_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(24,2)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and storage layout.

    ``key`` and ``business_key`` are unique and non-null; ``required`` lists the other non-null columns. ``parents``
    maps each foreign key to the table whose ``key`` it references, and ``computed`` maps each derived column to the
    SQL expression it must equal. ``sliced_by`` partitions the table into one directory (slice) per ID range, or per
    hash bucket for a string column, so that a change rewrites only the affected slices. Set a fixed ``slice_width``
    when the ranges are few and meaningful to readers, such as the years of a date key. A ``compact`` table uses
    delta encoding for IDs and keys, and stronger compression.
    """

    name: str
    types: Mapping[str, str]
    key: str | None = None
    business_key: str | None = None
    required: tuple[str, ...] = ()
    parents: Mapping[str, Table] = field(default_factory=dict)
    computed: Mapping[str, str] = field(default_factory=dict)
    partitioned_by: tuple[str, ...] = ()
    sliced_by: str | None = None
    slice_width: int | None = None
    compact: bool = False

    @classmethod
    def like(
        cls, name: str, df: DataFrame, partitioned_by: tuple[str, ...] = ()
    ) -> Table:
        """Create a table definition with the schema of ``df`` and no constraints."""
        return cls(name, dict(df.dtypes), partitioned_by=partitioned_by)

    @property
    def unconstrained(self) -> Table:
        """A copy of this definition without constraints, for writing rows that are validated afterwards."""
        return replace(
            self, key=None, business_key=None, required=(), parents={}, computed={}
        )

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in self.types.items()
        )

    @property
    def unique(self) -> list[str]:
        """The primary key and business key columns, where defined."""
        return [column for column in (self.key, self.business_key) if column]

    @property
    def not_null(self) -> list[str]:
        return [*self.unique, *self.required]

    @property
    def attributes(self) -> list[str]:
        """All columns other than the primary key and business key."""
        return [column for column in self.types if column not in self.unique]

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer knows is empty, so it can eliminate joins with it."""
        null_exprs = [
            f"CAST(NULL AS {sql_type}) AS `{column}`"
            for column, sql_type in self.types.items()
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)


def _string_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


_CUSTOMER_COLUMNS = _string_columns(
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
)
_PRODUCT_COLUMNS = _string_columns(
    "product_id", "product_name", "category", "sub_category"
)

# An order line as the source system exports it.
SOURCE_LINE = Table(
    "sales_raw",
    {
        "row_id": "bigint",
        "order_id": "string",
        "order_date": "date",
        "ship_date": "date",
        "ship_mode": "string",
        **_CUSTOMER_COLUMNS,
        **_string_columns("product_id", "category", "sub_category", "product_name"),
        "sales": AMOUNT_TYPE,
    },
)

# Staging adds the load date and, for lines loaded from a file, the source file name.
SALES_RAW = Table(
    "sales_raw", {**SOURCE_LINE.types, "load_date": "date", "file_name": "string"}
)

CLIENTE = Table(
    "cliente",
    {"id_cliente": "bigint", **_CUSTOMER_COLUMNS},
    key="id_cliente",
    business_key="customer_id",
    compact=True,
)

PRODUTO = Table(
    "produto",
    {"id_produto": "bigint", **_PRODUCT_COLUMNS},
    key="id_produto",
    business_key="product_id",
    compact=True,
)

PEDIDO = Table(
    "pedido",
    {
        "id_pedido": "bigint",
        "order_id": "string",
        "id_cliente": "bigint",
        "order_date": "date",
        "ship_date": "date",
        "ship_mode": "string",
        "created_at": "timestamp_ntz",
    },
    key="id_pedido",
    business_key="order_id",
    required=("id_cliente", "order_date"),
    parents={"id_cliente": CLIENTE},
    sliced_by="id_pedido",
    compact=True,
)

PEDIDO_ITEM = Table(
    "pedido_item",
    {
        "id_item": "bigint",
        "id_pedido": "bigint",
        "id_produto": "bigint",
        "quantidade": "int",
        "preco_unitario": AMOUNT_TYPE,
        "valor_total": AMOUNT_TYPE,
    },
    key="id_item",
    required=("id_pedido", "id_produto", "quantidade", "preco_unitario"),
    parents={"id_pedido": PEDIDO, "id_produto": PRODUTO},
    computed={"valor_total": "quantidade * preco_unitario"},
    sliced_by="id_pedido",
    compact=True,
)

DIM_CUSTOMER = Table(
    "dim_customer",
    {"customer_sk": "bigint", **_CUSTOMER_COLUMNS},
    key="customer_sk",
    business_key="customer_id",
)

DIM_PRODUCT = Table(
    "dim_product",
    {"product_sk": "bigint", **_PRODUCT_COLUMNS},
    key="product_sk",
    business_key="product_id",
)

DIM_DATE = Table(
    "dim_date",
    {
        "date_sk": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "int",
        "is_weekend": "boolean",
    },
    key="date_sk",
    business_key="full_date",
    required=("year", "quarter", "month", "day", "day_of_week", "is_weekend"),
)

DIM_SHIP_MODE = Table(
    "dim_ship_mode",
    {"ship_mode_sk": "bigint", "ship_mode": "string"},
    key="ship_mode_sk",
    business_key="ship_mode",
)

FACT_SALES = Table(
    "fact_sales",
    {
        "fact_id": "bigint",
        "customer_sk": "bigint",
        "product_sk": "bigint",
        "order_date_sk": "int",
        "ship_date_sk": "int",
        "ship_mode_sk": "bigint",
        "dd_order_id": "string",
        "sales": AMOUNT_TYPE,
    },
    key="fact_id",
    required=("customer_sk", "product_sk", "order_date_sk", "sales"),
    parents={
        "customer_sk": DIM_CUSTOMER,
        "product_sk": DIM_PRODUCT,
        "order_date_sk": DIM_DATE,
        "ship_date_sk": DIM_DATE,
        "ship_mode_sk": DIM_SHIP_MODE,
    },
    # Date keys are yyyymmdd, so each slice covers one year.
    sliced_by="order_date_sk",
    slice_width=10_000,
    compact=True,
)

# Each layer's tables in dependency order, parents before children.
OPERATIONAL_TABLES = (CLIENTE, PRODUTO, PEDIDO, PEDIDO_ITEM)
DIMENSION_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, DIM_SHIP_MODE)
STAR_TABLES = (*DIMENSION_TABLES, FACT_SALES)

# Tables whose rows are overwritten by loads, keyed by the entity name used in audits.
ENTITIES = {"customer": CLIENTE, "product": PRODUTO}
