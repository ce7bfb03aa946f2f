"""Upsert customers and orders from a stream of staged rows. Both tables have one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tillmart.functions.money import sum_or_zero
from tillmart.functions.text import clean_columns
from tillmart.operators.merge import latest_per_key, resolve_surrogate_keys
from tillmart.plans.normalize import (
    HAS_HEADER,
    ORDER_HEADER_COLUMNS,
    build_header_candidate,
    last_id,
    select_staged_attributes,
)
from tillmart.schema import CLIENTE, SALES_RAW, TOTAL_TYPE, Table
from tillmart.sources.scratch import materialize
from tillmart.sources.store import Draft, Snapshot, Store
from tillmart.streaming.sinks import merge_into, start_transactional_stream

_CUSTOMER_ID_WATERMARK = "last_id.current_customers"


def _merge_customers(df: DataFrame) -> DataFrame:
    return latest_per_key(df, "customer_id", "last_load", CLIENTE.attributes)


def _merge_orders(df: DataFrame) -> DataFrame:
    orders = df.groupBy("order_id").agg(
        F.min(build_header_candidate("load_date")).alias("header"),
        F.sum("line_count").alias("line_count"),
        sum_or_zero("total_sales").alias("total_sales"),
    )
    header_columns = (
        f"header.{field}" for field in (*ORDER_HEADER_COLUMNS, "load_date")
    )
    return orders.select("order_id", *header_columns, "line_count", "total_sales")


def _staged_types(*columns: str) -> dict[str, str]:
    return {column: SALES_RAW.types[column] for column in columns}


CURRENT_CUSTOMERS = Table(
    "current_customers",
    {**CLIENTE.types, "last_load": "date"},
    *CLIENTE.unique,
    sliced_by="customer_id",
)

ORDER_TOTALS = Table(
    "order_totals",
    {
        **_staged_types("order_id", *ORDER_HEADER_COLUMNS, "load_date"),
        "line_count": "bigint",
        "total_sales": TOTAL_TYPE,
    },
    sliced_by="order_id",
)


def upsert_customers(
    staged: DataFrame, stored: Snapshot, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts into :data:`CURRENT_CUSTOMERS`, seeded with the customers in ``stored``.

    Each customer takes the values from their latest load, so a late-arriving older load overwrites nothing. Existing
    surrogate keys are preserved, and new customers get keys above any that ``stored`` contains or references.
    """

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        def merge_updates(existing: DataFrame) -> DataFrame:
            latest = _merge_customers(existing.drop(CLIENTE.key).unionByName(updates))
            with_keys, draft.marks[_CUSTOMER_ID_WATERMARK] = resolve_surrogate_keys(
                latest, existing, CURRENT_CUSTOMERS, draft.marks[_CUSTOMER_ID_WATERMARK]
            )
            return with_keys

        updates = materialize(_merge_customers(batch_df))
        merge_into(draft, CURRENT_CUSTOMERS, updates, merge_updates)

    with store.transaction() as initial_draft:
        if CURRENT_CUSTOMERS not in initial_draft:
            initial_draft.folders[CURRENT_CUSTOMERS.name] = stored.folders[CLIENTE.name]
            initial_draft.marks[_CUSTOMER_ID_WATERMARK] = last_id(
                Draft(store.root, stored), CLIENTE
            )
    records = select_staged_attributes(staged, CLIENTE, "load_date").withColumnRenamed(
        "load_date", "last_load"
    )
    return start_transactional_stream(
        records, store, CURRENT_CUSTOMERS.name, upsert_batch, every
    )


def assemble_orders(
    staged: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each order's earliest header and line totals. Read the result with :func:`assembled_orders`."""
    order_rows = staged.filter("order_id IS NOT NULL").select(
        *clean_columns("order_id", *ORDER_HEADER_COLUMNS, "load_date"),
        expr("IF(product_id IS NULL, 0L, 1L) AS line_count"),
        expr("IF(product_id IS NULL, NULL, sales) AS total_sales"),
    )

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        updates = materialize(_merge_orders(batch_df))
        merge_into(
            draft,
            ORDER_TOTALS,
            updates,
            lambda existing: _merge_orders(existing.unionByName(updates)),
        )

    store.create(ORDER_TOTALS)
    return start_transactional_stream(
        order_rows, store, ORDER_TOTALS.name, upsert_batch, every
    )


def assembled_orders(snapshot: Snapshot) -> DataFrame:
    """Return the orders that have a header. Totals include lines that arrived before the header."""
    return snapshot.read(ORDER_TOTALS).filter(HAS_HEADER).drop("load_date")
