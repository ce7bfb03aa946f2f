"""Populate a sales fact table from separate order and order line streams.

A line can arrive at any time before or after its order. Spark's stream-stream join would therefore keep every line
in state indefinitely and send all lines of a large order to one task. This module buffers only unmatched lines, in
a table that is committed in the same transaction as the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillmart.functions.dates import date_key
from tillmart.functions.text import clean_text
from tillmart.operators.lookup import lookup
from tillmart.operators.series import build_range_filter
from tillmart.reports.listings import with_customer
from tillmart.schema import AMOUNT_TYPE, PRODUTO, Table
from tillmart.session import run_concurrently
from tillmart.sources.scratch import materialize
from tillmart.sources.store import Draft, Store
from tillmart.streaming.sinks import CompactingTable, start_transactional_stream

_ORDER_COLUMNS = {"order_date_sk": "int", "ship_date_sk": "int", "ship_mode": "string"}

LIVE_FACTS = CompactingTable(
    Table(
        "live_facts",
        {
            "id_item": "bigint",
            "dd_order_id": "string",
            "customer_id": "string",
            "product_id": "string",
        }
        | _ORDER_COLUMNS
        | {"sales": AMOUNT_TYPE},
    )
)
PENDING_LINES = Table(
    "waiting_lines",
    {
        "id_item": "bigint",
        "id_pedido": "bigint",
        "product_id": "string",
        "sales": AMOUNT_TYPE,
    },
    sliced_by="id_pedido",
)
_SEEN_ORDERS = CompactingTable(
    Table(
        "seen_orders",
        {"id_pedido": "bigint", "dd_order_id": "string", "customer_id": "string"}
        | _ORDER_COLUMNS,
    )
)


def start_fact_stream(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append each line to :data:`LIVE_FACTS` once its order has arrived, if its product and customer exist."""

    def join_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_orders, new_lines = run_concurrently(
            batch_df.sparkSession,
            lambda: materialize(
                _enrich_orders(batch_df.filter("id_item IS NULL"), customers)
            ),
            lambda: materialize(
                _enrich_lines(batch_df.filter("id_item IS NOT NULL"), products)
            ),
        )
        # Prune earlier orders by the new lines' join key range, and pending lines to folders that match a new order.
        earlier_orders = _SEEN_ORDERS.read(draft).filter(
            build_range_filter(new_lines, "id_pedido")
        )
        range_filter = build_range_filter(new_orders, "id_pedido")
        new_order_ids = new_orders.select("id_pedido")
        matched_folders = draft.folders_holding(
            PENDING_LINES,
            lambda df: lookup(
                df.filter(range_filter), new_order_ids, "id_pedido", "left_semi"
            ),
        )
        candidate_lines = draft.read_folders(
            PENDING_LINES, matched_folders
        ).unionByName(new_lines)
        candidate_orders = earlier_orders.unionByName(new_orders).withColumn(
            "has_order", lit(True)
        )
        joined = materialize(
            lookup(candidate_lines, candidate_orders, "id_pedido", "left")
        )
        draft.folders[PENDING_LINES.name] = sorted(
            set(draft.folders[PENDING_LINES.name]) - set(matched_folders)
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: LIVE_FACTS.add(draft, joined.filter("customer_id IS NOT NULL")),
            lambda: draft.append(PENDING_LINES, joined.filter("has_order IS NULL")),
            lambda: _SEEN_ORDERS.add(draft, new_orders),
        )

    store.create(PENDING_LINES)
    combined_stream = orders.unionByName(lines, allowMissingColumns=True)
    return start_transactional_stream(
        combined_stream, store, LIVE_FACTS.table.name, join_batch, every
    )


def _enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add customer IDs and date keys. Orders without a customer are kept so their lines don't stay pending forever."""
    return with_customer(orders, customers, "customer_id").select(
        "id_pedido",
        col("order_id").alias("dd_order_id"),
        "customer_id",
        date_key("order_date").alias("order_date_sk"),
        date_key("ship_date").alias("ship_date_sk"),
        clean_text("ship_mode").alias("ship_mode"),
    )


def _enrich_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    lines_with_products = lookup(lines, products.select(*PRODUTO.unique), "id_produto")
    return lines_with_products.selectExpr(
        "id_item", "id_pedido", "product_id", "valor_total AS sales"
    )
