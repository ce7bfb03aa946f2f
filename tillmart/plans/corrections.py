"""Operational table corrections: delete orders, replace re-sent lines, and add placeholders for missing parent rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, trim

from tillmart.functions.text import clean_columns
from tillmart.operators.lookup import lookup
from tillmart.operators.merge import find_new_rows
from tillmart.operators.series import build_range_filter
from tillmart.plans.inserts import insert
from tillmart.plans.normalize import (
    deduplicate_staged_records,
    build_order_lines,
    update_id_watermarks,
    assign_new_ids,
)
from tillmart.schema import CLIENTE, PEDIDO, PEDIDO_ITEM, PRODUTO, SOURCE_LINE, Table
from tillmart.session import run_concurrently
from tillmart.sources.scratch import materialize
from tillmart.sources.store import Draft, Snapshot, Store

ORDER_DELETIONS = Table(
    "order_deletions", {"order_id": "string", "requested_at": "timestamp_ntz"}
)

# Metadata key for the version of the last correction. A mart loaded before it cannot be refreshed incrementally.
LAST_CORRECTION_MARK = "last_correction"

# Prefix for placeholder business keys. Cleansed keys contain no spaces, so loaded keys can never collide with these.
PLACEHOLDER_PREFIX = "unknown "


def delete_orders(store: Store, requests: DataFrame) -> Snapshot:
    """Atomically delete the orders listed in ``requests.order_id`` and their lines.

    Requested IDs are trimmed; null, unknown and duplicate IDs are ignored.
    """
    with store.transaction() as draft:
        requested_ids = requests.select(trim("order_id").alias("order_id")).distinct()
        ids_to_delete = materialize(
            draft.read(PEDIDO)
            .join(requested_ids, "order_id", "left_semi")
            .select("id_pedido")
        )
        if not ids_to_delete.isEmpty():
            run_concurrently(
                draft.spark,
                *(
                    partial(_take_away, draft, table, ids_to_delete)
                    for table in (PEDIDO, PEDIDO_ITEM)
                ),
            )
            draft.marks[LAST_CORRECTION_MARK] = draft.version
    return store.current()


def replace_resent_lines(store: Store, staged: DataFrame) -> DataFrame:
    """Replace all lines of each existing order that is re-sent in the batch, to avoid double-counting its sales.

    Staged rows are deduplicated on all source columns. New products are inserted; existing products, order headers
    and the lines of other orders are unchanged. Returns the inserted lines.
    """
    with store.transaction() as draft:
        staged_lines = staged.filter("product_id IS NOT NULL").selectExpr(
            *SOURCE_LINE.columns, "trim(order_id) AS order_key"
        )
        # Few staged orders already exist, so match on keys first to avoid shuffling full rows.
        existing_orders = draft.read(PEDIDO).selectExpr(
            "id_pedido", "order_id AS order_key"
        )
        resent_orders = materialize(
            existing_orders.join(
                staged_lines.select("order_key").distinct(), "order_key", "left_semi"
            )
        )
        if resent_orders.isEmpty():
            return PEDIDO_ITEM.empty(draft.spark)
        resent_lines = lookup(staged_lines, resent_orders, "order_key").distinct()
        resent_lines = materialize(
            resent_lines.select(
                "id_pedido", "sales", *clean_columns("product_id", *PRODUTO.attributes)
            )
        )

        def insert_new_products() -> None:
            new_products = find_new_rows(
                deduplicate_staged_records(resent_lines, PRODUTO),
                draft.read(PRODUTO),
                "product_id",
            )
            insert(draft, PRODUTO, assign_new_ids(draft, PRODUTO, new_products))

        # Record the ID watermarks before deleting the old lines so that their IDs aren't reused.
        update_id_watermarks(draft, PRODUTO, PEDIDO_ITEM)
        run_concurrently(
            draft.spark,
            insert_new_products,
            lambda: _take_away(draft, PEDIDO_ITEM, resent_orders.select("id_pedido")),
        )
        draft.marks[LAST_CORRECTION_MARK] = draft.version
        resolved_lines = lookup(
            resent_lines, draft.read(PRODUTO).select(*PRODUTO.unique), "product_id"
        )
        return insert(draft, PEDIDO_ITEM, build_order_lines(draft, resolved_lines))


def add_placeholders(store: Store) -> dict[Table, DataFrame]:
    """Insert a customer or product with null attributes for every orphaned foreign key in orders or lines.

    The mart excludes lines with a missing parent. With a placeholder, their sales are reported under a null region
    or category until the attributes are backfilled. Returns the rows inserted into each table.
    """

    def insert_placeholders(table: Table, child_table: Table) -> DataFrame:
        orphan_keys = materialize(
            find_new_rows(
                draft.read(child_table).select(table.key).distinct(),
                draft.read(table),
                table.key,
            )
        )
        if orphan_keys.isEmpty():
            return table.empty(draft.spark)
        draft.marks[LAST_CORRECTION_MARK] = draft.version
        placeholders = orphan_keys.withColumn(
            table.business_key, concat(lit(PLACEHOLDER_PREFIX), table.key)
        )
        return insert(
            draft,
            table,
            placeholders.withColumns(dict.fromkeys(table.attributes, lit(None))),
        )

    child_tables = {CLIENTE: PEDIDO, PRODUTO: PEDIDO_ITEM}
    with store.transaction() as draft:
        return dict(
            zip(
                child_tables,
                run_concurrently(
                    draft.spark,
                    *(
                        partial(insert_placeholders, *pair)
                        for pair in child_tables.items()
                    ),
                ),
            )
        )


def _take_away(draft: Draft, table: Table, orders: DataFrame) -> None:
    """Delete the rows matching ``orders`` from a table, rewriting only the folders that contain them."""
    range_filter = build_range_filter(orders, "id_pedido")
    affected_folders = draft.folders_holding(
        table,
        lambda df: lookup(df.filter(range_filter), orders, "id_pedido", "left_semi"),
    )
    draft.rewrite(
        table, affected_folders, lambda df: lookup(df, orders, "id_pedido", "left_anti")
    )
