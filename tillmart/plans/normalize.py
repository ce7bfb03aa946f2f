"""Merge staged order lines into the customer, product, order and line tables.

* Customers and products are upserted: incoming values overwrite existing ones, including with nulls.
* Orders are inserted if absent and never updated. When headers conflict, the one that sorts first is kept.
* Every staged row with a product and a stored order is appended as a line with quantity 1.

Each step passes the next a lookup table of only the batch's keys, so existing lines are never rewritten, and only two
columns of the existing orders are scanned. All written rows are validated against the unique and foreign keys.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit, localtimestamp

from tillmart.functions.money import coalesce_zero
from tillmart.functions.text import clean_columns
from tillmart.operators.keys import assign_keys
from tillmart.operators.lookup import lookup
from tillmart.operators.merge import (
    find_new_rows,
    max_per_key,
    latest_per_key,
    resolve_surrogate_keys,
)
from tillmart.plans.inserts import insert
from tillmart.schema import (
    CLIENTE,
    OPERATIONAL_TABLES,
    PEDIDO,
    PEDIDO_ITEM,
    PRODUTO,
    Table,
)
from tillmart.session import fits_broadcast, run_concurrently
from tillmart.sources.scratch import materialize
from tillmart.sources.store import Draft, Store, get_append_name

# Control table of applied loads. It is committed in the same transaction as their rows, so the two stay consistent.
FINISHED_LOADS = Table(
    "finished_loads", {"load_date": "date", "append": "string", "staged_rows": "bigint"}
)

ORDER_HEADER_COLUMNS = ("customer_id", "order_date", "ship_date", "ship_mode")
HAS_HEADER = "customer_id IS NOT NULL AND order_date IS NOT NULL"


class UpsertResult(NamedTuple):
    """A table after an upsert, split into rows absent from the batch (``kept``) and upserted rows (``named``)."""

    kept: DataFrame
    named: DataFrame


def normalize(store: Store, staged: DataFrame) -> dict[str, int]:
    """Apply staged rows as one atomic batch, and return each table's row count."""
    with store.transaction() as draft:
        apply_staged(draft, staged)
    return draft.row_counts(OPERATIONAL_TABLES)


def normalize_loads(store: Store, staged: DataFrame) -> dict[str, int]:
    """Apply all pending loads (rows sharing a ``load_date``) as if they ran sequentially in date order.

    Idempotent, so it is safe to rerun after a failure at any point. All pending loads are merged in a single pass.
    Rows appended to a staging store for an already processed date are also applied. In any other source such rows
    are indistinguishable from the applied ones, so a finished load whose row count has changed raises ``ValueError``.
    """
    with store.transaction() as draft:
        draft.create(*OPERATIONAL_TABLES, FINISHED_LOADS)
        staged, load_keys = staged.withColumn("append", get_append_name(staged)), [
            "load_date",
            "append",
        ]
        finished_loads = draft.read(FINISHED_LOADS).withColumnRenamed(
            "staged_rows", "applied_rows"
        )
        # An entry with a null append name covers its entire load date.
        full_day_loads = finished_loads.filter("append IS NULL")
        loads = find_new_rows(
            staged.groupBy(*load_keys).agg(count("*").alias("staged_rows")),
            full_day_loads,
            "load_date",
        )
        loads = materialize(
            loads.join(finished_loads, load_keys, "left").filter(
                "staged_rows IS DISTINCT FROM applied_rows"
            )
        )
        # Collects only one row per append and date. Literal filters let later scans skip the files of finished loads.
        if pending_loads := loads.collect():
            if changed_dates := [
                str(row.load_date)
                for row in pending_loads
                if row.applied_rows is not None
            ]:
                raise ValueError(
                    f"the loads of {', '.join(sorted(changed_dates))} have changed since they were applied"
                )
            candidates = staged.filter(
                col("load_date").isin([row.load_date for row in pending_loads])
            )
            is_pending = concat_ws(" ", *load_keys).isin(
                [f"{row.load_date} {row['append']}" for row in pending_loads]
            )
            apply_staged(draft, candidates.filter(is_pending), load="load_date")
            draft.append(FINISHED_LOADS, loads)
    return draft.row_counts(OPERATIONAL_TABLES)


def apply_staged(draft: Draft, staged: DataFrame, load: str | None = None) -> DataFrame:
    """Write the four operational tables, parents first, and return the appended lines.

    ``load`` is the column that splits the rows into successive batches. If omitted, all rows form a single batch.
    """
    draft.create(*OPERATIONAL_TABLES)
    update_id_watermarks(draft, *OPERATIONAL_TABLES)
    customers, products, orders = run_concurrently(
        draft.spark,
        lambda: upsert_records(draft, CLIENTE, staged, load).named,
        lambda: upsert_records(draft, PRODUTO, staged, load).named,
        lambda: resolve_orders(draft, staged, load),
    )
    _, lines = run_concurrently(
        draft.spark,
        lambda: insert_orders(draft, orders, customers),
        lambda: build_staged_lines(draft, staged, orders, products, load),
    )
    return insert(draft, PEDIDO_ITEM, lines)


def update_id_watermarks(draft: Draft, *tables: Table) -> None:
    """Record the highest ID ever assigned or referenced for each table; new IDs must exceed this watermark.

    Foreign keys are included so that a new row never reuses an ID that orphaned rows still reference. The tables are
    scanned only the first time; after that the watermarks are persisted in the store.
    """
    missing_watermarks = {
        table.key: _id_watermark_name(table)
        for table in tables
        if _id_watermark_name(table) not in draft.marks
    }
    if missing_watermarks:
        # A foreign key column has the same name as the primary key it references.
        ids = (
            draft.read(source_table).selectExpr(
                *(
                    key if key in source_table.types else "0L"
                    for key in missing_watermarks
                )
            )
            for source_table in OPERATIONAL_TABLES
            if source_table in draft and missing_watermarks.keys() & source_table.types
        )
        max_ids = (
            reduce(DataFrame.union, ids)
            .toDF(*missing_watermarks)
            .agg(*map(F.max, missing_watermarks))
            .first()
        )
        draft.marks.update(
            {
                watermark: max(max_id or 0, 0)
                for watermark, max_id in zip(missing_watermarks.values(), max_ids)
            }
        )


def last_id(draft: Draft, table: Table) -> int:
    """Return the ID watermark of ``table``, above which new IDs are assigned."""
    update_id_watermarks(draft, table)
    return draft.marks[_id_watermark_name(table)]


def assign_new_ids(draft: Draft, table: Table, rows: DataFrame) -> DataFrame:
    """Assign the next IDs of ``table`` to rows without one, and advance its watermark."""
    rows, draft.marks[_id_watermark_name(table)] = assign_keys(
        rows, table.key, last_id(draft, table)
    )
    return rows


def select_staged_attributes(
    staged: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Select the cleansed customer or product columns from staged rows with a non-null business key."""
    return staged.filter(col(table.business_key).isNotNull()).select(
        *clean_columns(table.business_key, *table.attributes, *extra_columns)
    )


def deduplicate_staged_records(
    staged: DataFrame, table: Table, load: str | None = None
) -> DataFrame:
    """Deduplicate by business key, taking each attribute's maximum (within the key's latest ``load``, if given)."""
    if load:
        return latest_per_key(
            select_staged_attributes(staged, table, load),
            table.business_key,
            load,
            table.attributes,
        ).drop(load)
    return max_per_key(
        select_staged_attributes(staged, table), [table.business_key], table.attributes
    )


def upsert_records(
    draft: Draft, table: Table, staged: DataFrame, load: str | None = None
) -> UpsertResult:
    """Upsert the staged customers or products, preserving existing IDs, and return the table as written."""
    existing = draft.read(table)
    incoming = deduplicate_staged_records(staged, table, load)
    records, draft.marks[_id_watermark_name(table)] = resolve_surrogate_keys(
        incoming, existing, table, last_id(draft, table)
    )
    draft.rewrite(
        table,
        draft.folders[table.name],
        lambda df: find_new_rows(df, records, table.key),
    )
    return UpsertResult(kept=draft.read(table), named=insert(draft, table, records))


def build_header_candidate(batch_column: str) -> Column:
    """Build a sortable struct of a cleansed row's order header, or null if the row has no header.

    The minimum is the header to keep: it sorts by ``batch_column``, then by the header fields with nulls last.
    """
    return expr(
        f"""IF({HAS_HEADER}, struct({batch_column}, customer_id, order_date, ship_date IS NULL AS unshipped, ship_date,
                                    ship_mode IS NULL AS no_mode, ship_mode), NULL)"""
    )


def resolve_orders(
    draft: Draft, staged: DataFrame, load: str | None = None
) -> DataFrame:
    """Map ``order_id`` to ``id_pedido`` for existing or insertable staged orders. Only new orders have a ``header``."""
    rows = staged.filter("order_id IS NOT NULL").select(
        *clean_columns("order_id", *ORDER_HEADER_COLUMNS), _batch_column(load)
    )
    headers = rows.groupBy("order_id").agg(
        F.min(build_header_candidate("batch")).alias("header")
    )
    # A small batch is broadcast, so the existing orders are only scanned. Otherwise each side is shuffled once.
    existing = draft.read(PEDIDO)
    staged_keys = rows.select("order_id")
    if fits_broadcast(staged_keys):
        existing = existing.join(staged_keys, "order_id", "left_semi")
    joined = headers.join(
        existing.groupBy("order_id").agg(F.min("id_pedido").alias("id_pedido")),
        "order_id",
        "left",
    )
    valid_orders = joined.filter("id_pedido IS NOT NULL OR header IS NOT NULL")
    return assign_new_ids(
        draft,
        PEDIDO,
        valid_orders.withColumn("header", expr("IF(id_pedido IS NULL, header, NULL)")),
    )


def insert_orders(draft: Draft, orders: DataFrame, customers: DataFrame) -> None:
    """Insert the new orders from :func:`resolve_orders`, adding the customer foreign key and ``created_at``."""
    new_orders = orders.filter("header IS NOT NULL").select(*PEDIDO.unique, "header.*")
    orders_with_customers = lookup(
        new_orders, customers.select(*CLIENTE.unique), "customer_id"
    )
    insert(
        draft, PEDIDO, orders_with_customers.withColumn("created_at", localtimestamp())
    )


def build_staged_lines(
    draft: Draft,
    staged: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    load: str | None = None,
) -> DataFrame:
    """Build an order line for each staged row that has a product and whose order exists by the end of its batch."""
    rows = staged.filter("order_id IS NOT NULL AND product_id IS NOT NULL")
    rows = rows.select(
        *clean_columns("order_id", "product_id", "sales"), _batch_column(load)
    )
    rows_with_products = lookup(rows, products.select(*PRODUTO.unique), "product_id")
    resolved_lines = lookup(
        rows_with_products,
        orders.selectExpr(*PEDIDO.unique, "header.batch AS since"),
        "order_id",
        like=rows,
    )
    return build_order_lines(
        draft,
        (
            resolved_lines.filter("since IS NULL OR since <= batch")
            if load
            else resolved_lines
        ),
    )


def build_order_lines(draft: Draft, resolved_lines: DataFrame) -> DataFrame:
    """Build order lines from ``id_pedido``, ``id_produto`` and ``sales``. Exports have no quantity, so it is set to 1."""
    priced_lines = resolved_lines.select(
        "id_pedido", "id_produto", coalesce_zero("sales").alias("preco_unitario")
    )
    lines = assign_new_ids(draft, PEDIDO_ITEM, priced_lines).withColumn(
        "quantidade", lit(1)
    )
    return lines.withColumns(
        {
            column: expr(expression)
            for column, expression in PEDIDO_ITEM.computed.items()
        }
    )


def _batch_column(load: str | None) -> Column:
    return (col(load) if load else lit(0)).alias("batch")


def _id_watermark_name(table: Table) -> str:
    return f"last_id.{table.name}"
