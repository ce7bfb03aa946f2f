"""Full and incremental loads of the mart from the operational tables. Both are atomic."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillmart.functions.money import sum_or_zero
from tillmart.operators.constraints import Reader, require_valid
from tillmart.operators.keys import assign_keys
from tillmart.operators.lookup import lookup
from tillmart.operators.merge import find_changed_rows, resolve_surrogate_keys, upsert
from tillmart.operators.series import build_range_filter
from tillmart.plans.star import calendar, dimension_members, fact_rows
from tillmart.schema import DIM_DATE, FACT_SALES, STAR_TABLES, TOTAL_TYPE, Table
from tillmart.session import run_concurrently
from tillmart.sources.scratch import materialize
from tillmart.sources.store import Draft, Snapshot, Store
from tillmart.sources.warehouse import OperationalTables

log = logging.getLogger(__name__)

# Watermarks that track incremental load progress.
CREATED_AT_WATERMARK = "last_created_at"
LINE_WATERMARK = "last_line"


def reload_mart(source: OperationalTables, mart: Store) -> Snapshot:
    """Rebuild the five star schema tables. On a failure or constraint violation, readers keep the previous version."""
    with mart.transaction() as draft:
        write_star(draft, source)
    return mart.current()


def refresh_mart(source: OperationalTables, mart: Store) -> Snapshot:
    """Incrementally refresh a published mart with source rows added since the last load. See :func:`extend_star`."""
    with mart.transaction() as draft:
        extend_star(draft, source)
    return mart.current()


def write_star(draft: Draft, source: OperationalTables) -> dict[str, int]:
    """Overwrite all five tables with surrogate keys starting at 1, validate the output, and return the row counts."""
    write_dimensions(draft, source)
    draft.marks[CREATED_AT_WATERMARK] = draft.marks[LINE_WATERMARK] = None
    run_concurrently(
        draft.spark,
        lambda: write_facts(draft, source),
        lambda: _update_watermarks(draft, source),
    )
    return _validate_tables(draft, STAR_TABLES, draft.read)


def write_dimensions(draft: Draft, source: OperationalTables) -> None:
    """Overwrite the four dimension tables concurrently."""
    members = dimension_members(source)
    run_concurrently(
        draft.spark,
        *(
            partial(write_numbered, draft, table, rows)
            for table, rows in members.items()
        ),
    )


def write_facts(draft: Draft, source: OperationalTables) -> None:
    """Overwrite the sales fact table, resolving its foreign keys against the dimensions in ``draft``."""
    write_numbered(draft, FACT_SALES, fact_rows(source, draft))


def write_numbered(draft: Draft, table: Table, rows: DataFrame) -> None:
    """Overwrite a star schema table, assigning surrogate keys from 1 unless the rows already have keys (e.g. dates)."""
    if table.key not in rows.columns:
        rows, draft.marks[_key_watermark_name(table)] = assign_keys(rows, table.key)
    draft.replace(table, rows)


def extend_star(draft: Draft, source: OperationalTables) -> dict[str, int]:
    """Load the orders and lines added since the last mart load, and return the mart's row counts.

    Orders are selected by ingestion time, not order date, so late-arriving orders still land in the correct month.
    Existing facts are neither read nor rewritten, and existing dimension rows keep their keys. A full reload is
    required to pick up source deletes, or old lines whose missing customer or product has since arrived.
    """
    last_created_at = draft.marks[CREATED_AT_WATERMARK]
    last_line_id = draft.marks[LINE_WATERMARK]
    is_new_order = col("created_at").isNotNull()
    if last_created_at is not None:
        is_new_order &= col("created_at") > lit(last_created_at).cast("timestamp_ntz")
    is_new_line = lit(True) if last_line_id is None else col("id_item") > last_line_id
    increment = _filter_incremental_source(source, is_new_order, is_new_line)

    existing_dates = draft.read(DIM_DATE).selectExpr(
        "full_date AS order_date", "full_date AS ship_date"
    )
    all_dates = calendar(
        increment.orders.select(*existing_dates.columns).union(existing_dates)
    )
    members = {**dimension_members(increment), DIM_DATE: all_dates}
    changed_flags = run_concurrently(
        draft.spark,
        *(partial(_upsert_dimension, draft, *pair) for pair in members.items()),
    )

    previous_max_key = draft.marks[_key_watermark_name(FACT_SALES)]
    facts, max_key = assign_keys(
        fact_rows(_filter_referenced_members(increment), draft),
        FACT_SALES.key,
        previous_max_key,
    )
    log.info("%d facts to add", max_key - previous_max_key)
    if max_key > previous_max_key:
        facts, draft.marks[_key_watermark_name(FACT_SALES)] = (
            draft.append(FACT_SALES, facts),
            max_key,
        )

    _update_watermarks(draft, increment)
    affected_tables = [*compress(members, changed_flags), FACT_SALES]
    return _validate_tables(
        draft,
        affected_tables,
        lambda table: facts if table is FACT_SALES else draft.read(table),
    )


def mart_totals(read_table: Reader) -> DataFrame:
    """Return the ``row_count`` of each star schema table, plus ``total_sales`` for the fact table."""
    totals = (
        read_table(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            (
                sum_or_zero("sales")
                if table is FACT_SALES
                else lit(None).cast(TOTAL_TYPE)
            ).alias("total_sales"),
        )
        for table in STAR_TABLES
    )
    return reduce(DataFrame.union, totals)


def _filter_incremental_source(
    source: OperationalTables, is_new_order: Column, is_new_line: Column
) -> OperationalTables:
    """Filter the source to new orders with all their lines, and new lines with their orders.

    Old rows are scanned only within the order ID ranges that the new rows reference.
    """
    new_orders = source.orders.filter(is_new_order)
    new_lines = source.lines.filter(is_new_line)

    def union_related_rows(
        new_rows: DataFrame, old_rows: DataFrame, related_rows: DataFrame
    ) -> DataFrame:
        order_ids = materialize(related_rows.select("id_pedido").distinct())
        candidates = old_rows.filter(build_range_filter(order_ids, "id_pedido"))
        return materialize(
            new_rows.unionByName(
                lookup(candidates, order_ids, "id_pedido", "left_semi")
            )
        )

    orders, lines = run_concurrently(
        source.orders.sparkSession,
        lambda: union_related_rows(
            new_orders, source.orders.filter(~is_new_order), new_lines
        ),
        lambda: union_related_rows(
            new_lines, source.lines.filter(~is_new_line), new_orders
        ),
    )
    return source._replace(orders=orders, lines=lines)


def _filter_referenced_members(source: OperationalTables) -> OperationalTables:
    """Filter the source's customers and products to those referenced by its orders and lines."""
    return source._replace(
        customers=source.customers.join(
            source.orders.select("id_cliente").distinct(), "id_cliente", "left_semi"
        ),
        products=source.products.join(
            source.lines.select("id_produto").distinct(), "id_produto", "left_semi"
        ),
    )


def _validate_tables(
    draft: Draft, tables: Sequence[Table], read_table: Reader
) -> dict[str, int]:
    """Raise unless ``tables`` satisfy their constraints and their surrogate keys run from 1 to the row count."""
    counts = draft.row_counts(STAR_TABLES)
    require_valid(
        read_table,
        tables,
        numbered={
            table: counts[table.name] for table in STAR_TABLES if table is not DIM_DATE
        },
    )
    return counts


def _upsert_dimension(draft: Draft, table: Table, members: DataFrame) -> bool:
    """Upsert the new and changed members of a dimension, and return whether there were any."""
    existing = draft.read(table)
    changes = materialize(find_changed_rows(members, existing))
    if changes.isEmpty():
        return False
    if table.key not in changes.columns:
        changes, draft.marks[_key_watermark_name(table)] = resolve_surrogate_keys(
            changes, existing, table, draft.marks[_key_watermark_name(table)]
        )
    draft.replace(table, upsert(existing, changes, table.key))
    return True


def _update_watermarks(draft: Draft, source: OperationalTables) -> None:
    watermark_values = source.orders.select("created_at").unionByName(
        source.lines.select("id_item"), allowMissingColumns=True
    )
    max_values = watermark_values.agg(
        F.max("created_at").cast("string"), F.max("id_item")
    ).first()
    for watermark, max_value in zip((CREATED_AT_WATERMARK, LINE_WATERMARK), max_values):
        draft.marks[watermark] = max(
            {draft.marks[watermark], max_value} - {None}, default=None
        )


def _key_watermark_name(table: Table) -> str:
    return f"last_key.{table.name}"
