"""Entry points for the streaming jobs. Each takes ``(spark, data_dir)``, streams that folder's tables until all
available data is processed, and returns the output table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillmart.schema import CLIENTE, PEDIDO, PEDIDO_ITEM, PRODUTO, SALES_RAW, Table
from tillmart.sources.store import Store
from tillmart.sources.warehouse import open_tables
from tillmart.streaming import entities, facts, intake, totals
from tillmart.streaming.sinks import read_stream


def stream_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated staged lines."""
    store = Store.scratch(spark)
    intake.start_deduplication_stream(
        _read_table_stream(spark, data_dir, SALES_RAW), store
    ).awaitTermination()
    return intake.DISTINCT_LINES.read(store.current())


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customers with upserts from the staged rows applied."""
    store = Store.scratch(spark)
    stored = open_tables(spark, data_dir)
    entities.upsert_customers(
        _read_table_stream(spark, data_dir, SALES_RAW), stored, store
    ).awaitTermination()
    return store.current().read(entities.CURRENT_CUSTOMERS).drop(CLIENTE.key)


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders aggregated from staged rows, each with its earliest header and its totals."""
    store = Store.scratch(spark)
    entities.assemble_orders(
        _read_table_stream(spark, data_dir, SALES_RAW), store
    ).awaitTermination()
    return entities.assembled_orders(store.current())


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per category, including late-arriving rows."""
    store = Store.scratch(spark)
    totals.maintain_monthly_sales(
        _read_table_stream(spark, data_dir, SALES_RAW), store
    ).awaitTermination()
    return store.current().read(totals.MONTHLY_SALES)


def stream_sales_by_region_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged sales aggregated by the stored customer's region and segment."""
    store = Store.scratch(spark)
    customers = open_tables(spark, data_dir).read(CLIENTE)
    totals.maintain_region_segment_sales(
        _read_table_stream(spark, data_dir, SALES_RAW), customers, store
    ).awaitTermination()
    return store.current().read(totals.REGION_SEGMENT_SALES)


def stream_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales facts built by joining the order and order line streams."""
    store = Store.scratch(spark)
    snapshot = open_tables(spark, data_dir)
    orders = _read_table_stream(spark, data_dir, PEDIDO)
    lines = _read_table_stream(spark, data_dir, PEDIDO_ITEM)
    facts.start_fact_stream(
        orders, lines, snapshot.read(CLIENTE), snapshot.read(PRODUTO), store
    ).awaitTermination()
    return facts.LIVE_FACTS.read(store.current())


def _read_table_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    folders = open_tables(spark, data_dir).folders[table.name]
    return reduce(
        DataFrame.union, (read_stream(spark, table, folder) for folder in folders)
    )
