"""Sales fact sources for reports.

A *fact* is an order line whose order, product and customer all exist. Its ``sales`` is the line's value, and its
date is the order date. Reports request columns by name, and only those columns are read and joined. Strings are
compared exactly as stored, and nulls form their own group.

The data may be skewed towards one customer, product or order. Rows are therefore either pre-aggregated by join key
before the join to their parent table, or joined through :func:`~tillmart.operators.lookup.lookup`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession

from tillmart.functions.dates import DATE_PART_FUNCTIONS, month_number
from tillmart.functions.money import total
from tillmart.functions.text import clean_text
from tillmart.operators.lookup import lookup
from tillmart.schema import (
    CLIENTE,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SHIP_MODE,
    FACT_SALES,
    OPERATIONAL_TABLES,
    PEDIDO_ITEM,
    PRODUTO,
    Table,
)
from tillmart.session import fits_broadcast
from tillmart.sources.scratch import materialize
from tillmart.sources.store import Snapshot
from tillmart.sources.warehouse import OperationalTables, open_tables

_DATE_COLUMNS = {**DATE_PART_FUNCTIONS, "month_number": month_number}


class Sales(Protocol):
    """Interface for aggregating sales. Reports that depend only on this protocol work with any source."""

    def totals(self, *columns: str) -> DataFrame:
        """Return ``total_sales`` for each combination of ``columns`` that has facts."""


def open_sales(spark: SparkSession, location: str) -> Sales:
    """Return a sales source for the published mart at ``location``, falling back to its operational tables."""
    tables = open_tables(spark, location)
    return (
        MartSales(tables)
        if FACT_SALES in tables
        else OperationalSales(OperationalTables.of(tables))
    )


class OperationalSales:
    """Sales facts computed from the current operational tables."""

    def __init__(self, tables: OperationalTables):
        self.tables = tables
        self._lines = tables.lines.selectExpr(
            *PEDIDO_ITEM.parents, "id_item", "quantidade", "valor_total AS sales"
        )

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> OperationalSales:
        """Create a sales source from the operational tables in a directory, store or warehouse."""
        return cls(OperationalTables.at(spark, location))

    def lines(self, *columns: str) -> DataFrame:
        """Return one row per fact."""
        return self._narrowed(columns).joined().select(*columns)

    def orders(self, *columns: str) -> DataFrame:
        """Return one row per order that has facts, with ``sales`` summed over those facts."""
        return (
            self._order_sales()
            .join(self.customer_orders(*columns), "id_pedido")
            .select(*columns)
        )

    def totals(self, *columns: str) -> DataFrame:
        # If a join needs a shuffle and the grouping columns allow it, pre-aggregate the lines by the join key.
        pruned_tables = self._narrowed(columns)
        product_columns = _get_attribute_columns(PRODUTO, columns)
        if not product_columns and not fits_broadcast(pruned_tables.orders):
            df = self.orders(*columns, "sales")
        elif len(product_columns) == len(columns) and not fits_broadcast(
            pruned_tables.products
        ):
            df = self.per_product([], total("sales").alias("sales"))
        else:
            df = pruned_tables.joined()
        return _sum_sales(df, columns, "sales")

    def per_customer(self, columns: Sequence[str], *measures: Column) -> DataFrame:
        """Aggregate orders that have facts by customer and ``columns``, then join the customer attributes."""
        orders = self._order_sales().join(
            _add_order_dimension_columns(self.tables.orders, columns), "id_pedido"
        )
        return (
            orders.groupBy("id_cliente", *columns)
            .agg(*measures)
            .join(self.tables.customers, "id_cliente")
        )

    def per_product(self, columns: Sequence[str], *measures: Column) -> DataFrame:
        """Aggregate facts by product and ``columns``, then join the product attributes."""
        facts = lookup(
            self._lines,
            self.customer_orders(*columns).select("id_pedido", *columns),
            "id_pedido",
        )
        return (
            facts.groupBy("id_produto", *columns)
            .agg(*measures)
            .join(self.tables.products, "id_produto")
        )

    def product_lines(self, *columns: str) -> DataFrame:
        """Return the order lines that have a matching product."""
        return _join_parent(self._lines, self.tables.products, PRODUTO, columns)

    def customer_orders(self, *columns: str) -> DataFrame:
        """Return the orders that have a matching customer, including orders without lines."""
        return customer_orders(self.tables.orders, self.tables.customers, *columns)

    def _narrowed(self, columns: Sequence[str]) -> OperationalTables:
        """Prune the parent tables to their keys and ``columns``, so size estimates reflect only the columns read."""
        required_columns = {*columns, *(table.key for table in OPERATIONAL_TABLES)}
        parent_dfs = (
            self.tables.customers,
            self.tables.products,
            _add_order_dimension_columns(self.tables.orders, columns),
        )
        pruned_dfs = (
            df.select(*(column for column in df.columns if column in required_columns))
            for df in parent_dfs
        )
        return OperationalTables(*pruned_dfs, self._lines)

    def _order_sales(self) -> DataFrame:
        return (
            self.product_lines().groupBy("id_pedido").agg(total("sales").alias("sales"))
        )


class MartSales:
    """Sales facts from one published version of the star schema, optionally pruned to the files for order ``years``."""

    def __init__(self, mart: Snapshot, years: Sequence[int] | None = None):
        self.mart = mart
        self._facts = (
            mart.read(FACT_SALES)
            if years is None
            else mart.read_slices(FACT_SALES, years)
        )

    def lines(self, *columns: str) -> DataFrame:
        """Return one row per fact. Date parts refer to the order date, or to the ship date if prefixed with ``ship_``.

        Dimensions that need a shuffle are joined first, so columns from broadcast dimensions are never shuffled.
        """
        facts = self._facts
        dimension_dfs = {
            dimension: self.mart.read(dimension).select(dimension.key, *attributes)
            for dimension in (DIM_PRODUCT, DIM_CUSTOMER, DIM_SHIP_MODE)
            if (attributes := _get_attribute_columns(dimension, columns))
        }
        for dimension in sorted(
            dimension_dfs, key=lambda dim: fits_broadcast(dimension_dfs[dim])
        ):
            join_type = "left" if dimension is DIM_SHIP_MODE else "inner"
            facts = lookup(
                facts,
                dimension_dfs[dimension],
                dimension.key,
                join_type,
                like=self._facts,
            )
        ship_renames = {"date_sk": "ship_date_sk", "full_date": "ship_date"}
        ship_renames |= {part: f"ship_{part}" for part in DIM_DATE.attributes}
        if ship_date_columns := [
            column
            for column in columns
            if column in ship_renames.values() and column != "ship_date_sk"
        ]:
            dates = (
                self.mart.read(DIM_DATE)
                .withColumnsRenamed(ship_renames)
                .select("ship_date_sk", *ship_date_columns)
            )
            facts = lookup(facts, dates, "ship_date_sk", "left", like=self._facts)
        if order_date_columns := [
            column for column in columns if column in ("order_date", *_DATE_COLUMNS)
        ]:
            dates = self.mart.read(DIM_DATE).withColumnsRenamed(
                {"date_sk": "order_date_sk", "full_date": "order_date"}
            )
            dates = dates.withColumn("month_number", month_number("order_date")).select(
                "order_date_sk", *order_date_columns
            )
            facts = lookup(facts, dates, "order_date_sk", like=self._facts)
        return facts.select(*columns)

    def totals(self, *columns: str) -> DataFrame:
        large_dims = [
            dimension
            for dimension in (DIM_PRODUCT, DIM_CUSTOMER)
            if _get_attribute_columns(dimension, columns)
        ]
        if len(large_dims) != 1:
            return _sum_sales(self.lines(*columns, "sales"), columns, "sales")
        # With a single large dimension, pre-aggregate by its key so that only the totals are shuffled, not the facts.
        grain = [
            large_dims[0].key,
            *(column for column in columns if column not in large_dims[0].types),
        ]
        totals_by_key = _sum_sales(self.lines(*grain, "sales"), grain, "sales")
        return _sum_sales(
            totals_by_key.join(self.mart.read(large_dims[0]), large_dims[0].key),
            columns,
            "total_sales",
        )


class FlatSales:
    """Denormalised facts that already include their dimension attributes, so aggregating them needs no join."""

    def __init__(self, facts: DataFrame):
        self._facts = facts

    def totals(self, *columns: str) -> DataFrame:
        return _sum_sales(self._facts, columns, "sales")


class PreaggregatedSales:
    """Totals by a fixed set of columns, computed once, so that several reports share one pass over the facts."""

    def __init__(self, sales: Sales, *columns: str):
        self._totals = materialize(sales.totals(*columns))

    def totals(self, *columns: str) -> DataFrame:
        return _sum_sales(self._totals, columns, "total_sales")


def customer_orders(
    orders: DataFrame, customers: DataFrame, *columns: str
) -> DataFrame:
    """Return the orders that have a matching customer, with at least the requested order, date and customer columns."""
    return _add_order_dimension_columns(
        _join_parent(orders, customers, CLIENTE, columns), columns
    )


def _add_order_dimension_columns(
    orders: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Derive the requested columns that the mart would read from its date and ship-mode dimensions."""
    derived_columns = {
        name: _DATE_COLUMNS[name]("order_date")
        for name in columns
        if name in _DATE_COLUMNS
    }
    if "ship_mode" in columns:
        derived_columns["ship_mode"] = clean_text("ship_mode")
    return orders.withColumns(derived_columns)


def _join_parent(
    child_df: DataFrame, parent_df: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    attributes = _get_attribute_columns(table, columns)
    return lookup(
        child_df,
        parent_df.select(table.key, *attributes),
        table.key,
        "inner" if attributes else "left_semi",
    )


def _get_attribute_columns(table: Table, columns: Sequence[str]) -> list[str]:
    return [
        column for column in columns if column in table.types and column != table.key
    ]


def _sum_sales(df: DataFrame, columns: Sequence[str], amount_column: str) -> DataFrame:
    return df.groupBy(*columns).agg(total(amount_column).alias("total_sales"))
