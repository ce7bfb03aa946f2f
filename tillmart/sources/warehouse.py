"""Access the three warehouse layers under one root and open tables from any supported storage layout."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators.lookup import lookup
from tillmart.schema import OPERATIONAL_TABLES, SOURCE_LINE, STAR_TABLES
from tillmart.session import fits_broadcast
from tillmart.sources.files import Location
from tillmart.sources.scratch import new_scratch_folder
from tillmart.sources.store import VERSIONS_FOLDER, Snapshot, Store

# Tables by layer. Each layer name is also its folder name and its catalog namespace.
LAYERS = {"staging": (SOURCE_LINE,), "oltp": OPERATIONAL_TABLES, "dw": STAR_TABLES}


class Warehouse:
    """Staging, operational tables, the mart and saved reports, in separate stores so their jobs can run concurrently."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.layers = {layer: Store(spark, f"{root}/{layer}") for layer in LAYERS}
        self.staging, self.operational, self.mart = self.layers.values()
        self.reports = Store(spark, f"{root}/reports")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that lasts until the application ends."""
        return cls(spark, new_scratch_folder(spark, "warehouse"))


def open_tables(spark: SparkSession, location: str) -> Snapshot:
    """Return the current snapshot of ``location``: a store, a warehouse, or a folder of ``<table>.parquet`` entries."""
    folder = Location(spark, location)
    root, names = str(folder), folder.names()
    if VERSIONS_FOLDER in names:
        return Store(spark, root).current()
    folders = {
        name.removesuffix(".parquet"): [f"{root}/{name}"]
        for name in names
        if name.endswith(".parquet")
    }
    snapshot = Snapshot(spark, 0, folders, {})
    for layer in LAYERS:
        if layer in names:
            layer_snapshot = Store(spark, f"{root}/{layer}").current()
            snapshot.folders |= layer_snapshot.folders
            snapshot.marks |= layer_snapshot.marks
    return snapshot


class OperationalTables(NamedTuple):
    """DataFrames for the four operational tables."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame

    @classmethod
    def of(cls, snapshot: Snapshot) -> OperationalTables:
        """Read the operational tables from a snapshot."""
        return cls(*(snapshot.read(table) for table in OPERATIONAL_TABLES))

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> OperationalTables:
        """Read the current operational tables from a folder, store or warehouse."""
        return cls.of(open_tables(spark, location))

    def joined(self, how: str = "inner") -> DataFrame:
        """Join each order line to its product, order and customer.

        Broadcastable customer and product tables are joined last so their columns are never shuffled. A large customer
        table is joined to orders first instead, avoiding a third shuffle of order lines, the largest table.
        """
        if fits_broadcast(self.customers) and fits_broadcast(self.products):
            lines_with_orders = lookup(self.lines, self.orders, "id_pedido", how)
            return lines_with_orders.join(self.customers, "id_cliente", how).join(
                self.products, "id_produto", how
            )
        orders = lookup(self.orders, self.customers, "id_cliente", how)
        if fits_broadcast(self.products):
            return lookup(self.lines, orders, "id_pedido", how).join(
                self.products, "id_produto", how
            )
        return lookup(
            lookup(self.lines, self.products, "id_produto", how),
            orders,
            "id_pedido",
            how,
            like=self.lines,
        )
