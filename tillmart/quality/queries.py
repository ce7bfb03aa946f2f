"""Audit entry points. Each takes ``(spark, data_dir)`` and audits the tables in that directory or store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators.constraints import audit
from tillmart.plans.mart import reload_mart, write_dimensions, write_facts
from tillmart.quality import stored
from tillmart.schema import (
    CLIENTE,
    OPERATIONAL_TABLES,
    PEDIDO,
    PRODUTO,
    SALES_RAW,
    STAR_TABLES,
)
from tillmart.sources.csv_exports import EXPORT_LINES, Exports
from tillmart.sources.store import Store
from tillmart.sources.warehouse import OperationalTables, open_tables


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archived CSV export and return its status, including any rejection reason."""
    return (
        Exports.from_archive(open_tables(spark, data_dir).read(EXPORT_LINES))
        .verdicts()
        .drop("path")
    )


def csv_date_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each archived CSV export uses month-first or day-first dates."""
    return (
        Exports.from_archive(open_tables(spark, data_dir).read(EXPORT_LINES))
        .date_orders()
        .drop("path")
    )


def operational_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each declared constraint on the four operational tables."""
    return audit(open_tables(spark, data_dir).read, OPERATIONAL_TABLES)


def mart_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema in a scratch store and report the constraint violations that would fail a reload."""
    source = OperationalTables.at(spark, data_dir)
    scratch_mart = Store.scratch(spark)
    with scratch_mart.transaction() as draft:
        write_dimensions(draft, source)
        write_facts(draft, source)
    return audit(scratch_mart.current().read, STAR_TABLES)


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations and sub-categories that map to more than one parent."""
    tables = open_tables(spark, data_dir)
    return stored.find_hierarchy_conflicts(tables.read(CLIENTE), tables.read(PRODUTO))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customer accounts that key cleansing did not merge."""
    return stored.find_duplicate_accounts(open_tables(spark, data_dir).read(CLIENTE))


def month_close_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's completeness at month end, and 7 and 30 days later."""
    return stored.month_completeness(open_tables(spark, data_dir).read(PEDIDO))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a mart and reconcile it with the operational lines, month by month."""
    source = OperationalTables.at(spark, data_dir)
    return stored.reconcile(source, reload_mart(source, Store.scratch(spark)))
