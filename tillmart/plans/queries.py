"""Dry-run entry points for each load plan, over a directory of tables.

The functions take ``(spark, data_dir)``, run the real job against a scratch store seeded from those tables,
and return the published output. The tables in ``data_dir`` are never modified.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from tillmart.functions.money import total, sum_or_zero
from tillmart.operators.constraints import require_valid
from tillmart.operators.lookup import lookup
from tillmart.plans.corrections import (
    ORDER_DELETIONS,
    add_placeholders,
    delete_orders,
    replace_resent_lines,
)
from tillmart.plans.history import (
    change_log,
    build_customer_history,
    restated_sales,
    compare_historical_and_current_sales,
)
from tillmart.plans.inserts import insert_or_quarantine
from tillmart.plans.mart import (
    mart_totals,
    refresh_mart,
    reload_mart,
    write_dimensions,
    write_facts,
    write_numbered,
)
from tillmart.plans.normalize import (
    apply_staged,
    insert_orders,
    resolve_orders,
    last_id,
    normalize,
    normalize_loads,
    update_id_watermarks,
    upsert_records,
)
from tillmart.plans.staging import append_exports, deduplicate_staged_lines, file_totals
from tillmart.plans.versions import mart_differences
from tillmart.reports.extracts import (
    FLAT_SALES,
    mart_flat_sales,
    refresh_dashboards,
    sales_by_date_role,
)
from tillmart.reports.sales import MartSales
from tillmart.schema import (
    CLIENTE,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SHIP_MODE,
    ENTITIES,
    FACT_SALES,
    OPERATIONAL_TABLES,
    PEDIDO,
    PEDIDO_ITEM,
    PRODUTO,
    SALES_RAW,
    Table,
)
from tillmart.session import run_concurrently
from tillmart.sources.catalog import (
    register_tables,
    list_tables,
    generate_unique_prefix,
)
from tillmart.sources.csv_exports import EXPORT_LINES, Exports
from tillmart.sources.store import Store
from tillmart.sources.warehouse import OperationalTables, Warehouse, open_tables


def create_and_list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ten tables in the catalog, twice to demonstrate idempotency, and list them with row counts."""
    inputs = open_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    prefix = generate_unique_prefix()
    for store, tables in (
        (warehouse.staging, [SALES_RAW]),
        (warehouse.operational, OPERATIONAL_TABLES),
    ):
        with store.transaction() as draft:
            draft.adopt(inputs, *tables)
    register_tables(warehouse, prefix)
    register_tables(warehouse, prefix)
    return list_tables(spark, prefix)


def csv_to_staging_detecting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived CSV exports, detecting each file's date format, and return per-file totals."""
    staging = Store.scratch(spark)
    with staging.transaction() as draft:
        exports = Exports.from_archive(open_tables(spark, data_dir).read(EXPORT_LINES))
        append_exports(draft, exports, SALES_RAW, dates="detect")
    return file_totals(staging.current().read(SALES_RAW))


def staging_cleanse_and_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a cleansed, deduplicated copy of the staging table."""
    return Store.scratch(spark).save(
        "sales_compacted",
        deduplicate_staged_lines(open_tables(spark, data_dir).read(SALES_RAW)),
    )


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batch and return the customer table with the ``action`` taken on each row."""
    return _run_upsert(spark, data_dir, CLIENTE)


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batch and return the product table with the ``action`` taken on each row."""
    return _run_upsert(spark, data_dir, PRODUTO)


def order_line_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staged batch and return the appended lines with their order and product business keys."""
    store, staged = _prepare_store_and_batch(spark, data_dir)
    with store.transaction() as draft:
        appended = apply_staged(draft, staged)
    products, orders = (
        store.current().read(table).select(*table.unique) for table in (PRODUTO, PEDIDO)
    )
    joined = lookup(
        lookup(appended, products, "id_produto"), orders, "id_pedido", like=appended
    )
    return joined.select(
        "id_item",
        "order_id",
        "product_id",
        "quantidade",
        "preco_unitario",
        "valor_total",
    )


def missing_parent_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and return placeholder customers and products so that orphaned lines can be loaded into the mart."""
    placeholders = add_placeholders(
        Store.branch(open_tables(spark, data_dir), *OPERATIONAL_TABLES)
    )
    entity_dfs = (
        placeholders[table].select(lit(entity), *table.unique)
        for entity, table in ENTITIES.items()
    )
    return reduce(DataFrame.union, entity_dfs).toDF(
        "entity", "stored_id", "business_key"
    )


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a log of the stored customer and product values that the staged batch overwrites."""
    inputs = open_tables(spark, data_dir)
    return Store.scratch(spark).save(
        "change_log", change_log(inputs.read(SALES_RAW), inputs)
    )


def upsert_restated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical sales that the staged batch would reassign to another region, segment or category."""
    inputs = open_tables(spark, data_dir)
    return restated_sales(
        change_log(inputs.read(SALES_RAW), inputs), OperationalTables.of(inputs)
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer history, with a validity period for each version."""
    inputs = open_tables(spark, data_dir)
    return Store.scratch(spark).save(
        "customer_history",
        build_customer_history(inputs.read(SALES_RAW), inputs.read(CLIENTE)),
    )


def sales_by_region_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staged sales by each customer's region as of the order date and by their current region."""
    inputs = open_tables(spark, data_dir)
    return compare_historical_and_current_sales(
        inputs.read(SALES_RAW),
        build_customer_history(inputs.read(SALES_RAW), inputs.read(CLIENTE)),
    )


def dim_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension with new surrogate keys."""
    return _load_dimension(
        DIM_CUSTOMER, open_tables(spark, data_dir).read(CLIENTE).drop(CLIENTE.key)
    )


def dim_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension with new surrogate keys."""
    return _load_dimension(
        DIM_PRODUCT, open_tables(spark, data_dir).read(PRODUTO).drop(PRODUTO.key)
    )


def fact_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact table and return it with the business keys of its dimensions."""
    source = OperationalTables.at(spark, data_dir)
    mart = Store.scratch(spark)
    with mart.transaction() as draft:
        write_dimensions(draft, source)
        require_valid(draft.read, (DIM_CUSTOMER, DIM_PRODUCT))
        write_facts(draft, source)
    return MartSales(mart.current()).lines(
        *FACT_SALES.columns, "customer_id", "product_id", "ship_mode"
    )


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mart without the latest ingestion date, refresh it, and return monthly totals and increments."""
    source = OperationalTables.at(spark, data_dir)
    mart = Store.scratch(spark)
    cutoff_date = source.orders.agg(F.max("created_at").cast("date")).first()[0]
    is_before_cutoff = isnull("created_at") | (
        col("created_at") < lit(cutoff_date).cast("timestamp_ntz")
    )
    initial_fact_count = (
        reload_mart(
            source._replace(orders=source.orders.filter(is_before_cutoff)), mart
        )
        .read(FACT_SALES)
        .count()
    )

    facts = MartSales(refresh_mart(source, mart)).lines(
        "year", "month", "fact_id", "sales"
    )
    added_sales = when(col("fact_id") > initial_fact_count, col("sales"))
    return facts.groupBy("year", "month").agg(
        count("*").alias("line_count"),
        total("sales").alias("total_sales"),
        count(added_sales).alias("added_lines"),
        sum_or_zero(added_sales).alias("added_sales"),
    )


def operational_load_enforcing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four tables into an empty store, then again, reporting what is inserted, rejected and quarantined."""
    inputs = open_tables(spark, data_dir)
    store = Store.scratch(spark)
    results = [
        {
            "phase": phase,
            "table_name": table.name,
            **insert_or_quarantine(store, table, inputs.read(table))._asdict(),
        }
        for phase in ("first", "again")
        for table in OPERATIONAL_TABLES
    ]
    return spark.createDataFrame(pa.Table.from_pylist(results))


def dashboard_refresh_from_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged batch and return the dashboard's monthly sales before and after reloading the mart."""
    store, staged = _prepare_store_and_batch(spark, data_dir)
    mart = Store.scratch(spark)
    dashboards = Store.scratch(spark)

    def refresh_monthly_sales(phase: str) -> DataFrame:
        snapshot = mart.current()
        flat_df = refresh_dashboards(snapshot, dashboards).read(
            Table.like(FLAT_SALES, mart_flat_sales(snapshot))
        )
        return sales_by_date_role(flat_df).select(lit(phase).alias("phase"), "*")

    initial_tables = OperationalTables.of(store.current())
    run_concurrently(
        spark,
        lambda: reload_mart(initial_tables, mart),
        lambda: normalize(store, staged),
    )
    before_reload = refresh_monthly_sales("before_reload")
    reload_mart(OperationalTables.of(store.current()), mart)
    return before_reload.union(refresh_monthly_sales("after_reload"))


def mart_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staged batch and the requested deletions, then write and return the mart diff by business key."""
    (store, staged), mart = _prepare_store_and_batch(spark, data_dir), Store.scratch(
        spark
    )
    initial_tables = OperationalTables.of(store.current())
    old_mart, _ = run_concurrently(
        spark,
        lambda: reload_mart(initial_tables, mart),
        lambda: normalize(store, staged),
    )
    after_deletions = delete_orders(
        store, open_tables(spark, data_dir).read(ORDER_DELETIONS)
    )
    new_mart = reload_mart(OperationalTables.of(after_deletions), mart)
    return Store.scratch(spark).save(
        "mart_differences", mart_differences(old_mart, new_mart)
    )


def _prepare_store_and_batch(
    spark: SparkSession, data_dir: str
) -> tuple[Store, DataFrame]:
    """Return a scratch store seeded with the operational tables present in ``data_dir``, and the staged rows."""
    inputs = open_tables(spark, data_dir)
    return Store.branch(
        inputs, *(table for table in OPERATIONAL_TABLES if table in inputs)
    ), inputs.read(SALES_RAW)


def _run_upsert(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    store, staged = _prepare_store_and_batch(spark, data_dir)
    with store.transaction() as draft:
        is_new = col(table.key) > last_id(draft, table)
        unchanged, upserted = upsert_records(draft, table, staged)
    store.current().row_counts([table])
    action = when(is_new, "inserted").otherwise("updated")
    return upserted.withColumn("action", action).union(
        unchanged.withColumn("action", lit("kept"))
    )


def _load_dimension(table: Table, members: DataFrame) -> DataFrame:
    mart = Store.scratch(members.sparkSession)
    with mart.transaction() as draft:
        write_numbered(draft, table, members)
    return mart.current().read(table)
