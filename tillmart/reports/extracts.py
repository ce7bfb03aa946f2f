"""Denormalized and pre-aggregated extracts, so that dashboards don't need to join or scan the fact table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    datediff,
    expr,
    getbit,
    grouping,
    lit,
    month,
    quarter,
    when,
    year,
)

from tillmart.functions.dates import is_weekend
from tillmart.functions.money import total
from tillmart.reports.sales import FlatSales, MartSales, OperationalSales
from tillmart.reports.standard import write_standard_reports
from tillmart.schema import CLIENTE, DIM_DATE, PRODUTO, Table
from tillmart.session import run_concurrently
from tillmart.sources.store import Snapshot, Store

# Output table names for the extracts.
FLAT_SALES = "flat_sales"
SUMMARY_CUBE = "summary_cube"

# Cube dimensions that are constant across all lines of an order.
_ORDER_DIMENSIONS = ("year", "region", "segment", "ship_mode")

# Maximum number of categories that fit in a bigint bitmask.
_CATEGORY_BITS = 63


def flat_sales(sales: OperationalSales) -> DataFrame:
    """Denormalize each fact with its order, customer and product attributes, and order and ship date parts."""
    detail_cols = (
        "ship_mode",
        "customer_id",
        *CLIENTE.attributes,
        "product_id",
        *PRODUTO.attributes,
        "sales",
    )
    return sales.lines(
        "id_item", "order_id", "order_date", "ship_date", *detail_cols
    ).select(
        "id_item",
        "order_id",
        "order_date",
        year("order_date").alias("order_year"),
        quarter("order_date").alias("order_quarter"),
        month("order_date").alias("order_month"),
        is_weekend("order_date").alias("ordered_on_weekend"),
        "ship_date",
        year("ship_date").alias("ship_year"),
        month("ship_date").alias("ship_month"),
        datediff("ship_date", "order_date").alias("days_to_ship"),
        *detail_cols,
    )


def save_flat_sales(sales: OperationalSales, output: Store) -> DataFrame:
    """Overwrite the :func:`flat_sales` table, partitioned by order year. Many tasks write each partition at once."""
    return output.save(FLAT_SALES, flat_sales(sales), partitioned_by=("order_year",))


def summary_cube(sales: OperationalSales) -> DataFrame:
    """Build a cube of line counts, distinct orders and sales over year, region, segment, category and ship mode.

    ``level_code`` is a bitmask of the rolled-up dimensions (16, 8, 4, 2 and 1, respectively).

    A distinct count would replicate every fact across all 32 grouping sets. Only the category varies within an order,
    so pre-aggregating each order per category and overall makes order counts additive across the other dimensions.
    """
    order_aggregates = _aggregate_by_order(sales.product_lines("category"), "id_pedido")
    enriched = order_aggregates.join(
        sales.customer_orders(*_ORDER_DIMENSIONS), "id_pedido"
    )
    return _aggregate_cube_levels(enriched.withColumn("order_count", lit(1)))


def mart_flat_sales(mart: Snapshot) -> DataFrame:
    """Denormalize a published star schema to one row per fact, with date attributes for the order and ship dates."""
    order_date_renames = {
        attribute: f"order_{attribute}" for attribute in DIM_DATE.attributes
    }
    date_cols = (
        "order_date",
        *order_date_renames,
        "ship_date",
        *(f"ship_{attribute}" for attribute in order_date_renames),
    )
    dimension_cols = (
        "ship_mode",
        "customer_id",
        *CLIENTE.attributes,
        "product_id",
        *PRODUTO.attributes,
    )
    facts = MartSales(mart).lines(
        "fact_id", "dd_order_id", *date_cols, *dimension_cols, "sales"
    )
    return facts.withColumnsRenamed({"dd_order_id": "order_id", **order_date_renames})


def refresh_dashboards(mart: Snapshot, output: Store) -> Snapshot:
    """Atomically replace the flat extract, the summary cube and the five reports from a single mart snapshot."""
    with output.transaction() as draft:
        flat_df = mart_flat_sales(mart)
        table = replace(
            Table.like(FLAT_SALES, flat_df, partitioned_by=("order_year",)),
            compact=True,
        )
        draft.replace(table, flat_df)
        facts = draft.read(table).withColumnsRenamed(
            {"order_year": "year", "order_month": "month"}
        )
        summary = _aggregate_cube_levels(
            _build_partial_aggregates(facts, *_ORDER_DIMENSIONS)
        )
        run_concurrently(
            mart.spark,
            lambda: draft.replace(Table.like(SUMMARY_CUBE, summary), summary),
            lambda: write_standard_reports(draft, mart, FlatSales(facts)),
        )
    return output.current()


def sales_by_date_role(flat_df: DataFrame) -> DataFrame:
    """Aggregate :func:`mart_flat_sales` into monthly lines, orders and sales by date role, region and category."""
    unpivot_expr = "stack(2, 'order', order_year, order_month, 'ship', ship_year, ship_month) AS (date_role, year, month)"
    unpivoted = flat_df.selectExpr(
        unpivot_expr,
        "region",
        "category",
        "order_id",
        "order_id IS NOT NULL AS has_order",
        "sales",
    )
    group_cols = ("date_role", "year", "month", "region")
    partial_aggregates = _build_partial_aggregates(
        unpivoted, *group_cols, "has_order"
    ).filter("no_category = 0")
    return partial_aggregates.groupBy(*group_cols, "category").agg(
        F.sum("line_count").alias("line_count"),
        expr("sum(IF(has_order, order_count, 0)) AS order_count"),
        total("total_sales").alias("total_sales"),
    )


def _build_partial_aggregates(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Build additive line, distinct order and sales aggregates per group, by category and overall (``no_category``).

    Lines and sales are pre-aggregated map-side. Only the order count needs a large shuffle: one narrow row per order.
    """
    line_totals = lines.groupBy(*group_cols, "category").agg(
        count("*").alias("line_count"), total("sales").alias("total_sales")
    )
    line_totals = line_totals.selectExpr(
        *group_cols,
        "array(category) AS categories",
        "line_count",
        "0L AS order_count",
        "total_sales",
    )
    order_counts = _count_orders_by_category_set(lines, *group_cols).withColumn(
        "line_count", lit(0)
    )
    combined = line_totals.unionByName(order_counts, allowMissingColumns=True)
    exploded = combined.selectExpr(
        "*", "posexplode(concat(array(string(NULL)), categories)) AS (place, category)"
    )
    return exploded.withColumn("no_category", expr("int(place = 0)")).drop(
        "place", "categories"
    )


def _count_orders_by_category_set(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count each group's orders by their exact set of ``categories``, as an additive ``order_count``."""
    orders = lines.groupBy("order_id", *group_cols)
    distinct_categories = [
        row.category
        for row in lines.select("category").distinct().take(_CATEGORY_BITS + 1)
    ]
    if not 0 < len(distinct_categories) <= _CATEGORY_BITS:
        category_sets = orders.agg(
            expr("collect_set(struct(category)).category AS categories")
        )
        return category_sets.selectExpr(*group_cols, "categories", "1L AS order_count")
    category_literals = [lit(name).cast("string") for name in distinct_categories]
    category_bit = coalesce(
        *(
            when(literal.eqNullSafe(col("category")), 1 << index)
            for index, literal in enumerate(category_literals)
        )
    )
    bitmask_counts = (
        orders.agg(bit_or(category_bit.cast("bigint")).alias("bits"))
        .groupBy(*group_cols, "bits")
        .count()
    )
    categories = F.filter(
        array(*category_literals), lambda _, index: getbit("bits", index) == 1
    )
    return bitmask_counts.select(
        *group_cols, categories.alias("categories"), col("count").alias("order_count")
    )


def _aggregate_by_order(lines: DataFrame, *order_keys: str) -> DataFrame:
    """Aggregate each order's line count and sales into one row per category and one across all categories."""
    return lines.groupingSets(
        [[*order_keys, "category"], list(order_keys)], *order_keys, "category"
    ).agg(
        grouping("category").alias("no_category"),
        count("*").alias("line_count"),
        total("sales").alias("total_sales"),
    )


def _aggregate_cube_levels(partial_aggregates: DataFrame) -> DataFrame:
    count_exprs = (F.sum(name).alias(name) for name in ("line_count", "order_count"))
    agg_exprs = (*count_exprs, total("total_sales").alias("total_sales"))
    base_aggregates = partial_aggregates.groupBy(
        *_ORDER_DIMENSIONS, "category", "no_category"
    ).agg(*agg_exprs)

    # Add a zero-count row so that the grand total row exists even when there are no facts.
    zero_row = base_aggregates.sparkSession.sql(
        "SELECT 1 AS no_category, 0 AS line_count, 0 AS order_count"
    )
    subsets = [
        [name for bit, name in enumerate(_ORDER_DIMENSIONS) if mask >> bit & 1]
        for mask in range(2 ** len(_ORDER_DIMENSIONS))
    ]
    level_code = "grouping(year) * 16 + grouping(region) * 8 + grouping(segment) * 4 + grouping(ship_mode)"
    return (
        base_aggregates.unionByName(zero_row, allowMissingColumns=True)
        .groupingSets(
            [[*subset, "category", "no_category"] for subset in subsets],
            *_ORDER_DIMENSIONS,
            "category",
            "no_category",
        )
        .agg(expr(f"{level_code} + no_category * 2 AS level_code"), *agg_exprs)
        .filter("line_count > 0 OR level_code = 31")
        .select(
            *("level_code", "year", "region", "segment", "category", "ship_mode"),
            *("line_count", "order_count", "total_sales"),
        )
    )


def save_summary_cube(sales: OperationalSales, output: Store) -> DataFrame:
    """Overwrite the :func:`summary_cube` table."""
    return output.save(SUMMARY_CUBE, summary_cube(sales))
