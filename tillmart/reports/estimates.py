"""Approximate metrics based on sketches: fixed-size summaries that are built per task and then merged.

Only the sketches are shuffled, regardless of customer, order or product cardinality.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
)

from tillmart.functions.dates import split_month_number
from tillmart.functions.money import coalesce_zero
from tillmart.operators.series import span
from tillmart.reports.sales import OperationalSales, customer_orders

# 2^14 HyperLogLog registers: at most 16 kB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14


def buyers_cube(sales: OperationalSales) -> DataFrame:
    """Build a cube of exact line counts and approximate distinct ``buyers`` over year, region and category.

    ``level_code`` is a bitmask of the rolled-up dimensions (4, 2 and 1, respectively). Sketches are built once at the
    finest grain and merged for the other levels.
    """
    dimensions = ("year", "region", "category")
    base_aggregates = (
        sales.lines(*dimensions, "id_cliente")
        .groupBy(*dimensions)
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("id_cliente", _REGISTER_BITS).alias("sketch"),
        )
    )
    cube = base_aggregates.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level_code"),
        F.sum("lines").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )
    return cube.select("level_code", *dimensions, "line_count", "buyers")


def monthly_activity(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of active customers per segment and month."""
    return (
        customer_orders(orders, customers, "segment", "month_number")
        .groupBy("segment", "month_number")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("id_cliente", _REGISTER_BITS).alias("customers"),
        )
    )


def trailing_activity(monthly: DataFrame, months: int = 12) -> DataFrame:
    """Aggregate :func:`monthly_activity` into orders and approximate active customers over the trailing ``months``."""
    all_months = explode(sequence(*span(monthly, "month_number"))).alias("month_number")
    month_spine = (
        monthly.select("segment")
        .distinct()
        .select("segment", all_months, lit(True).alias("reported"))
    )
    window = (
        Window.partitionBy("segment")
        .orderBy("month_number")
        .rangeBetween(1 - months, Window.currentRow)
    )
    trailing = month_spine.unionByName(monthly, allowMissingColumns=True).select(
        "reported",
        "segment",
        *split_month_number("month_number"),
        coalesce_zero(F.sum("orders").over(window)).alias("order_count"),
        hll_sketch_estimate(hll_union_agg("customers").over(window)).alias(
            "active_customers"
        ),
    )
    return trailing.filter("reported").drop("reported")


def order_value_percentiles(
    sales: OperationalSales, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per segment and year. Each is an actual order value within about 0.02%
    of the exact rank."""
    estimates = percentile_approx(
        "sales", [percentile / 100 for percentile in percentiles], accuracy=5000
    )
    aggregated = (
        sales.orders("segment", "year", "sales")
        .groupBy("segment", "year")
        .agg(count("*").alias("order_count"), estimates.alias("estimates"))
    )
    percentile_cols = (
        col("estimates")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return aggregated.select("segment", "year", "order_count", *percentile_cols)


def frequent_products(sales: OperationalSales, min_share: float = 0.002) -> DataFrame:
    """Return the products that appear on at least ``min_share`` of a year's lines, with estimated counts.

    A frequent-items sketch of ``n`` products has an error of at most ``3.5 / n`` of the lines. It is sized for an error
    under a quarter of ``min_share`` and filtered at three quarters, so no product below ``min_share / 2`` is returned.
    """
    max_items_tracked = ceil(16 / min_share)
    k = ceil(2 / min_share)
    top_k = expr(f"approx_top_k(product_id, {k}, {max_items_tracked})")
    yearly = (
        sales.lines("year", "product_id")
        .groupBy("year")
        .agg(count("*").alias("year_lines"), top_k.alias("top"))
    )
    products = yearly.select(
        "year", inline("top").alias("product_id", "estimated_lines"), "year_lines"
    )
    return products.filter(
        col("estimated_lines") >= col("year_lines") * (0.75 * min_share)
    )
