"""Shipping lead time and order backlog reports. All stored orders are included, with or without facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when, year

from tillmart.functions.money import coalesce_zero, safe_divide, total
from tillmart.functions.text import clean_text
from tillmart.operators.series import fill_gaps
from tillmart.reports.listings import with_line_totals
from tillmart.schema import TOTAL_TYPE


def lead_times(orders: DataFrame) -> DataFrame:
    """Compute lead times in days per ship mode and year, counting null and invalid ship dates separately.

    Percentiles are exact. They are computed from a histogram with one row per lead time, which avoids sorting orders.
    """
    histogram = orders.groupBy(
        clean_text("ship_mode").alias("ship_mode"),
        year("order_date").alias("year"),
        datediff("ship_date", "order_date").alias("days"),
    ).agg(count("*").alias("orders"))

    days = col("days")
    group_window = Window.partitionBy("ship_mode", "year")
    valid_count = when(days >= 0, col("orders"))
    cumulative_histogram = histogram.withColumns(
        {
            "up_to": F.sum(valid_count).over(group_window.orderBy("days")),
            "all_timed": F.sum(valid_count).over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("all_timed") * percent, days))

    def count_orders(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("orders"))))

    return cumulative_histogram.groupBy("ship_mode", "year").agg(
        F.sum("orders").alias("order_count"),
        count_orders(days.isNull()).alias("unshipped"),
        count_orders(days < 0).alias("shipped_before_order"),
        safe_divide(F.sum(valid_count * days), F.sum(valid_count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        percentile(100).alias("max_days"),
    )


def backlog(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute placed, shipped and open order counts, plus open order value, per ship mode and day.

    An order closes on its ship date, but never before its order date. Each order produces an open and a close event,
    and the backlog is their running sum, so an order that stays open for years costs no more to process than any other.
    """
    orders_with_totals = with_line_totals(orders, lines).withColumn(
        "ship_mode", clean_text("ship_mode")
    )
    grouped_orders = orders_with_totals.groupBy(
        "ship_mode", "order_date", "ship_date"
    ).agg(count("*").alias("orders"), total("total_sales").alias("value"))
    events = grouped_orders.selectExpr(
        "ship_mode",
        """stack(2, order_date, orders, 0L, value,
                    IF(ship_date < order_date, order_date, ship_date), 0L, orders, -value)
           AS (full_date, placed_orders, shipped_orders, value)""",
    )
    daily_totals = (
        events.filter("full_date IS NOT NULL")
        .groupBy("ship_mode", "full_date")
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ("placed_orders", "shipped_orders", "value")
            )
        )
    )
    running_window = Window.partitionBy("ship_mode").orderBy("full_date")
    return fill_gaps(daily_totals, ["ship_mode"], "full_date").select(
        *("ship_mode", "full_date", "placed_orders", "shipped_orders"),
        F.sum(col("placed_orders") - col("shipped_orders"))
        .over(running_window)
        .alias("open_orders"),
        F.sum("value").over(running_window).cast(TOTAL_TYPE).alias("open_value"),
    )
