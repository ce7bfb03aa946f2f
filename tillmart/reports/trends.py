"""Sales time series reports. Each series covers the date range of all facts, with gaps filled with 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    when,
)

from tillmart.functions.dates import DATE_PART_FUNCTIONS, split_month_number
from tillmart.functions.money import safe_divide, total
from tillmart.operators.series import fill_gaps
from tillmart.reports.sales import Sales
from tillmart.schema import TOTAL_TYPE


def sales_series(sales: Sales, time_column: str, *columns: str) -> DataFrame:
    """Return gap-filled ``total_sales`` by ``columns`` and ``time_column`` (``order_date`` or ``month_number``)."""
    return fill_gaps(sales.totals(*columns, time_column), columns, time_column)


def year_over_year(sales: Sales) -> DataFrame:
    """Compare each category's monthly and year-to-date sales with the prior year, including each month's growth."""
    monthly_sales = sales_series(sales, "month_number", "category").select(
        "*", *split_month_number("month_number")
    )
    ytd_window = Window.partitionBy("category", "year").orderBy("month_number")
    category_window = Window.partitionBy("category").orderBy("month_number")
    with_prior_year = monthly_sales.withColumn(
        "ytd_sales", F.sum("total_sales").over(ytd_window).cast(TOTAL_TYPE)
    ).select(
        *("category", "year", "month", "total_sales", "ytd_sales"),
        lag("total_sales", 12).over(category_window).alias("prior_sales"),
        lag("ytd_sales", 12).over(category_window).alias("prior_ytd_sales"),
    )
    prior = col("prior_sales")
    return with_prior_year.withColumn(
        "growth", when(prior > 0, safe_divide(col("total_sales") - prior, prior))
    )


def moving_averages(sales: Sales, window_sizes: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Return each state's daily sales with trailing moving averages. The earliest rows use partial windows."""
    state_window = Window.partitionBy("state").orderBy("order_date")

    def moving_average(days: int) -> Column:
        window = state_window.rowsBetween(1 - days, Window.currentRow)
        return safe_divide(
            F.sum("total_sales").over(window), count("*").over(window)
        ).alias(f"average_{days}")

    return sales_series(sales, "order_date", "state").select(
        "state",
        col("order_date").alias("sales_date"),
        "total_sales",
        *(moving_average(days) for days in window_sizes),
    )


def seasonality(sales: Sales) -> DataFrame:
    """Compute each category's seasonal index by month, day of week and weekend flag.

    A ``seasonal_index`` of 1.2 means that average daily sales in that period are 20% above the category's average.
    """
    grains = {
        name: DATE_PART_FUNCTIONS[name]("order_date").cast("int")
        for name in ("month", "day_of_week", "is_weekend")
    }
    totals = (
        sales_series(sales, "order_date", "category")
        .withColumns(grains)
        .unpivot(["category", "total_sales"], list(grains), "grain", "slot")
        .groupBy("category", "grain", "slot")
        .agg(count("*").alias("day_count"), total("total_sales").alias("total_sales"))
    )
    grain_window = Window.partitionBy("category", "grain")
    avg_daily_sales = safe_divide(
        F.sum("total_sales").over(grain_window), F.sum("day_count").over(grain_window)
    )
    return totals.withColumn(
        "seasonal_index",
        safe_divide(safe_divide(col("total_sales"), col("day_count")), avg_daily_sales),
    )


def linear_trends(sales: Sales) -> DataFrame:
    """Fit a least-squares trend to monthly sales per state and category, with the first month of the series as 0."""
    monthly_sales = sales_series(sales, "month_number", "state", "category")
    month_index = (
        row_number().over(
            Window.partitionBy("state", "category").orderBy("month_number")
        )
        - 1
    )
    has_variance = F.min("total_sales") < F.max("total_sales")
    return (
        monthly_sales.withColumn("t", month_index)
        .groupBy("state", "category")
        .agg(
            count("*").cast("int").alias("month_count"),
            regr_intercept("total_sales", "t").alias("intercept"),
            regr_slope("total_sales", "t").alias("slope"),
            when(has_variance, regr_r2("total_sales", "t")).alias("r_squared"),
        )
    )
