"""Forecasts of product demand and category sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    median,
    regr_intercept,
    regr_slope,
    sort_array,
    stack,
    struct,
)

from tillmart.functions.dates import split_month_number
from tillmart.operators.series import span
from tillmart.reports.sales import OperationalSales, Sales
from tillmart.reports.trends import sales_series
from tillmart.sources.scratch import materialize


def smoothed_demand(sales: OperationalSales, alpha: float = 0.2) -> DataFrame:
    """Forecast next month's units per product using Croston's method for intermittent demand.

    Monthly demand size and the interval between demands are exponentially smoothed separately, with smoothing factor
    ``alpha``. Only facts with a positive quantity are used. Each product's collected array has one entry per month.
    """
    demand = OperationalSales(
        sales.tables._replace(lines=sales.tables.lines.filter("quantidade > 0"))
    )
    monthly_demand = demand.per_product(
        ["month_number"], F.sum("quantidade").alias("units")
    )
    history = monthly_demand.groupBy("id_produto", "product_id").agg(
        sort_array(collect_list(struct("month_number", "units"))).alias("months")
    )
    new_weight = f"{alpha!r}D"
    old_weight = f"{1 - alpha!r}D"
    smoothing_expr = f"""aggregate(
        slice(months, 2, size(months)),
        struct(months[0].month_number AS month, double(months[0].units) AS size, 1D AS gap),
        (past, next) -> struct(
            next.month_number AS month,
            {old_weight} * past.size + {new_weight} * next.units AS size,
            {old_weight} * past.gap + {new_weight} * (next.month_number - past.month) AS gap))"""
    return history.selectExpr(
        "product_id", "size(months) AS demand_months", f"{smoothing_expr} AS smoothed"
    ).selectExpr(
        *(
            "product_id",
            "demand_months",
            "smoothed.size AS smoothed_size",
            "smoothed.gap AS smoothed_interval",
        ),
        "smoothed.size / smoothed.gap AS forecast_units",
    )


def category_forecast(sales: Sales, horizon: int = 12) -> DataFrame:
    """Forecast sales as a per-category linear trend multiplied by a seasonal index shared across categories.

    Phase ``test`` is a backtest: it forecasts the last ``horizon`` months from earlier data and includes actual sales
    for comparison. Phase ``future`` forecasts the next ``horizon`` months from the full history.
    """
    series = materialize(sales_series(sales, "month_number", "category"))
    _, latest_month = span(series, "month_number")
    phases = stack(
        lit(2), lit("test"), latest_month - horizon, lit("future"), latest_month
    ).alias("phase", "last_known")
    training_set = series.select("*", phases).filter("month_number <= last_known")

    # Treat months with no sales in any category as missing data, and exclude them from trend and seasonality.
    monthly_volume = training_set.groupBy("phase", "month_number").agg(
        F.sum(F.abs("total_sales")).cast("double").alias("volume")
    )
    monthly_volume = monthly_volume.filter("volume > 0")
    seasonal_indexes = materialize(_seasonal_indexes(monthly_volume))

    def add_seasonal_index(df: DataFrame) -> DataFrame:
        with_calendar = df.select(
            "*",
            *split_month_number("month_number"),
            expr("month_number - last_known AS ahead"),
        )
        return with_calendar.join(seasonal_indexes, ["phase", "month"], "left").fillna(
            {"season": 1.0}
        )

    trends = (
        add_seasonal_index(
            training_set.join(monthly_volume, ["phase", "month_number"], "left_semi")
        )
        .withColumn("adjusted", col("total_sales") / col("season"))
        .groupBy("phase", "category")
        .agg(
            coalesce(regr_intercept("adjusted", "ahead"), avg("adjusted")).alias(
                "level"
            ),
            coalesce(regr_slope("adjusted", "ahead"), lit(0.0)).alias("slope"),
        )
    )

    forecast_months = expr(
        f"explode(sequence(last_known + 1, last_known + {horizon})) AS month_number"
    )
    targets = add_seasonal_index(
        series.select("category")
        .distinct()
        .select("*", phases)
        .select("*", forecast_months)
    )
    joined = _null_safe_left_join(
        _null_safe_left_join(targets, trends, "category", "phase"),
        series,
        "category",
        "month_number",
    )
    return joined.selectExpr(
        *("category", "year", "month", "phase"),
        "IF(phase = 'test', coalesce(total_sales, 0), NULL) AS actual_sales",
        "coalesce((level + slope * ahead) * season, 0D) AS forecast_sales",
    )


def _seasonal_indexes(monthly_volume: DataFrame) -> DataFrame:
    """Return the median ratio of volume to its centered 12-month moving average for each calendar month."""
    window = Window.partitionBy("phase").orderBy("month_number").rangeBetween(-6, 5)
    with_moving_avg = monthly_volume.select(
        "*",
        *split_month_number("month_number"),
        avg("volume").over(window).alias("usual"),
    )
    return with_moving_avg.groupBy("phase", "month").agg(
        median(col("volume") / col("usual")).alias("season")
    )


def _null_safe_left_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on ``keys``, treating null keys as equal."""
    renamed = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    join_conditions = [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
    return left.join(renamed, join_conditions, "left").drop(
        *(f"_{key}" for key in keys)
    )
