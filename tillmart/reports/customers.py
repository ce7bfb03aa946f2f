"""Customer purchase reports: recency, frequency, monetary value (RFM) and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lag,
    lit,
    when,
)

from tillmart.functions.dates import split_month_number
from tillmart.functions.money import safe_divide, total, sum_or_zero
from tillmart.operators.quantiles import compute_quantile_bounds
from tillmart.operators.running import add_running_totals
from tillmart.operators.series import fill_gaps, span
from tillmart.reports.listings import with_line_totals
from tillmart.reports.sales import OperationalSales, customer_orders
from tillmart.schema import TOTAL_TYPE
from tillmart.sources.scratch import materialize


def buying_measures(sales: OperationalSales) -> DataFrame:
    """Compute ``recency_days`` (as of the latest sale overall), ``order_count`` and ``total_sales`` per buyer."""
    measures = (
        F.max("order_date").alias("last_order"),
        count("*").alias("order_count"),
        total("sales").alias("total_sales"),
    )
    buyers = sales.per_customer([], *measures).select(
        "customer_id", "last_order", "order_count", "total_sales"
    )
    buyers = materialize(buyers)
    _, latest_date = span(buyers, "last_order")
    recency = datediff(latest_date, "last_order").alias("recency_days")
    return buyers.select("customer_id", recency, "order_count", "total_sales")


def rfm_scores(sales: OperationalSales, num_quantiles: int = 5) -> DataFrame:
    """Score buyers by quantile of recency, frequency and spend, from 1 (worst) to ``num_quantiles`` (best).

    Ties get equal scores. The quantile bounds are exact, and are computed without ranking the customers
    in a single task or joining them on skewed values.
    """
    buyers = buying_measures(sales)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("total_sales"),
    }
    bounds = compute_quantile_bounds(
        buyers,
        {name: metric.cast(TOTAL_TYPE) for name, metric in metrics.items()},
        num_quantiles,
    )

    def compute_score(name: str) -> Column:
        return sum(
            ((metrics[name] > bound).cast("int") for bound in bounds[name]), lit(1)
        )

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(sales: OperationalSales) -> DataFrame:
    """Compute monthly active customers, retention and sales for each cohort, defined by first purchase month."""
    # With one row per customer and month, each window partition is bounded by the number of months.
    customer_months = sales.per_customer(
        ["month_number"], total("sales").alias("sales")
    )
    first_month = F.min("month_number").over(Window.partitionBy("id_cliente"))
    cohort_activity = (
        customer_months.withColumn("cohort", first_month)
        .groupBy("cohort", expr("month_number - cohort AS months_since"))
        .agg(count("*").alias("active_customers"), total("sales").alias("total_sales"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_activity.select(
        expr("make_date(cohort DIV 12, cohort % 12 + 1, 1) AS cohort_month"),
        *("months_since", "cohort_size", "active_customers"),
        safe_divide(col("active_customers"), col("cohort_size")).alias("retention"),
        "total_sales",
    )


def growth_accounting(sales: OperationalSales) -> DataFrame:
    """Break down monthly buyers and sales by buyer status, and count the previous month's buyers who ``lapsed``.

    A buyer is ``new`` in their first month, ``retained`` if they also bought the month before, and otherwise
    ``returning``. The month-over-month change in buyers is therefore new + returning - lapsed.
    """
    statuses = {
        "new": isnull("pause"),
        "retained": col("pause") == 1,
        "returning": col("pause") > 1,
    }
    previous_active_month = lag("month_number").over(
        Window.partitionBy("id_cliente").orderBy("month_number")
    )
    monthly = (
        sales.per_customer(["month_number"], total("sales").alias("sales"))
        .withColumn("pause", col("month_number") - previous_active_month)
        .groupBy("month_number")
        .agg(
            count("*").alias("buyers"),
            *(
                count_if(condition).alias(f"{status}_buyers")
                for status, condition in statuses.items()
            ),
            *(
                sum_or_zero(when(condition, col("sales"))).alias(f"{status}_sales")
                for status, condition in statuses.items()
            ),
        )
    )
    lapsed = lag("buyers", default=0).over(Window.orderBy("month_number")) - col(
        "retained_buyers"
    )
    return fill_gaps(monthly, [], "month_number").select(
        *split_month_number("month_number"),
        *monthly.columns[1:],
        lapsed.alias("lapsed_buyers"),
    )


def order_sequence(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Number each customer's orders chronologically, adding days since the previous order and cumulative spend.

    To handle skew, a customer with a large share of all orders is split across many tasks.
    """
    orders_with_totals = with_line_totals(
        customer_orders(orders, customers, "customer_id"), lines
    )
    sequenced = add_running_totals(
        orders_with_totals.select(
            "id_cliente",
            "order_date",
            "id_pedido",
            "order_id",
            "customer_id",
            "total_sales",
        ),
        group_by=["id_cliente"],
        order_by=["order_date", "id_pedido"],
        sums={"order_no": lit(1), "running_value": col("total_sales")},
        previous="previous_date",
    )
    return sequenced.select(
        *("order_id", "customer_id", "order_date", "order_no"),
        datediff("order_date", "previous_date").alias("days_since_previous"),
        col("total_sales").alias("order_value"),
        col("running_value").cast(TOTAL_TYPE),
    )
