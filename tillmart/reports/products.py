"""Product reports: top sellers, ABC classification, sales bridge and refund rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, greatest, lit, when

from tillmart.functions.money import coalesce_zero, safe_divide, total, sum_or_zero
from tillmart.operators.running import add_running_totals
from tillmart.operators.series import span
from tillmart.reports.sales import OperationalSales
from tillmart.schema import TOTAL_TYPE
from tillmart.sources.scratch import materialize


def rank_top_products(sales: OperationalSales, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by sales in each year and sub-category, including ties.

    Spark applies the rank limit in each task before the shuffle, so a large sub-category is not shuffled in full.
    """
    yearly_sales = sales.per_product(
        ["year"],
        F.sum("quantidade").alias("units"),
        total("sales").alias("total_sales"),
    )
    rank = F.rank().over(
        Window.partitionBy("year", "sub_category").orderBy(desc("total_sales"))
    )
    ranked = yearly_sales.select(
        "year",
        "sub_category",
        "product_id",
        "units",
        "total_sales",
        rank.alias("sales_rank"),
    )
    return ranked.filter(col("sales_rank") <= top_n)


def abc_classes(
    sales: OperationalSales, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify each product by the cumulative revenue share of the products ranked above it.

    A product is ``A`` if that share is below ``a_percent``, or else ``B`` if it is below ``b_percent``. All others,
    and products without positive sales, are ``C``. The global ordering avoids a single-partition sort.
    """
    product_sales = sales.per_product([], total("sales").alias("sold")).select(
        "id_produto", "sold"
    )
    products = sales.tables.products.join(product_sales, "id_produto", "left")
    products = materialize(
        products.select("product_id", coalesce_zero("sold").alias("total_sales"))
    )

    positive_sales = greatest("total_sales", lit(0))
    total_revenue = lit(products.agg(coalesce_zero(total(positive_sales))).first()[0])
    ranked = add_running_totals(
        products.withColumn("shortfall", -col("total_sales")),
        order_by=["shortfall", "product_id"],
        sums={"sales_position": lit(1), "cumulative_sales": positive_sales},
    )
    cumulative_sales = col("cumulative_sales").cast(TOTAL_TYPE)
    scaled_preceding_sales = (cumulative_sales - positive_sales) * 100
    abc_class = (
        when(positive_sales == 0, "C")
        .when(scaled_preceding_sales < total_revenue * a_percent, "A")
        .when(scaled_preceding_sales < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "total_sales",
        "sales_position",
        cumulative_sales,
        abc_class.alias("abc_class"),
    )


def sales_bridge(sales: OperationalSales) -> DataFrame:
    """Decompose each category's year-over-year sales change into assortment, volume and price effects.

    ``added_sales`` covers products with no facts in the prior year, and ``dropped_sales`` covers products with no
    facts in the current year. For the others, ``volume_effect`` is the change in units at the prior year's average
    price, and ``price_effect`` is the remainder, so prior + added - dropped + volume + price = total.
    """
    yearly_sales = sales.per_product(
        ["year"], F.sum("quantidade").alias("units"), total("sales").alias("sales")
    )
    stack_expr = (
        "stack(2, year, units, sales, NULL, NULL, year + 1, NULL, NULL, units, sales)"
    )
    measures = ("units", "sales", "prior_units", "prior_sales")
    with_prior_year = (
        yearly_sales.selectExpr(
            "id_produto", "category", f"{stack_expr} AS (year, {', '.join(measures)})"
        )
        .groupBy("id_produto", "category", "year")
        .agg(*(F.max(measure).alias(measure) for measure in measures))
    )
    current_sales = col("sales")
    prior_sales = col("prior_sales")
    volume_effect = coalesce_zero(
        F.sum(
            (col("units") - col("prior_units"))
            * safe_divide(prior_sales, col("prior_units"))
        )
    )
    bridge = materialize(
        with_prior_year.groupBy("category", "year").agg(
            sum_or_zero(prior_sales).alias("prior_sales"),
            sum_or_zero(when(prior_sales.isNull(), current_sales)).alias("added_sales"),
            sum_or_zero(when(current_sales.isNull(), prior_sales)).alias(
                "dropped_sales"
            ),
            volume_effect.alias("volume_effect"),
            (sum_or_zero(current_sales - prior_sales) - volume_effect).alias(
                "price_effect"
            ),
            sum_or_zero(current_sales).alias("total_sales"),
        )
    )
    first_year, year_after_last = span(bridge, "year")
    return bridge.filter((col("year") > first_year) & (col("year") < year_after_last))


def refund_rates(sales: OperationalSales) -> DataFrame:
    """Compute gross sales, refunds (lines with a negative value) and the refund rate per year and sub-category."""
    is_refund = col("sales") < 0
    totals = (
        sales.lines("year", "sub_category", "sales")
        .groupBy("year", "sub_category")
        .agg(
            count("*").alias("line_count"),
            count_if(is_refund).alias("refund_lines"),
            sum_or_zero(when(~is_refund, col("sales"))).alias("gross_sales"),
            sum_or_zero(when(is_refund, -col("sales"))).alias("refunds"),
        )
    )
    return totals.withColumn(
        "refund_rate", safe_divide(col("refunds"), col("gross_sales"))
    )
