"""Report entry points. Each takes ``(spark, data_dir)`` and reads the tables in that directory, store or warehouse.

Reports that only sum sales read the published mart if there is one. All others read the operational tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillmart.plans.mart import reload_mart
from tillmart.reports import (
    customers,
    estimates,
    extracts,
    logistics,
    products,
    standard,
    trends,
)
from tillmart.reports.sales import OperationalSales, open_sales
from tillmart.schema import CLIENTE, PEDIDO, PEDIDO_ITEM
from tillmart.sources.store import Store
from tillmart.sources.warehouse import OperationalTables, open_tables


def analytic_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a mart, save its five standard reports, and return their union, labelled by a ``report`` column."""
    mart = reload_mart(OperationalTables.at(spark, data_dir), Store.scratch(spark))
    snapshot = standard.save_standard_reports(mart, Store.scratch(spark))
    rank_renames = {
        "rank_categoria_ano": "posicao",
        "dense_rank_categoria_segmento": "posicao",
    }
    reports = (
        snapshot.read(name)
        .withColumnsRenamed(rank_renames)
        .withColumn("report", lit(name))
        for name in standard.STANDARD_REPORTS
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    ).select(
        *("report", "ano", "mes", "regiao", "segmento", "categoria"),
        *(
            "total_vendas",
            "posicao",
            "vendas_mes_anterior",
            "diferenca_vs_mes_anterior",
        ),
    )


def sales_rollup_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per month, per year and overall."""
    return standard.rollup_by_month(open_sales(spark, data_dir))


def sales_rollup_year_quarter_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per month, quarter, year and overall."""
    return standard.rollup_by_quarter_and_month(open_sales(spark, data_dir))


def sales_cube_region_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales for every combination of region and segment, with subtotals."""
    return standard.region_segment_cube(open_sales(spark, data_dir))


def sales_cube_with_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region and segment cube with a grouping ID that distinguishes subtotals from null values."""
    return standard.region_segment_levels(open_sales(spark, data_dir))


def sales_rollup_region_state_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions, states and cities by sales."""
    return standard.place_ranking(open_sales(spark, data_dir))


def sales_rollup_category_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales and sales share per category and sub-category."""
    return standard.category_shares(open_sales(spark, data_dir))


def segment_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer segment's share of sales, overall and per category."""
    return standard.segment_shares(open_sales(spark, data_dir))


def category_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by sales within each year."""
    return standard.categories_ranked_by_year(open_sales(spark, data_dir))


def category_leader_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling category of each year."""
    return standard.leading_categories(open_sales(spark, data_dir))


def category_dense_rank_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank categories by sales within each segment."""
    return standard.categories_ranked_by_segment(open_sales(spark, data_dir))


def top_categories_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories of each segment."""
    return standard.categories_ranked_by_segment(open_sales(spark, data_dir), best=3)


def monthly_sales_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with the month-over-month change."""
    return standard.monthly_change(open_sales(spark, data_dir))


def largest_monthly_rise_and_fall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with the largest increase and decrease in sales."""
    return standard.extreme_months(open_sales(spark, data_dir))


def flat_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the denormalised sales extract for a reporting tool, partitioned by year."""
    return extracts.save_flat_sales(
        OperationalSales.at(spark, data_dir), Store.scratch(spark)
    )


def summary_cube_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the summary cube of sales, line counts and order counts over five dimensions."""
    return extracts.save_summary_cube(
        OperationalSales.at(spark, data_dir), Store.scratch(spark)
    )


def year_over_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly and year-to-date sales with the prior year."""
    return trends.year_over_year(open_sales(spark, data_dir))


def daily_sales_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's daily sales with 7-day and 28-day moving averages."""
    return trends.moving_averages(open_sales(spark, data_dir))


def calendar_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's seasonal index by month, day of week and weekend flag."""
    return trends.seasonality(open_sales(spark, data_dir))


def sales_trend_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear sales trend for each state and category."""
    return trends.linear_trends(open_sales(spark, data_dir))


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-to-shipment lead times in days per ship mode and year."""
    return logistics.lead_times(open_tables(spark, data_dir).read(PEDIDO))


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placed, shipped and open orders per ship mode and day."""
    tables = open_tables(spark, data_dir)
    return logistics.backlog(tables.read(PEDIDO), tables.read(PEDIDO_ITEM))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(OperationalSales.at(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for customer cohorts defined by month of first purchase."""
    return customers.cohort_retention(OperationalSales.at(spark, data_dir))


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed buyers per month."""
    return customers.growth_accounting(OperationalSales.at(spark, data_dir))


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders in sequence, with the time between orders and cumulative spend."""
    tables = open_tables(spark, data_dir)
    return customers.order_sequence(
        tables.read(CLIENTE), tables.read(PEDIDO), tables.read(PEDIDO_ITEM)
    )


def top_products_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products of each sub-category and year."""
    return products.rank_top_products(OperationalSales.at(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all products as A, B or C by cumulative share of revenue."""
    return products.abc_classes(OperationalSales.at(spark, data_dir))


def sales_bridge_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year sales change into assortment, volume and price effects."""
    return products.sales_bridge(OperationalSales.at(spark, data_dir))


def refund_rates_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refunds as a share of gross sales per sub-category and year."""
    return products.refund_rates(OperationalSales.at(spark, data_dir))


def approx_distinct_buyers_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers for every combination of year, region and category."""
    return estimates.buyers_cube(OperationalSales.at(spark, data_dir))


def approx_trailing_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's active customers over the trailing twelve months from stored monthly sketches."""
    tables = open_tables(spark, data_dir)
    monthly_sketches = estimates.monthly_activity(
        tables.read(PEDIDO), tables.read(CLIENTE)
    )
    return estimates.trailing_activity(
        Store.scratch(spark).save("monthly_activity", monthly_sketches)
    )


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per segment and year."""
    return estimates.order_value_percentiles(OperationalSales.at(spark, data_dir))


def approx_best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's most frequent products by share of order lines."""
    return estimates.frequent_products(OperationalSales.at(spark, data_dir))
