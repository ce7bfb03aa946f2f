"""Model entry points. Each takes ``(spark, data_dir)`` and reads the operational tables in that directory or store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.models import (
    cross_selling,
    customers,
    forecasts,
    recommendations,
    shipping,
)
from tillmart.reports.sales import OperationalSales, open_sales
from tillmart.schema import CLIENTE, PEDIDO, PEDIDO_ITEM, PRODUTO
from tillmart.sources.warehouse import open_tables


def product_pairs_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought in the same order, with confidence and lift."""
    tables = open_tables(spark, data_dir)
    return cross_selling.product_pairs(tables.read(PEDIDO_ITEM), tables.read(PRODUTO))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    tables = open_tables(spark, data_dir)
    return cross_selling.rank_products_by_centrality(
        tables.read(PEDIDO_ITEM), tables.read(PRODUTO)
    )


def frequent_subcategory_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of sub-categories frequently bought in the same order."""
    tables = open_tables(spark, data_dir)
    return cross_selling.find_frequent_itemsets(
        tables.read(PEDIDO_ITEM), tables.read(PRODUTO)
    )


def product_demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's demand for each product."""
    return forecasts.smoothed_demand(OperationalSales.at(spark, data_dir))


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's sales for the next twelve months, with a backtest on the last twelve."""
    return forecasts.category_forecast(open_sales(spark, data_dir))


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five clusters by recency, frequency and monetary value."""
    return customers.cluster_customers(OperationalSales.at(spark, data_dir))


def customer_repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering again within 180 days."""
    tables = open_tables(spark, data_dir)
    return customers.predict_repurchase(tables.read(PEDIDO), tables.read(CLIENTE))


def ship_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days to shipment for orders in the latest year."""
    tables = open_tables(spark, data_dir)
    return shipping.predict_shipping_days(tables.read(PEDIDO), tables.read(CLIENTE))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product recommendations for each customer."""
    return recommendations.recommend_products(OperationalSales.at(spark, data_dir))
