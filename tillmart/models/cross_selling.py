"""Market basket analysis. A basket is the set of distinct products in an order. Quantity, price, duplicate lines
and lines with no matching product are ignored."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    count,
    lit,
    size,
    try_divide,
)

from tillmart.operators.baskets import Baskets
from tillmart.operators.centrality import page_rank
from tillmart.operators.lookup import lookup
from tillmart.sources.scratch import materialize


def product_pairs(
    order_lines: DataFrame, products: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` baskets, with lift and confidence in both directions."""
    baskets = _product_baskets(order_lines, products)
    basket_count = baskets.members.select("basket").distinct().count()
    support = (
        baskets.members.groupBy("item")
        .agg(count("*").alias("orders"))
        .join(_product_id_lookup(products), "item")
    )
    item_stats = materialize(support).selectExpr("item", "struct(product_id, orders)")
    pairs = baskets.with_both_sides(baskets.pair_counts(min_orders), item_stats)
    return pairs.selectExpr(
        "least(of_a, of_b) AS a", "greatest(of_a, of_b) AS b", "baskets"
    ).selectExpr(
        *("a.product_id AS product_a", "b.product_id AS product_b"),
        *("baskets AS pair_orders", "a.orders AS orders_a", "b.orders AS orders_b"),
        *(
            "baskets / a.orders AS confidence_a_to_b",
            "baskets / b.orders AS confidence_b_to_a",
        ),
        f"baskets / a.orders * {basket_count} / b.orders AS lift",
    )


def rank_products_by_centrality(
    order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each product's PageRank score and degree in the co-purchase graph."""
    baskets = _product_baskets(order_lines, products)
    scored = (
        page_rank(baskets)
        .join(baskets.partner_counts(), "item")
        .join(_product_id_lookup(products), "item")
    )
    return scored.selectExpr("product_id", "partners AS partner_count", "score")


def find_frequent_itemsets(
    order_lines: DataFrame,
    products: DataFrame,
    min_orders: int = 10,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find all sub-category itemsets with at least ``min_orders`` baskets and ``min_support``, using FP-growth.

    Basket size is bounded by the number of sub-categories, regardless of how many lines an order has.
    """
    categorized_lines = lookup(
        order_lines,
        products.select("id_produto", "sub_category").dropna(),
        "id_produto",
    )
    baskets = categorized_lines.groupBy("id_pedido").agg(
        collect_set("sub_category").alias("items")
    )
    baskets = materialize(baskets.select("items"))
    basket_count = baskets.count()
    min_count = max(min_orders, ceil(min_support * basket_count))
    if basket_count < min_count:
        itemsets = baskets.selectExpr("items", "0L AS freq").limit(0)
    else:
        # FPGrowth converts minSupport back to a count; subtracting 0.5 makes it round up to exactly min_count.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        array_sort("items").alias("sub_categories"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        try_divide("freq", lit(basket_count)).alias("support"),
    )


def _product_baskets(order_lines: DataFrame, products: DataFrame) -> Baskets:
    return Baskets(
        lookup(order_lines, products.select("id_produto"), "id_produto", "left_semi"),
        "id_pedido",
        "id_produto",
    )


def _product_id_lookup(products: DataFrame) -> DataFrame:
    return products.selectExpr("id_produto AS item", "product_id")
