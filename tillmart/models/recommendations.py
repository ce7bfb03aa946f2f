"""Top-k product recommendations for each customer.

Customers tend to buy popular products from a few sub-categories. A product's score is therefore its share of the
buyers in its sub-category, multiplied by the number of products the customer has bought from that sub-category. A
small global popularity prior is added so that customers with little history still get recommendations.

The exact top k is found without scoring every customer-product pair. Products are ranked by popularity within
candidate groups (the ``shelf`` column): one per sub-category and one global group. Within a group, popularity order
matches score order for every customer, so only the top k plus the number already purchased need to be scanned.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number

from tillmart.operators.lookup import has_hot_key, lookup
from tillmart.operators.running import add_running_totals
from tillmart.operators.series import span
from tillmart.reports.sales import OperationalSales
from tillmart.session import get_shuffle_partitions
from tillmart.sources.scratch import materialize

_CANDIDATE_GROUPS_EXPR = "explode(array(xxhash64(sub_category), 0L)) AS shelf"

# Long rank ranges are split into blocks of this many products so they can be distributed across tasks.
_BLOCK_SIZE = 1000

# Grouping keys are nearly unique and tasks hold every group in memory. Spark would size tasks by compressed bytes.
_ROWS_PER_TASK = 250_000


def recommend_products(
    sales: OperationalSales,
    offers: int = 10,
    holdout_days: int = 180,
    prior: float = 2.0,
) -> DataFrame:
    """Return the top ``offers`` products for each customer, among those bought only by other customers.

    The last ``holdout_days`` of facts are excluded from training, and ``bought_later`` flags recommendations purchased
    in that period. ``prior`` is the weight of global popularity, as a pseudo-count of purchases.
    """
    purchases = _aggregate_purchases(sales)
    cutoff = span(purchases, "last_bought")[1] - holdout_days
    purchases = purchases.withColumns(
        {
            "owned": col("first_bought") <= cutoff,
            "bought_later": col("last_bought") > cutoff,
        }
    )

    candidates = materialize(
        _generate_candidates(purchases.filter("owned"), offers, prior)
    )
    combined = candidates.unionByName(purchases, allowMissingColumns=True)
    unpurchased = (
        combined.repartition(
            _estimate_partition_count(combined), "id_cliente", "id_produto"
        )
        .groupBy("id_cliente", "id_produto")
        .agg(
            F.max("score").alias("score"),
            F.max("owned").alias("owned"),
            F.max("bought_later").alias("bought_later"),
        )
        .filter("score IS NOT NULL AND owned IS NOT TRUE")
    )
    offer_rank = row_number().over(
        Window.partitionBy("id_cliente").orderBy(desc("score"), "id_produto")
    )
    top_offers = unpurchased.withColumn("offer_no", offer_rank).filter(
        col("offer_no") <= offers
    )
    top_offers = materialize(
        top_offers.join(
            sales.tables.customers.select("id_cliente", "customer_id"), "id_cliente"
        )
    )
    with_product_ids = lookup(
        top_offers,
        sales.tables.products.select("id_produto", "product_id"),
        "id_produto",
    )
    return with_product_ids.selectExpr(
        "customer_id",
        "offer_no",
        "product_id",
        "score",
        "bought_later IS TRUE AS bought_later",
    )


def _estimate_partition_count(df: DataFrame) -> int:
    return max(
        get_shuffle_partitions(df.sparkSession), ceil(df.count() / _ROWS_PER_TASK)
    )


def _aggregate_purchases(sales: OperationalSales) -> DataFrame:
    """Return first and last purchase dates per customer and product. Hot keys are pre-aggregated before the shuffle."""
    group_cols = ("id_cliente", "id_produto", "sub_category")
    facts = materialize(sales.lines(*group_cols, "order_date")).selectExpr(
        *group_cols,
        "order_date AS first_bought",
        "order_date AS last_bought",
        "xxhash64(id_cliente, id_produto) AS pair",
    )
    date_aggs = (
        F.min("first_bought").alias("first_bought"),
        F.max("last_bought").alias("last_bought"),
    )
    is_hot = has_hot_key(facts, "pair")
    preaggregated = (
        facts.filter(~is_hot)
        .drop("pair")
        .union(facts.filter(is_hot).groupBy(*group_cols).agg(*date_aggs))
    )
    return materialize(
        preaggregated.repartition(
            _estimate_partition_count(facts), "id_cliente", "id_produto"
        )
        .groupBy(*group_cols)
        .agg(*date_aggs)
    )


def _generate_candidates(history: DataFrame, offers: int, prior: float) -> DataFrame:
    """Return ``id_cliente``, ``id_produto`` and ``score`` for a superset of each customer's top recommendations."""
    group_purchases = history.selectExpr(
        "id_cliente", "id_produto", _CANDIDATE_GROUPS_EXPR
    )
    popularity = group_purchases.groupBy("shelf", "id_produto").agg(
        count("*").alias("buyers")
    )
    rankings = materialize(
        add_running_totals(
            popularity.withColumn("rarity", -col("buyers")),
            group_by=["shelf"],
            order_by=["rarity", "id_produto"],
            sums={"place": lit(1)},
        )
    )
    group_stats = rankings.groupBy("shelf").agg(
        F.sum("buyers").alias("all_buyers"), F.max("buyers").alias("most_buyers")
    )
    prior_weight = prior / max(history.count(), 1)
    is_hot = has_hot_key(history, "id_cliente")
    count_agg = F.sum("owns").alias("owns")
    purchases = group_purchases.selectExpr("id_cliente", "shelf", "1L AS owns")
    preaggregated = purchases.filter(~is_hot).union(
        purchases.filter(is_hot).groupBy("id_cliente", "shelf").agg(count_agg)
    )
    num_partitions = _estimate_partition_count(history)
    purchase_counts = materialize(
        preaggregated.repartition(num_partitions, "id_cliente")
        .groupBy("id_cliente", "shelf")
        .agg(count_agg)
    )
    affinities = lookup(purchase_counts, materialize(group_stats), "shelf").selectExpr(
        *("id_cliente", "shelf", "most_buyers", f"owns + {offers} AS depth"),
        f"IF(shelf = 0, 0, owns / all_buyers) + {prior_weight!r}D AS taste",
    )
    # Nearly all customers join to the top ranks of the same few groups, and none needs ranks beyond the maximum depth.
    top_products = materialize(
        rankings.filter(col("place") <= span(purchase_counts, "owns")[1] + offers).drop(
            "rarity"
        )
    )

    # A group's top ``depth`` ranks contain enough unpurchased products, so anything scoring lower can be pruned.
    depth_bounds = lookup(
        affinities,
        top_products.selectExpr("shelf", "place AS depth", "buyers"),
        ["shelf", "depth"],
        "left",
    )
    score_threshold = F.max(expr("coalesce(taste * buyers, 0)")).over(
        Window.partitionBy("id_cliente")
    )
    eligible_groups = materialize(
        depth_bounds.withColumn("floor", score_threshold)
        .filter("taste * most_buyers >= floor")
        .drop("buyers")
    )
    candidate_ranks = (
        eligible_groups.selectExpr(
            "*", f"explode(sequence(1L, depth, {_BLOCK_SIZE})) AS start"
        )
        .repartition(num_partitions, "id_cliente", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(depth, start + {_BLOCK_SIZE - 1}))) AS place",
        )
        .select("id_cliente", "shelf", "place", "taste", "floor")
    )
    scored = lookup(candidate_ranks, top_products, ["shelf", "place"]).withColumn(
        "score", expr("taste * buyers")
    )
    return scored.filter("score >= floor").select("id_cliente", "id_produto", "score")
