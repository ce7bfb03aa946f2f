"""Audits of the operational tables and of the mart loaded from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    last_day,
    month,
    regexp_replace,
    when,
    year,
)

from tillmart.functions.money import coalesce_zero, safe_divide, total, sum_or_zero
from tillmart.functions.text import ascii_lower, clean_key
from tillmart.operators.components import components_by_shared_attribute
from tillmart.operators.lookup import lookup
from tillmart.reports.sales import MartSales
from tillmart.sources.scratch import materialize
from tillmart.sources.store import Snapshot
from tillmart.sources.warehouse import OperationalTables


def find_hierarchy_conflicts(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Find locations and sub-categories with multiple parents, which split the subtotals of drill-down reports."""
    location_edges = _get_hierarchy_edges(
        customers, ("postal_code", "city"), ("state", "region"), ("state", "country")
    )
    edges = location_edges.union(
        _get_hierarchy_edges(products, ("sub_category", "category"))
    ).dropna()
    edge_counts = edges.groupBy(*edges.columns).agg(count("*").alias("member_count"))
    # Use a join because a window could be skewed: a placeholder postal code may map to any number of cities.
    child_stats = edge_counts.groupBy("hierarchy", "child_value").agg(
        count("*").alias("parents"), F.max("member_count").alias("most")
    )
    conflicts = lookup(
        edge_counts,
        child_stats.filter("parents > 1"),
        ["hierarchy", "child_value"],
        like=edges,
    )
    return conflicts.select(
        *edge_counts.columns, expr("member_count = most AS is_commonest")
    )


def _get_hierarchy_edges(df: DataFrame, *hierarchies: tuple[str, str]) -> DataFrame:
    stack_args = ", ".join(
        f"'{child}_{parent}', {child}, {parent}" for child, parent in hierarchies
    )
    return df.selectExpr(
        f"stack({len(hierarchies)}, {stack_args}) AS (hierarchy, child_value, parent_value)"
    )


def find_duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Group the accounts that belong to one person; ``group_id`` is the group's smallest ``customer_id``.

    Two accounts match if their IDs are equal ignoring non-alphanumeric characters, or if they share a postal code
    and their names differ only in whitespace. Matching is ASCII case-insensitive and transitive.
    """
    normalized_id = regexp_replace(ascii_lower("customer_id"), "[^a-z0-9]", "")
    name = clean_key(ascii_lower("customer_name"))
    postal_code = col("postal_code")
    match_keys = array(
        when(normalized_id != "", array(normalized_id)),
        when((name != "") & (postal_code != ""), array(name, postal_code)),
    )
    account_keys = customers.select(
        "customer_id", explode(match_keys).alias("trait")
    ).filter("trait IS NOT NULL")
    components = components_by_shared_attribute(account_keys, "customer_id", "trait")

    # Most accounts have no duplicate, so only the matched ones are counted and joined back.
    groups = materialize(
        lookup(components, components.groupBy("group").count(), "group")
    )
    return customers.join(groups, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(group, customer_id) AS group_id",
        "coalesce(count, 1) AS group_size",
    )


def month_completeness(
    orders: DataFrame, grace_days: tuple[int, ...] = (0, 7, 30)
) -> DataFrame:
    """Measure the ingestion lag of each month's orders, which shows how long to wait before reporting on a month.

    ``stored_within_n`` is the fraction ingested at most n days after month end, and ``days_to_complete`` is
    the maximum lag. Orders without ``created_at`` are counted as ``unstamped`` and excluded from both.
    """
    lag_days = datediff(col("created_at").cast("date"), last_day("order_date"))
    return orders.groupBy(
        year("order_date").alias("year"), month("order_date").alias("month")
    ).agg(
        count("*").alias("order_count"),
        count_if(lag_days.isNull()).alias("unstamped"),
        *(
            safe_divide(count_if(lag_days <= days), count(lag_days)).alias(
                f"stored_within_{days}"
            )
            for days in grace_days
        ),
        F.max(lag_days).alias("days_to_complete"),
    )


def reconcile(source: OperationalTables, mart: Snapshot) -> DataFrame:
    """Compare monthly line counts and sales between the source and the mart, counting dropped lines by reason.

    Each dropped line counts under the first matching reason: ``no_order`` (with a null month), ``no_customer`` or
    ``no_product``. If the mart is complete, these and ``mart_lines`` add up to ``source_lines``.
    """
    customer_keys = source.customers.selectExpr("id_cliente", "true AS has_customer")
    product_keys = source.products.selectExpr("id_produto", "true AS has_product")
    lines = source._replace(customers=customer_keys, products=product_keys).joined(
        "left"
    )
    drop_reasons = {
        "no_order": "order_date IS NULL",
        "no_customer": "order_date IS NOT NULL AND has_customer IS NULL",
        "no_product": "has_customer AND has_product IS NULL",
    }
    source_totals = lines.groupBy(
        year("order_date").alias("year"), month("order_date").alias("month")
    ).agg(
        count("*").alias("source_lines"),
        total("valor_total").alias("source_sales"),
        *(
            expr(f"count_if({condition}) AS {reason}")
            for reason, condition in drop_reasons.items()
        ),
    )
    facts = MartSales(mart).lines("year", "month", "sales")
    mart_totals = facts.groupBy("year", "month").agg(
        count("*").alias("mart_lines"), total("sales").alias("mart_sales")
    )

    # A union preserves months that appear only in the source or only in the mart.
    combined = source_totals.unionByName(mart_totals, allowMissingColumns=True)
    measures = (
        "source_lines",
        "source_sales",
        "mart_lines",
        "mart_sales",
        *drop_reasons,
    )
    return combined.groupBy("year", "month").agg(
        *(
            (
                sum_or_zero(name)
                if name.endswith("sales")
                else coalesce_zero(F.sum(name))
            ).alias(name)
            for name in measures
        )
    )
