"""Connected components of an undirected graph.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Paths shrink by a constant factor with every pair of steps, and the number of edges never grows.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillmart.operators.lookup import lookup
from tillmart.sources.scratch import materialize


def components_by_shared_attribute(
    df: DataFrame, node: str, attribute: str
) -> DataFrame:
    """Label each ``node`` that shares an ``attribute`` value with its ``group``, the smallest node in its component.

    Nodes with the same value are linked to the smallest of them rather than pairwise, so the number of edges stays
    linear even for common values.
    """
    shared = (
        df.groupBy(attribute)
        .agg(F.min(node).alias("low"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    links = (
        lookup(df, shared, attribute)
        .select(col(node).alias("high"), "low")
        .filter("high > low")
    )
    return connected_components(links, node)


def connected_components(links: DataFrame, node: str) -> DataFrame:
    """Label each ``node`` in ``links`` with its component ID, ``group``. Every edge must have ``high`` > ``low``."""
    links = materialize(links.select("high", "low").distinct())
    steps = cycle((_large_star, _small_star))
    while not _is_star_forest(links):
        links = materialize(next(steps)(links).distinct())
    roots = links.selectExpr("low AS high", "low").distinct()
    return links.union(roots).toDF(node, "group")


def _min_neighbours(links: DataFrame, node: str) -> DataFrame:
    return links.groupBy("high").agg(F.min("low")).toDF(node, "least")


def _large_star(links: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's smallest lower neighbour, if it has one."""
    joined = lookup(links, _min_neighbours(links, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    joined = lookup(links, _min_neighbours(links, "high"), "high")
    return joined.selectExpr("IF(low = least, high, low) AS high", "least AS low")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    nodes = links.selectExpr("stack(2, high, true, low, false) AS (node, links_down)")
    unconverged = (
        nodes.groupBy("node")
        .agg(expr("bool_or(links_down) AND count(*) > 1 AS tangled"))
        .filter("tangled")
    )
    return unconverged.isEmpty()
