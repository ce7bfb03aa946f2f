"""PageRank on the item co-occurrence graph, where two items have one edge for every basket they share.

Edges are never materialized. An item's incoming contribution is the sum of all member contributions across its
baskets, minus its own. This takes two passes over the basket members regardless of basket size.

The graph is undirected, so the scores solve a symmetric linear system. The Chronopoulos and Gear (1989) variant of
conjugate gradients needs one reduction per iteration and converges in far fewer iterations than power iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit

from tillmart.operators.baskets import Baskets
from tillmart.operators.pooling import Pool, pooling
from tillmart.sources.scratch import IterationCheckpointer, materialize

_MAX_ITERATIONS = 200


def page_rank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return the PageRank ``score`` of every ``item`` that shares a basket. Scores sum to 1.

    Converges when every item's residual, relative to its score, is within ``tolerance``.
    """
    members = baskets.members.filter("size > 1")
    items = members.groupBy("item").agg(
        F.sum(col("size") - 1).alias("weight"), count("*").alias("baskets")
    )
    with pooling(members) as pool:
        return _solve(materialize(items), pool, damping, tolerance)


def _solve(items: DataFrame, pool: Pool, damping: float, tolerance: float) -> DataFrame:
    item_count, mean_weight = items.agg(
        count("*"), coalesce(avg("weight"), lit(1.0))
    ).first()

    # x is the score per unit of edge weight, scaled so that the right-hand side is 1. r is the residual, p is the
    # search direction, and kr and kp are the system matrix applied to r / weight and to p. Initial scores are
    # proportional to the weights, which removes the slowest-converging error component.
    initial_exprs = (
        f"{1 / (1 - damping) / mean_weight!r}D AS x",
        f"1 - weight / {mean_weight!r}D AS r",
    )
    state = items.selectExpr("*", *initial_exprs, "0D AS p", "0D AS kp")
    checkpointer = IterationCheckpointer()
    alpha = None
    norm = None
    for _ in range(_MAX_ITERATIONS):
        state = checkpointer.materialize(
            _with_matrix_vector_product(state, pool, damping)
        )
        agg_exprs = (
            "sum(r * r / weight)",
            "sum(kr * r / weight)",
            f"count_if(abs(r) > {tolerance} * x * weight)",
        )
        new_norm, curvature, unconverged_count = state.selectExpr(*agg_exprs).first()
        if not unconverged_count:
            return state.select(
                "item",
                (expr("x * weight") * ((1 - damping) / max(item_count, 1))).alias(
                    "score"
                ),
            )
        beta = new_norm / norm if norm else 0.0
        alpha = new_norm / (curvature - (beta * new_norm / alpha if alpha else 0.0))
        norm = new_norm
        p = f"(r / weight + {beta!r}D * p)"
        kp = f"(kr + {beta!r}D * kp)"
        update_exprs = (
            f"x + {alpha!r}D * {p} AS x",
            f"r - {alpha!r}D * {kp} AS r",
            f"{p} AS p",
            f"{kp} AS kp",
        )
        state = state.selectExpr("item", "weight", "baskets", *update_exprs)
    raise ArithmeticError(f"the scores did not settle in {_MAX_ITERATIONS} steps")


def _with_matrix_vector_product(
    state: DataFrame, pool: Pool, damping: float
) -> DataFrame:
    """Add ``kr``: the item's own ``r`` minus the damped sum of ``r / weight`` over its edges."""
    received = pool(state.selectExpr("item", "r / weight AS sent"))
    neighbour_sum = "received - baskets * r / weight"
    return state.join(received, "item").selectExpr(
        *state.columns, f"r - {damping!r}D * ({neighbour_sum}) AS kr"
    )
