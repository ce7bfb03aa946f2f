"""Exact quantiles for datasets of any size."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

from tillmart.operators.running import add_running_totals


def compute_quantile_bounds(
    df: DataFrame, measures: Mapping[str, Column], num_bins: int
) -> dict[str, list[Any]]:
    """Return, per measure, the smallest values whose cumulative share of rows reaches 1/num_bins, 2/num_bins, etc.

    The measures must share a type and have no nulls. Empty input gives empty lists. Cumulative counts are computed
    across the cluster, whereas Spark's ``percentile`` would gather all distinct values in one task.
    """
    row_count = df.count()
    values = df.select(*(value.alias(name) for name, value in measures.items()))
    histogram = (
        values.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    cumulative = add_running_totals(
        histogram,
        group_by=["measure"],
        order_by=["value"],
        sums={"up_to": col("count")},
    )
    bounds = [
        expr(f"min(IF(up_to * {num_bins} >= {i * row_count}, value, NULL))")
        for i in range(1, num_bins)
    ]
    bounds_by_measure = dict(
        cumulative.groupBy("measure").agg(array(*bounds)).collect()
    )
    return {name: bounds_by_measure.get(name, []) for name in measures}
