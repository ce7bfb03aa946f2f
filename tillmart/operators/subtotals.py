"""SQL-standard ROLLUP and CUBE over totals that are pre-aggregated at the finest grain.

Spark duplicates every input row once per grouping set, so pass the small pre-aggregated result instead of raw facts.
Spark also returns no rows for empty input, whereas the standard returns a grand total row with null sums.

Both functions add ``level_code``, a bitmask with one bit per dimension (the last is least significant), set when the
dimension is aggregated out. It distinguishes a subtotal's null from a null in the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping_id, lit


def rollup(
    totals: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures for every prefix of ``dimensions``, including the grand total."""
    return _aggregate_subtotals(
        totals, dimensions, measures, lambda df: df.rollup(*dimensions)
    )


def cube(
    totals: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures for every subset of ``dimensions``."""
    return _aggregate_subtotals(
        totals, dimensions, measures, lambda df: df.cube(*dimensions)
    )


def _aggregate_subtotals(
    totals: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[str],
    group_fn: Callable[[DataFrame], GroupedData],
) -> DataFrame:
    # An all-null placeholder row guarantees a grand total row. Other groups containing only that row are filtered out.
    placeholder = totals.sparkSession.sql("SELECT false AS _real")
    padded_totals = totals.withColumn("_real", lit(True)).unionByName(
        placeholder, allowMissingColumns=True
    )
    column_types = dict(totals.dtypes)
    sum_exprs = [
        F.sum(measure).cast(column_types[measure]).alias(measure)
        for measure in measures
    ]
    return (
        group_fn(padded_totals)
        .agg(
            grouping_id().cast("int").alias("level_code"),
            *sum_exprs,
            F.max("_real").alias("_real"),
        )
        .filter(col("_real") | (col("level_code") == 2 ** len(dimensions) - 1))
        .drop("_real")
    )
