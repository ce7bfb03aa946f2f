"""Running totals over groups of any size.

A window function sorts each group in one task, which is a bottleneck when a group holds much or all of the table.
Instead, rows are range-partitioned into evenly sized slices and the window is computed within each slice. A slice
that starts partway through a group then adds that group's totals from earlier slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tillmart.sources.scratch import materialize


def add_running_totals(
    df: DataFrame,
    *,
    group_by: Sequence[str] = (),
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    previous: str | None = None,
) -> DataFrame:
    """Add running totals and an optional lag column per group, in ascending ``order_by`` order.

    ``sums`` maps each new column to a non-null expression to sum through the current row; ``F.lit(1)`` gives row
    numbers. ``previous`` names a new column holding the previous row's first ``order_by`` value. ``order_by`` must
    uniquely identify the rows within a group.
    """
    lag_columns = {previous: order_by[0]} if previous else {}
    sliced = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    slice_window = Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_totals = sliced.select(
        "*",
        *(
            F.sum(value).over(running_window).alias(name)
            for name, value in sums.items()
        ),
        *(
            lag(column).over(slice_window).alias(name)
            for name, column in lag_columns.items()
        ),
    )

    # Safe to broadcast: only one group can cross each boundary, so there is at most one carry-over row per slice.
    carryover = broadcast(_carried(sliced, group_by, sums, lag_columns))
    join_condition = [
        col(column).eqNullSafe(col(f"_carried.{column}"))
        for column in ("_slice", *group_by)
    ]
    return local_totals.join(carryover, join_condition, "left").select(
        *df.columns,
        *(
            (col(name) + coalesce(f"_carried.{name}", lit(0))).alias(name)
            for name in sums
        ),
        *(coalesce(name, f"_carried.{name}").alias(name) for name in lag_columns),
    )


def _carried(
    sliced: DataFrame,
    group_by: Sequence[str],
    sums: Mapping[str, Column],
    lag_columns: Mapping[str, str],
) -> DataFrame:
    """For each slice that continues a group, return the totals and last values from that group's earlier slices."""
    slice_totals = sliced.groupBy("_slice", *group_by).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.max(column).alias(name) for name, column in lag_columns.items()),
    )
    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = struct(
        "_slice",
        *group_by,
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(lag(name).over(group_window).alias(name) for name in lag_columns),
    )
    return (
        slice_totals.select(
            carryover.alias("_carried"), row_number().over(group_window).alias("_piece")
        )
        .filter("_piece > 1")
        .select("_carried")
    )
