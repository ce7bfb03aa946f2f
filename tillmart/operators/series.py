"""Ranges of values, and time series without gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from tillmart.sources.scratch import materialize


def span(rows: DataFrame, step: str) -> tuple[Column, Column]:
    """The least and the greatest value of ``step`` as constants, both null without rows. Runs one job."""
    sql_type = rows.schema[step].dataType
    first, last = rows.agg(
        F.min(step).cast("string"), F.max(step).cast("string")
    ).first()
    return lit(first).cast(sql_type), lit(last).cast(sql_type)


def build_range_filter(rows: DataFrame, key: str, ranges: int = 32) -> Column:
    """A filter that passes every whole number ``key`` of ``rows``, and that lets Parquet skip most others.

    It is made of at most ``ranges`` ranges, so that one stray id doesn't bring in all that lie between.
    """
    first, last = rows.agg(F.min(key), F.max(key)).first()
    if first is None:
        return lit(False)
    stretch = expr(f"{key} DIV {(last - first) // (ranges - 1) + 1}")
    found = rows.groupBy(stretch).agg(F.min(key), F.max(key)).collect()
    return expr(
        " OR ".join(f"({key} >= {low} AND {key} <= {high})" for _, low, high in found)
    )


def fill_gaps(totals: DataFrame, series: Sequence[str], step: str) -> DataFrame:
    """Give every series a row for each step from the first to the last step of any series.

    ``totals`` has one row per series and step, which is a date or a whole number. Its other columns are measures,
    and are 0 on the added rows. Each row fills the gap that follows it, so no calendar is joined, and a task holds
    at most one calendar's worth of a series.
    """
    totals = materialize(totals)
    first, last = span(totals, step)
    in_series = Window.partitionBy(*series).orderBy(step)
    reach = totals.select(
        "*",
        when(lag(step).over(in_series).isNull(), first)
        .otherwise(col(step))
        .alias("_from"),
        coalesce(lead(step).over(in_series) - 1, last).alias("_to"),
    )
    measures = [column for column in totals.columns if column not in (*series, step)]
    own_step = col("_step") == col(step)
    return reach.select("*", explode(sequence("_from", "_to")).alias("_step")).select(
        *series,
        col("_step").alias(step),
        *(
            when(own_step, col(measure)).otherwise(0).alias(measure)
            for measure in measures
        ),
    )
