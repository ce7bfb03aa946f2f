"""Small aggregate tables, updated incrementally from a stream of staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, month, when, year
from pyspark.sql.streaming import StreamingQuery

from tillmart.functions.money import sum_or_zero
from tillmart.functions.text import clean_columns
from tillmart.schema import TOTAL_TYPE, Table
from tillmart.sources.store import Draft, Store
from tillmart.streaming.sinks import start_transactional_stream

_MEASURES = {"line_count": "bigint", "total_sales": TOTAL_TYPE}

MONTHLY_SALES = Table(
    "monthly_sales",
    {
        "year": "int",
        "month": "int",
        "category": "string",
        **_MEASURES,
        "late_lines": "bigint",
        "late_sales": TOTAL_TYPE,
    },
)
REGION_SEGMENT_SALES = Table(
    "region_segment_sales",
    {"is_known": "boolean", "region": "string", "segment": "string", **_MEASURES},
)


def maintain_monthly_sales(
    staged: DataFrame, store: Store, late_after_days: int = 90, every: str | None = None
) -> StreamingQuery:
    """Maintain :data:`MONTHLY_SALES` per category. Late rows update their order month and are also counted as late."""
    is_late = datediff("load_date", "order_date") > late_after_days
    totals = (
        staged.filter("order_date IS NOT NULL")
        .groupBy(
            year("order_date").alias("year"),
            month("order_date").alias("month"),
            *clean_columns("category"),
        )
        .agg(
            count("*").alias("line_count"),
            sum_or_zero("sales").alias("total_sales"),
            count_if(is_late).alias("late_lines"),
            sum_or_zero(when(is_late, col("sales"))).alias("late_sales"),
        )
    )

    def overwrite_totals(draft: Draft, batch_df: DataFrame) -> None:
        draft.replace(MONTHLY_SALES, batch_df)

    store.create(MONTHLY_SALES)
    return start_transactional_stream(
        totals,
        store,
        MONTHLY_SALES.name,
        overwrite_totals,
        every,
        output_mode="complete",
    )


def maintain_region_segment_sales(
    staged: DataFrame, customers: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain :data:`REGION_SEGMENT_SALES` by joining to ``customers``; ``is_known`` is false for unmatched rows.

    Each micro-batch is pre-aggregated by customer before the join, so a skewed customer key is looked up only once.
    A direct stream-static join wouldn't allow this.
    """
    customer_lookup = customers.selectExpr(
        "customer_id", "true AS is_known", "region", "segment"
    )

    def sum_measures(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero("total_sales").alias("total_sales"),
        )

    def update_totals(draft: Draft, batch_df: DataFrame) -> None:
        enriched = (
            sum_measures(batch_df, "customer_id")
            .join(customer_lookup, "customer_id", "left")
            .fillna({"is_known": False})
        )
        combined = enriched.drop("customer_id").unionByName(
            draft.read(REGION_SEGMENT_SALES)
        )
        draft.replace(
            REGION_SEGMENT_SALES,
            sum_measures(combined, "is_known", "region", "segment"),
        )

    store.create(REGION_SEGMENT_SALES)
    lines = staged.select(
        *clean_columns("customer_id"),
        lit(1).alias("line_count"),
        col("sales").alias("total_sales"),
    )
    return start_transactional_stream(
        lines, store, REGION_SEGMENT_SALES.name, update_totals, every
    )
