"""Management reports: subtotals by date, location, product and segment, category rankings and monthly change.

Output columns use the Portuguese names that report consumers expect, listed in :data:`LABELS`. Facts are aggregated
first, so every subtotal, window and sort here runs on a small set of totals.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    grouping,
    lag,
    lit,
    when,
)

from tillmart.functions.money import safe_divide, total
from tillmart.operators.subtotals import cube, rollup
from tillmart.reports.sales import MartSales, Sales, PreaggregatedSales
from tillmart.schema import TOTAL_TYPE, Table
from tillmart.session import run_concurrently
from tillmart.sources.store import Draft, Snapshot, Store

# Maps each column to its output name in the management reports.
LABELS = {
    "year": "ano",
    "quarter": "trimestre",
    "month": "mes",
    "region": "regiao",
    "state": "estado",
    "city": "cidade",
    "segment": "segmento",
    "category": "categoria",
    "sub_category": "subcategoria",
    "total_sales": "total_vendas",
}
SALES = LABELS["total_sales"]


def rollup_by_month(sales: Sales) -> DataFrame:
    """Return sales per month, per year (null ``mes``) and overall (null ``ano`` and ``mes``)."""
    return _sorted_subtotals(rollup, sales, "year", "month").drop("level_code")


def rollup_by_quarter_and_month(sales: Sales) -> DataFrame:
    """Return sales per month, quarter, year and overall."""
    return _sorted_subtotals(rollup, sales, "year", "quarter", "month").drop(
        "level_code"
    )


def region_segment_cube(sales: Sales) -> DataFrame:
    """Return sales per region and segment, per region, per segment and overall.

    Customers with a null region or segment produce rows that look like subtotals; use :func:`region_segment_levels`
    to distinguish them.
    """
    return region_segment_levels(sales).drop("level_code")


def region_segment_levels(sales: Sales) -> DataFrame:
    """Return the region and segment cube with a ``level_code`` bitmask of rolled-up columns (region 2, segment 1)."""
    return _sorted_subtotals(cube, sales, "region", "segment")


def place_ranking(sales: Sales) -> DataFrame:
    """Return sales per city (``nivel`` 3), state, region and overall (0), each ranked within its parent."""
    totals = _rollup_with_level(sales, "region", "state", "city")
    level = col("nivel")
    parent_window = Window.partitionBy(
        level, when(level > 1, col("regiao")), when(level > 2, col("estado"))
    )
    return totals.withColumn(
        "posicao", F.rank().over(parent_window.orderBy(desc(SALES)))
    )


def category_shares(sales: Sales) -> DataFrame:
    """Return sales per sub-category (``nivel`` 2), category and overall (0), each with its share of its parent."""
    totals = _rollup_with_level(sales, "category", "sub_category")
    level = col("nivel")
    parent_window = Window.partitionBy(level, when(level > 1, col("categoria")))
    return totals.withColumn(
        "participacao",
        when(level > 0, safe_divide(col(SALES), F.sum(SALES).over(parent_window))),
    )


def segment_shares(sales: Sales) -> DataFrame:
    """Return each segment's share of sales per category, and overall in rows where ``all_categories`` is true."""
    totals = _totals(sales, "category", "segment")
    subtotals = totals.groupingSets(
        [["categoria", "segmento"], ["segmento"]], "categoria", "segmento"
    ).agg(
        (grouping("categoria") == 1).alias("all_categories"), total(SALES).alias(SALES)
    )
    group_total = F.sum(SALES).over(Window.partitionBy("all_categories", "categoria"))
    share = safe_divide(col(SALES), group_total).alias("participacao")
    return subtotals.select("all_categories", "categoria", "segmento", SALES, share)


def categories_ranked_by_year(sales: Sales) -> DataFrame:
    """Rank categories by sales within each year. Ties share a rank and leave a gap: 1, 1, 3."""
    return _sort_nulls_last(
        _rank_categories(sales, "year", F.rank(), "rank_categoria_ano"),
        "ano",
        "rank_categoria_ano",
        "categoria",
    )


def leading_categories(sales: Sales) -> DataFrame:
    """Return the best-selling category of each year, including ties."""
    return (
        _rank_categories(sales, "year", F.rank(), "rank")
        .filter("rank = 1")
        .drop("rank")
    )


def categories_ranked_by_segment(sales: Sales, best: int | None = None) -> DataFrame:
    """Dense-rank categories by sales within each segment (1, 1, 2), keeping only ranks up to ``best`` if given."""
    rank_column = "dense_rank_categoria_segmento"
    ranked = _rank_categories(sales, "segment", dense_rank(), rank_column)
    return _sort_nulls_last(
        ranked if best is None else ranked.filter(col(rank_column) <= best),
        "segmento",
        rank_column,
        "categoria",
    )


def monthly_change(sales: Sales) -> DataFrame:
    """Return each month's sales, the sales of the previous month that has facts, and the difference."""
    # An unpartitioned window is safe here: there are at most twelve rows per year.
    prior_sales = lag(SALES).over(Window.orderBy("ano", "mes"))
    monthly_sales = _totals(sales, "year", "month").withColumn(
        "vendas_mes_anterior", prior_sales
    )
    change = (col(SALES) - col("vendas_mes_anterior")).cast(TOTAL_TYPE)
    return monthly_sales.withColumn("diferenca_vs_mes_anterior", change).orderBy(
        "ano", "mes"
    )


def extreme_months(sales: Sales) -> DataFrame:
    """Return the months with the largest sales increase (``rise``) and decrease (``fall``), including ties."""
    change = col("diferenca_vs_mes_anterior")
    changes = (
        monthly_change(sales)
        .filter(change != 0)
        .withColumn("kind", when(change > 0, "rise").otherwise("fall"))
    )
    rank = F.rank().over(Window.partitionBy("kind").orderBy(F.abs(change).desc()))
    return (
        changes.withColumn("rank", rank)
        .filter("rank = 1")
        .select("kind", "ano", "mes", SALES, change)
    )


def monthly_overview(sales: MartSales) -> DataFrame:
    """Return the line count, distinct order count and sales per month, region and category."""
    columns = ("year", "month", "region", "category")
    return (
        sales.lines(*columns, "dd_order_id", "sales")
        .groupBy(*columns)
        .agg(
            count("*").alias("line_count"),
            count_distinct("dd_order_id").alias("order_count"),
            total("sales").alias(SALES),
        )
        .withColumnsRenamed(LABELS)
    )


STANDARD_REPORTS: dict[str, Callable[[Sales], DataFrame]] = {
    "rollup": rollup_by_month,
    "cube": region_segment_cube,
    "rank": categories_ranked_by_year,
    "dense_rank": categories_ranked_by_segment,
    "lag": monthly_change,
}


def save_standard_reports(mart: Snapshot, output: Store) -> Snapshot:
    """Publish the five standard reports as separate tables, using a single pass over one version of the mart."""
    with output.transaction() as draft:
        write_standard_reports(draft, mart)
    return output.current()


def write_standard_reports(
    draft: Draft, mart: Snapshot, extract: Sales | None = None
) -> None:
    """Overwrite the five standard reports and record the mart version they were built from.

    Pass an ``extract`` of that version to avoid joining the facts to their dimensions again.
    """
    sales = PreaggregatedSales(
        extract or MartSales(mart), "year", "month", "region", "segment", "category"
    )
    run_concurrently(
        mart.spark,
        *(partial(_write_report, draft, name, sales) for name in STANDARD_REPORTS),
    )
    draft.marks["mart_version"] = mart.version


def _write_report(draft: Draft, name: str, sales: Sales) -> None:
    report_df = STANDARD_REPORTS[name](sales)
    draft.replace(Table.like(name, report_df), report_df)


def _totals(sales: Sales, *columns: str) -> DataFrame:
    return sales.totals(*columns).withColumnsRenamed(LABELS)


def _sort_nulls_last(df: DataFrame, *columns: str) -> DataFrame:
    """Sort ascending with nulls last, so each subtotal follows its detail rows."""
    return df.orderBy(*(asc_nulls_last(column) for column in columns))


def _sorted_subtotals(
    subtotal_fn: Callable[..., DataFrame], sales: Sales, *columns: str
) -> DataFrame:
    labels = [LABELS[column] for column in columns]
    return _sort_nulls_last(
        subtotal_fn(_totals(sales, *columns), labels, [SALES]), *labels, "level_code"
    )


def _rollup_with_level(sales: Sales, *columns: str) -> DataFrame:
    """Roll up sales by ``columns``, with ``nivel`` set to the number of columns each row is grouped by."""
    labels = [LABELS[column] for column in columns]
    level = lit(len(labels)) - bit_count("level_code")
    return rollup(_totals(sales, *columns), labels, [SALES]).select(
        level.alias("nivel"), *labels, SALES
    )


def _rank_categories(
    sales: Sales, partition_column: str, rank_expr: Column, name: str
) -> DataFrame:
    rank_window = Window.partitionBy(LABELS[partition_column]).orderBy(desc(SALES))
    return _totals(sales, partition_column, "category").withColumn(
        name, rank_expr.over(rank_window)
    )
