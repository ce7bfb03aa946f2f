"""Tests for the shuffle cost and distinct order counts of the dashboard extracts."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tests.support import collect_sorted_rows, shuffled_columns
from tillmart.plans.mart import reload_mart
from tillmart.reports.extracts import (
    mart_flat_sales,
    refresh_dashboards,
    sales_by_date_role,
)
from tillmart.reports.standard import STANDARD_REPORTS, save_standard_reports
from tillmart.sources.store import Store
from tillmart.sources.warehouse import OperationalTables


@pytest.fixture(scope="module")
def mart(spark, odd_dir):
    return reload_mart(OperationalTables.at(spark, odd_dir), Store.scratch(spark))


def test_customer_and_product_joins_do_not_shuffle_date_attributes(mart, many_tasks):
    fact_shuffles = [
        columns
        for columns in shuffled_columns(mart_flat_sales(mart))
        if {"fact_id", "customer_sk"} <= columns
    ]
    assert len(fact_shuffles) == 2
    assert not any(
        columns & {"year", "ship_year", "ship_mode"} for columns in fact_shuffles
    )


def test_extract_reports_match_star_schema_reports(spark, mart, store):
    extract_reports = refresh_dashboards(mart, store)
    star_reports = save_standard_reports(mart, Store.scratch(spark))
    for name in STANDARD_REPORTS:
        assert collect_sorted_rows(extract_reports.read(name)) == collect_sorted_rows(
            star_reports.read(name)
        )


@pytest.mark.parametrize("categories", [3, 63, 70])
def test_distinct_order_counts_are_exact_without_shuffling_order_category_pairs(
    spark, categories
):
    flat_sales_df = spark.range(600).selectExpr(
        *(
            "string(nullif(id % 41, 0)) AS order_id",
            f"string(nullif(id % {categories}, 0)) AS category",
        ),
        *(
            "2024 AS order_year",
            "1 AS order_month",
            "2024 AS ship_year",
            "int(nullif(id % 2, 0)) AS ship_month",
        ),
        *("'North' AS region", "CAST(id AS decimal(14,2)) AS sales"),
    )
    result_df = sales_by_date_role(flat_sales_df)
    assert not any(
        {"order_id", "category"} <= columns for columns in shuffled_columns(result_df)
    )
    for role in ("order", "ship"):
        grouped = flat_sales_df.groupBy(
            f"{role}_year", f"{role}_month", "region", "category"
        )
        expected_df = grouped.agg(
            count("*"), count_distinct("order_id"), F.sum("sales")
        )
        assert collect_sorted_rows(
            result_df.filter(col("date_role") == role).drop("date_role")
        ) == collect_sorted_rows(expected_df)
