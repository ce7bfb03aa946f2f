"""Tests for diffing two published mart versions."""

import pytest

from tests.support import (
    customer,
    make_dataframe,
    lines,
    order,
    product,
    collect_sorted_rows,
    shuffled_columns,
)
from tillmart.plans.mart import reload_mart
from tillmart.plans.versions import mart_differences
from tillmart.schema import OPERATIONAL_TABLES
from tillmart.sources.store import Store
from tillmart.sources.warehouse import OperationalTables


@pytest.fixture(scope="module")
def marts(spark):
    """Build two marts in which two products swap surrogate keys and a new product reuses the key of a removed one."""

    def build_mart(product_ids: list[int]):
        items = lines(
            *((1, 1, str(price)) for price in range(20)),
            (1, product_ids[2], "5"),
            (2, 1, "7"),
            (2, 2, "8")
        )
        orders = [order(1, 1, "2024-01-01"), order(2, 1, "2024-01-01", ship_mode="Air")]
        tables = zip(
            OPERATIONAL_TABLES,
            ([customer(1)], list(map(product, product_ids)), orders, items),
        )
        return reload_mart(
            OperationalTables(*(make_dataframe(spark, *table) for table in tables)),
            Store.scratch(spark),
        )

    return build_mart([1, 2, 3]), build_mart([2, 1, 4])


def test_fact_diff_uses_business_keys_without_shuffling_them(marts, many_tasks):
    diff_df = mart_differences(*marts)
    fact_shuffles = [
        columns for columns in shuffled_columns(diff_df) if "dd_order_id" in columns
    ]
    assert fact_shuffles and not any(
        columns & {"customer_id", "product_id"} for columns in fact_shuffles
    )
    assert collect_sorted_rows(diff_df) == [
        ("dim_product", "P3", "removed", 1, 0, None, None),
        ("dim_product", "P4", "added", 0, 1, None, None),
        ("fact_sales", "O1", "changed", 21, 21, 195, 195),
    ]
