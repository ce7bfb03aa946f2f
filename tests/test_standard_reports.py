"""Tests for the standard management reports, including row order, on a small hand-checkable dataset."""

import re

import pytest

from tests.support import customer, lines, order, product, write_tables
from tillmart.reports import standard
from tillmart.reports.sales import OperationalSales


@pytest.fixture(scope="module")
def sales(spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("sales"),
        cliente=[
            customer(1, region="North", segment="Home"),
            customer(2, segment="Home"),
            customer(3, region="East"),
        ],
        produto=[product(1, category="A"), product(2, category="B"), product(3)],
        pedido=[
            order(1, 1, "2021-12-31"),
            order(2, 2, "2022-01-05"),
            order(3, 3, "2022-03-05"),
        ],
        pedido_item=lines(
            (1, 1, "10"), (1, 2, "10"), (1, 3, "5"), (2, 3, "1"), (3, 2, "30")
        ),
    )
    return OperationalSales.at(spark, folder)


def test_rollup_sorts_subtotals_after_detail_rows(sales):
    assert standard.rollup_by_month(sales).collect() == [
        *((2021, 12, 25), (2021, None, 25)),
        *((2022, 1, 1), (2022, 3, 30), (2022, None, 31)),
        (None, None, 56),
    ]


def test_cube_keeps_null_groups_separate_from_subtotals(sales):
    assert standard.region_segment_cube(sales).collect() == [
        *(("East", None, 30), ("East", None, 30)),
        *(("North", "Home", 25), ("North", None, 25)),
        *((None, "Home", 1), (None, "Home", 26)),
        *((None, None, 1), (None, None, 30), (None, None, 56)),
    ]


def test_yearly_ranking_leaves_gaps_after_ties(sales):
    assert standard.categories_ranked_by_year(sales).collect() == [
        *((2021, "A", 10, 1), (2021, "B", 10, 1), (2021, None, 5, 3)),
        *((2022, "B", 30, 1), (2022, None, 1, 2)),
    ]


def test_segment_ranking_uses_dense_rank(sales):
    home_rows = [("Home", "A", 10, 1), ("Home", "B", 10, 1), ("Home", None, 6, 2)]
    assert standard.categories_ranked_by_segment(sales).collect() == [
        *home_rows,
        (None, "B", 30, 1),
    ]
    assert standard.categories_ranked_by_segment(sales, best=1).collect() == [
        *home_rows[:2],
        (None, "B", 30, 1),
    ]


def test_monthly_change_skips_months_without_sales(sales):
    expected = [(2021, 12, 25, None, None), (2022, 1, 1, 25, -24), (2022, 3, 30, 1, 29)]
    assert standard.monthly_change(sales).collect() == expected
    assert sorted(standard.extreme_months(sales).collect()) == [
        ("fall", 2022, 1, 1, -24),
        ("rise", 2022, 3, 30, 29),
    ]


@pytest.mark.parametrize("report", standard.STANDARD_REPORTS)
def test_large_table_plans_avoid_broadcasts_and_prune_columns(
    sales, many_tasks, capsys, report
):
    standard.STANDARD_REPORTS[report](sales).explain("formatted")
    plan = capsys.readouterr().out
    read_cols = {
        column
        for schema in re.findall("ReadSchema: (.*)", plan)
        for column in re.findall(r"(\w+):", schema)
    }
    group_cols = {"order_date", "region", "segment", "category"}
    assert "Broadcast" not in plan
    assert read_cols - group_cols == {
        "id_cliente",
        "id_produto",
        "id_pedido",
        "valor_total",
    }
    assert len(read_cols & group_cols) <= 2
