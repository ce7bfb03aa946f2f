"""Compare approximate and exact aggregates on edge-case rows and on data that exceeds every sketch's capacity."""

from bisect import bisect_left, bisect_right
from math import ceil, floor

import numpy as np
import pytest

from tests.support import (
    customer,
    sort_rows,
    lines,
    order,
    product,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tillmart.expected import expected_sql
from tillmart.reports import queries

FACTS_SQL = f"({expected_sql('facts')})"


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    rng = np.random.default_rng(5)
    dim_size = 40_000
    num_orders = 90_000
    customer_keys = np.where(
        rng.random(num_orders) < 1 / 3, 0, rng.integers(dim_size, size=num_orders)
    )
    product_keys = np.where(
        rng.random(num_orders) < 0.5,
        rng.zipf(1.3, num_orders),
        rng.integers(dim_size, size=num_orders),
    )
    prices = rng.lognormal(3, 1.5, num_orders) - 2
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        cliente=[
            customer(n, segment="AB"[n % 2], region=["N", "S", None][n % 3])
            for n in range(dim_size)
        ],
        produto=[product(n, category="XY"[n % 2]) for n in range(dim_size)],
        pedido=[
            order(n, key, f"{2020 + (n % 10 == 0)}-{n % 11 + 1:02d}-15")
            for n, key in enumerate(customer_keys)
        ],
        pedido_item=lines(
            *(
                (n, product_keys[n] % dim_size, f"{prices[n]:.2f}")
                for n in range(num_orders)
            )
        ),
    )


@pytest.fixture(params=["odd_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.approx_distinct_buyers_cube, "exact_distinct_buyers"),
        (queries.approx_trailing_active_customers, "exact_trailing_customers"),
    ],
)
def test_distinct_counts_are_within_five_percent(spark, data_dir, query, statement):
    approx = collect_sorted_rows(query(spark, data_dir))
    exact = sort_rows(run_sql(data_dir, expected_sql(statement)).fetchall())
    assert [row[:-1] for row in approx] == [row[:-1] for row in exact]
    assert [row[-1] for row in approx] == pytest.approx(
        [row[-1] for row in exact], rel=0.05
    )


def test_percentiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    orders_sql = f"(SELECT segment, year, id_pedido, sum(sales) AS value FROM {FACTS_SQL} GROUP BY ALL)"
    groups = run_sql(
        data_dir,
        f"SELECT segment, year, list(value ORDER BY value) FROM {orders_sql} GROUP BY ALL",
    )
    actual = collect_sorted_rows(
        queries.approx_order_value_percentiles(spark, data_dir)
    )
    for row, (segment, year, values) in zip(
        actual, sort_rows(groups.fetchall()), strict=True
    ):
        assert row[:3] == (segment, year, len(values))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert max(min_rank, floor((quantile - 0.005) * len(values))) <= min(
                max_rank, ceil((quantile + 0.005) * len(values))
            )


def test_heavy_hitters_include_all_frequent_products_and_exclude_rare_ones(
    spark, data_dir
):
    counts_sql = f"SELECT year, product_id, count(*), sum(count(*)) OVER (PARTITION BY year) FROM {FACTS_SQL} GROUP BY 1, 2"
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.approx_best_selling_products(spark, data_dir)
        )
    }
    for year, product_id, exact_count, year_total in run_sql(
        data_dir, counts_sql
    ).fetchall():
        if estimate := estimates.pop((year, product_id), None):
            assert exact_count >= 0.001 * year_total
            assert estimate == (
                pytest.approx(exact_count, abs=0.001 * year_total),
                year_total,
            )
        else:
            assert exact_count < 0.002 * year_total
    assert not estimates
