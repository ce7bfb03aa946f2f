"""Test basket counts, centrality and connected components against brute-force implementations."""

import random
from collections import Counter
from itertools import chain, combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.odd_tables import LINES, PRODUCTS
from tests.support import assert_same_rows, collect_sorted_rows, shuffled_columns
from tillmart.models.queries import product_copurchase_rank
from tillmart.operators import pooling
from tillmart.operators.baskets import Baskets
from tillmart.operators.centrality import page_rank
from tillmart.operators.components import components_by_shared_attribute
from tillmart.operators.lookup import repeated_lookup
from tillmart.sources.scratch import IterationCheckpointer

_RNG = random.Random(3)

# Two baskets containing most items, many small baskets, an isolated pair and an isolated item.
ITEM_SETS = [
    set(_RNG.sample(range(60), size))
    for size in (55, 40, *_RNG.choices(range(1, 9), k=120))
]
ITEM_SETS += [{70, 71}, {80}]


def count_item_pairs(baskets: list[set]) -> Counter:
    return Counter(pair for items in baskets for pair in combinations(sorted(items), 2))


def reference_page_rank(baskets: list[set]) -> dict:
    pair_counts = count_item_pairs(baskets)
    items = sorted(set(chain(*pair_counts)))
    weights = np.array(
        [[pair_counts[a, b] + pair_counts[b, a] for b in items] for a in items]
    )
    coefficients = np.eye(len(items)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            items, np.linalg.solve(coefficients, np.full(len(items), 0.15 / len(items)))
        )
    )


def make_baskets(spark, **size_options) -> Baskets:
    rows = [(basket, item) for basket, items in enumerate(ITEM_SETS) for item in items]
    return Baskets(
        spark.createDataFrame(rows + rows[:50], "trip bigint, thing bigint"),
        "trip",
        "thing",
        **size_options,
    )


@pytest.mark.parametrize(
    "giant_size",
    [1000, 30, 2],
    ids=["no giants", "two giants", "more giants than bits"],
)
def test_pair_and_partner_counts_are_exact_for_any_large_basket_threshold(
    spark, many_tasks, giant_size
):
    baskets = make_baskets(spark, giant_size=giant_size, tile_size=6)
    pair_counts = count_item_pairs(ITEM_SETS)
    for min_count in (1, 3):
        expected = sorted(
            (*pair, count) for pair, count in pair_counts.items() if count >= min_count
        )
        assert collect_sorted_rows(baskets.pair_counts(min_count)) == expected
    assert collect_sorted_rows(baskets.partner_counts()) == sorted(
        Counter(chain(*pair_counts)).items()
    )


def test_billion_pair_basket_is_counted_without_enumerating_pairs(spark):
    large_basket_df = spark.range(50_000).selectExpr("0L AS basket", "id AS item")
    small_baskets_df = spark.range(4).selectExpr("1 + id DIV 2", "id % 2")
    baskets = Baskets(large_basket_df.union(small_baskets_df), "basket", "item")
    assert collect_sorted_rows(baskets.pair_counts(3)) == [(0, 1, 3)]
    assert collect_sorted_rows(
        baskets.partner_counts().groupBy("partners").count()
    ) == [(49_999, 50_000)]


def test_page_rank_matches_linear_system_solution(spark):
    assert_same_rows(
        collect_sorted_rows(page_rank(make_baskets(spark))),
        sorted(reference_page_rank(ITEM_SETS).items()),
        tolerance=1e-8,
    )


def test_page_rank_iteration_does_not_shuffle_baskets(spark, monkeypatch):
    shuffles = []
    original_materialize = IterationCheckpointer.materialize

    def spy_materialize(checkpointer, df):
        shuffles.extend(shuffled_columns(df))
        return original_materialize(checkpointer, df)

    monkeypatch.setattr(IterationCheckpointer, "materialize", spy_materialize)
    page_rank(
        Baskets(
            spark.range(8).selectExpr("id DIV 2 AS trip", "id % 4 AS thing"),
            "trip",
            "thing",
        )
    )
    assert shuffles and not any("basket" in columns for columns in shuffles)


@pytest.mark.parametrize(
    "largest_packed", [100, 30, 0], ids=["all packed", "two joined", "all joined"]
)
def test_pooling_sums_basket_totals_per_item_for_any_basket_size(
    spark, monkeypatch, largest_packed
):
    monkeypatch.setattr(pooling, "_LARGEST_PACKED", largest_packed)
    monkeypatch.setattr(pooling, "_BLOCK_MEMBERS", 100)
    rows = [
        (basket, str(item), len(items))
        for basket, items in enumerate(ITEM_SETS)
        for item in items
    ]
    basket_items_df = spark.createDataFrame(rows, "basket int, item string, size int")
    expected = sorted(
        (str(item), sum(sum(items) for items in ITEM_SETS if item in items))
        for item in set(chain(*ITEM_SETS))
    )
    with pooling.pooling(basket_items_df) as pool:
        assert (
            collect_sorted_rows(
                pool(
                    basket_items_df.selectExpr(
                        "item", "double(item) AS sent"
                    ).distinct()
                )
            )
            == expected
        )


@pytest.mark.parametrize(
    "item", ["id", "IF(id % 2 = 0, 0, id)"], ids=["even", "one hot item"]
)
def test_repeated_lookup_shuffles_only_the_lookup_table(spark, many_tasks, item):
    df = spark.range(400).selectExpr("id AS basket", f"{item} AS item")
    lookup_df = spark.range(400).selectExpr("id AS item", "-id AS sent")
    with repeated_lookup(df, "item") as join_lookup:
        joined_df = join_lookup(lookup_df)
        assert (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("ENSURE_REQUIREMENTS")
            == 1
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "item")
        )
        assert (
            max(
                count
                for _, count in collect_sorted_rows(
                    joined_df.groupBy(spark_partition_id()).count()
                )
            )
            < 150
        )


def test_checkpointer_retains_only_latest_iteration_files(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.materialize(spark.range(3))
    files = [Path(urlparse(uri).path) for uri in first_df.inputFiles()]
    assert files and all(file.exists() for file in files)
    assert collect_sorted_rows(
        checkpointer.materialize(first_df.selectExpr("id + 1 AS id"))
    ) == [(1,), (2,), (3,)]
    assert not any(file.exists() for file in files)


def test_copurchase_rank_matches_reference_on_edge_case_data(
    spark, odd_dir, many_tasks
):
    product_ids = {row["id_produto"]: row["product_id"] for row in PRODUCTS}
    products_by_order = {}
    for line in LINES:
        if line["id_produto"] in product_ids:
            products_by_order.setdefault(line["id_pedido"], set()).add(
                product_ids[line["id_produto"]]
            )
    baskets = list(products_by_order.values())
    degrees = Counter(chain(*count_item_pairs(baskets)))
    expected = [
        (product_id, degrees[product_id], score)
        for product_id, score in reference_page_rank(baskets).items()
    ]
    assert_same_rows(
        collect_sorted_rows(product_copurchase_rank(spark, odd_dir)),
        expected,
        tolerance=1e-8,
    )


def test_connected_components_handle_long_chains_and_high_degree_attributes(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(400), 400)
    chain_nodes = nodes[:100]
    clique_nodes = nodes[100:250]
    other_nodes = nodes[250:]
    edges = [
        (node, position + offset)
        for position, node in enumerate(chain_nodes)
        for offset in (0, 1)
    ]
    edges += [(node, 500) for node in clique_nodes]
    edges += [(node, rng.randrange(1000, 1400)) for node in other_nodes * 2]

    components = {node: {node} for node in nodes}
    for (left, left_attribute), (right, right_attribute) in combinations(edges, 2):
        if (
            left_attribute == right_attribute
            and components[left] is not components[right]
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))

    result_df = components_by_shared_attribute(
        spark.createDataFrame(edges, "member int, trait int"), "member", "trait"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )
