"""Test models against brute force where an exact result exists, and otherwise against baselines on holdout data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, year

from tests.support import (
    assert_same_rows,
    customer,
    make_dataframe,
    lines,
    order,
    product,
    collect_sorted_rows,
    run_sql,
)
from tillmart.expected import expected_sql
from tillmart.models import queries, recommendations
from tillmart.models.cross_selling import find_frequent_itemsets
from tillmart.models.customers import predict_repurchase
from tillmart.models.forecasts import category_forecast
from tillmart.models.shipping import predict_shipping_days
from tillmart.operators.lookup import lookup
from tillmart.reports.sales import OperationalSales
from tillmart.schema import CLIENTE, PEDIDO, PEDIDO_ITEM, PRODUTO
from tillmart.sources.scratch import materialize
from tillmart.sources.warehouse import OperationalTables

FACTS = f"({expected_sql('facts')})"


def test_frequent_itemsets_are_exactly_those_meeting_min_support(spark):
    rng = random.Random(6)
    sub_categories = ["a", "A", "a ", "", "é", "b", "b", None]
    order_products = [
        rng.choices(range(len(sub_categories) + 1), k=rng.randint(1, 9))
        for _ in range(200)
    ]
    baskets = [
        {sub_categories[n] for n in product_ids if n < len(sub_categories)} - {None}
        for product_ids in order_products
    ]
    counts = Counter(
        subset
        for items in baskets
        for n in range(6)
        for subset in combinations(sorted(items), n + 1)
    )
    non_empty_count = sum(map(bool, baskets))
    assert {9, 10} <= set(counts.values())

    itemsets_df = find_frequent_itemsets(
        make_dataframe(
            spark,
            PEDIDO_ITEM,
            lines(
                *(
                    (order_id, n, "1")
                    for order_id, product_ids in enumerate(order_products)
                    for n in product_ids
                )
            ),
        ),
        make_dataframe(
            spark,
            PRODUTO,
            [product(n, sub_category=name) for n, name in enumerate(sub_categories)],
        ),
    )
    expected = [
        (list(items), len(items), count, count / non_empty_count)
        for items, count in counts.items()
        if count >= 10
    ]
    assert_same_rows(collect_sorted_rows(itemsets_df), sorted(expected))


def test_clusters_are_compact_and_points_are_assigned_to_nearest_centroid(
    spark, larger_dir
):
    rows = np.array(
        [
            row[1:]
            for row in collect_sorted_rows(
                queries.customer_behaviour_clusters(spark, larger_dir)
            )
        ],
        dtype=float,
    )
    log_features = np.log1p(rows[:, :3].clip(0))
    labels = rows[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_repurchase_model_meets_auc_threshold(spark, larger_dir):
    rows = np.array(
        collect_sorted_rows(
            queries.customer_repurchase_model(spark, larger_dir),
            "ordered_again",
            "probability",
        )
    )
    positive_scores, negative_scores = (
        rows[rows[:, 0] == label, 1] for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.8
    assert rows[:, 1].min() >= 0 and rows[:, 1].max() <= 1


def test_repurchase_model_has_no_leakage_from_orders_after_cutoff(spark, sample_dir):
    tables = OperationalTables.at(spark, sample_dir)
    matched_orders_df = tables.orders.join(tables.customers, "id_cliente")
    max_order_date, min_customer_id = matched_orders_df.agg(
        F.max("order_date"), F.min("id_cliente")
    ).first()
    is_holdout = col("order_date") > max_order_date - timedelta(180)
    reassigned_df = tables.orders.withColumn(
        "id_cliente", when(is_holdout, min_customer_id).otherwise(col("id_cliente"))
    )
    predictions = (
        predict_repurchase(orders, tables.customers)
        for orders in (tables.orders, reassigned_df)
    )
    assert_same_rows(
        *(
            collect_sorted_rows(result, "customer_id", "probability")
            for result in predictions
        ),
        tolerance=1e-6,
    )


def test_ship_delay_model_beats_ship_mode_mean_baseline(spark, larger_dir):
    orders = run_sql(
        larger_dir,
        """SELECT order_id, ship_mode, year(order_date) AS year, ship_date - order_date AS days
           FROM pedido JOIN cliente USING (id_cliente) WHERE days >= 0""",
    ).df()
    holdout = orders[orders.year == orders.year.max()]
    train = orders[orders.year < orders.year.max()]
    baseline = holdout.ship_mode.map(train.groupby("ship_mode").days.mean()).fillna(
        train.days.mean()
    )
    predicted = dict(
        collect_sorted_rows(
            queries.ship_delay_model(spark, larger_dir), "order_id", "predicted_days"
        )
    )
    assert min(predicted.values()) >= 0
    assert (holdout.order_id.map(predicted) - holdout.days).abs().mean() <= 0.9 * (
        baseline - holdout.days
    ).abs().mean()


def test_ship_delay_model_has_no_leakage_from_holdout_ship_dates(spark, sample_dir):
    tables = OperationalTables.at(spark, sample_dir)
    is_train = (
        year("order_date") < tables.orders.agg(F.max("order_date")).first()[0].year
    )
    masked_df = tables.orders.withColumns(
        {name: when(is_train, col(name)) for name in ("ship_date", "created_at")}
    )
    predictions = (
        predict_shipping_days(orders, tables.customers)
        for orders in (tables.orders, masked_df)
    )
    assert_same_rows(
        *(
            collect_sorted_rows(result, "order_id", "predicted_days")
            for result in predictions
        ),
        tolerance=1e-6,
    )


def test_most_frequent_ship_mode_retains_month_effects_at_high_cardinality(spark):
    months, regions = range(1, 13), range(1, 6)
    # Use a full week of every month so that weekend and month effects are not confounded.
    days = [date(2022, month, day) for month in months for day in range(1, 8)] * 7
    order_specs = [
        ("Main", 1, day, 2 * day.month)
        for day in days + [date(2023, month, 1) for month in months]
    ]
    order_specs += [
        (f"R{mode}", customer_id, date(2022, month, 1), 1)
        for mode in range(70)
        for customer_id in regions
        for month in months
    ]
    orders = [
        order(
            order_id,
            customer_id,
            str(day),
            ship_date=str(day + timedelta(delay)),
            ship_mode=mode,
        )
        for order_id, (mode, customer_id, day, delay) in enumerate(order_specs)
    ]
    customers_df = make_dataframe(
        spark, CLIENTE, [customer(region, region=str(region)) for region in regions]
    )
    predictions = collect_sorted_rows(
        predict_shipping_days(make_dataframe(spark, PEDIDO, orders), customers_df),
        "actual_days",
        "predicted_days",
    )
    assert predictions == [
        (2 * month, pytest.approx(2 * month, abs=0.5)) for month in months
    ]


def test_forecast_beats_prior_year_mean_baseline(spark, larger_dir):
    baseline = run_sql(
        larger_dir,
        f"""SELECT category, sum(if(age BETWEEN 12 AND 23, sales, 0))::DOUBLE / 12
            FROM (SELECT *, date_diff('month', month_start, max(month_start) OVER ()) AS age FROM {FACTS})
            GROUP BY category""",
    )
    means = dict(baseline.fetchall())
    holdout_rows = (
        queries.monthly_sales_forecast(spark, larger_dir)
        .filter("phase = 'test'")
        .collect()
    )
    error = sum(
        abs(row.forecast_sales - float(row.actual_sales)) for row in holdout_rows
    )
    assert error <= 0.9 * sum(
        abs(means[row.category] - float(row.actual_sales)) for row in holdout_rows
    )


def test_forecast_backtest_has_no_leakage_from_holdout_months(spark, sample_dir):
    tables = OperationalTables.at(spark, sample_dir)
    latest_year = tables.orders.agg(F.max("order_date")).first()[0].year
    factors_df = tables.orders.selectExpr(
        "id_pedido", f"IF(year(order_date) = {latest_year}, 9, 1) AS factor"
    )
    scaled_lines_df = tables.lines.join(factors_df, "id_pedido").withColumn(
        "valor_total", expr("valor_total * factor")
    )
    forecasts = (
        category_forecast(OperationalSales(source))
        for source in (tables, tables._replace(lines=scaled_lines_df))
    )
    columns = ("category", "year", "month", "forecast_sales")
    assert_same_rows(
        *(
            collect_sorted_rows(result.filter("phase = 'test'"), *columns)
            for result in forecasts
        )
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.monthly_sales_forecast, "forecast_sales"),
        (queries.customer_repurchase_model, "probability"),
        (queries.ship_delay_model, "predicted_days"),
    ],
)
def test_predictions_are_finite_on_edge_case_data(spark, odd_dir, query, column):
    assert np.isfinite(
        np.array(collect_sorted_rows(query(spark, odd_dir), column), dtype=float)
    ).all()


class Purchases:
    """Products purchased by each customer before and after the recommendation cutoff date."""

    def __init__(self, data_dir: str):
        self.owned = defaultdict(set)
        self.later = defaultdict(set)
        purchases_sql = f"SELECT customer_id, product_id, order_date <= max(order_date) OVER () - 180 FROM {FACTS}"
        for customer_id, product_id, in_history in run_sql(
            data_dir, purchases_sql
        ).fetchall():
            (self.owned if in_history else self.later)[customer_id].add(product_id)
        self.buyers = Counter(
            product_id for products in self.owned.values() for product_id in products
        )

    def check(self, recommendation_rows: list[tuple]) -> None:
        by_customer = defaultdict(list)
        for customer_id, *row in recommendation_rows:
            by_customer[customer_id].append(row)
        for customer_id, purchased in self.owned.items():
            customer_rows, candidates = (
                by_customer.pop(customer_id, []),
                self.buyers.keys() - purchased,
            )
            ranks, products, scores, hits = (
                [row[index] for row in customer_rows] for index in range(4)
            )
            assert ranks == list(range(1, min(10, len(candidates)) + 1))
            assert len(candidates.intersection(products)) == len(products)
            assert scores == sorted(scores, reverse=True)
            assert hits == [
                product_id in self.later[customer_id] for product_id in products
            ]
        assert not by_customer


def test_recommendations_include_all_candidates_on_edge_case_data(
    spark, odd_dir, many_tasks
):
    Purchases(odd_dir).check(
        collect_sorted_rows(queries.product_recommendations(spark, odd_dir))
    )


def test_candidate_generation_spreads_hot_keys_across_partitions(
    spark, many_tasks, monkeypatch
):
    joined_dfs = []

    def spy_lookup(*args):
        joined_dfs.append(lookup(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(recommendations, "lookup", spy_lookup)
    history_df = spark.range(400).selectExpr(
        "id AS id_cliente", "id % 3 AS id_produto", "'Paper' AS sub_category"
    )
    # With one purchase and two recommendations, every customer looks up exactly the three ranks of a candidate list.
    recommendations._generate_candidates(history_df, offers=2, prior=2.0)
    assert len(joined_dfs) == 3
    for joined_df in joined_dfs:
        assignments = joined_df.selectExpr(
            "shelf", "spark_partition_id() AS task"
        ).collect()
        key_counts = Counter(row.shelf for row in assignments)
        assert (
            max(
                count / key_counts[key]
                for (key, _), count in Counter(assignments).items()
            )
            < 0.4
        )


def test_recommendations_scale_task_count_without_changing_results(
    spark, sample_dir, monkeypatch
):
    expected = collect_sorted_rows(queries.product_recommendations(spark, sample_dir))
    file_row_counts = []

    def spy_materialize(df):
        materialized_df = materialize(df)
        if "first_bought" in df.columns:
            file_row_counts.extend(
                count
                for _, count in materialized_df.groupBy("_metadata.file_path")
                .count()
                .collect()
            )
        return materialized_df

    monkeypatch.setattr(recommendations, "materialize", spy_materialize)
    monkeypatch.setattr(recommendations, "_ROWS_PER_TASK", 300)
    assert (
        collect_sorted_rows(queries.product_recommendations(spark, sample_dir))
        == expected
    )
    assert max(file_row_counts) <= 300 < sum(file_row_counts)


def test_recommendations_beat_popularity_baseline(spark, larger_dir):
    purchases = Purchases(larger_dir)
    recommendation_rows = collect_sorted_rows(
        queries.product_recommendations(spark, larger_dir)
    )
    purchases.check(recommendation_rows)
    popular_products = sorted(
        purchases.buyers,
        key=lambda product_id: (-purchases.buyers[product_id], product_id),
    )
    baseline_hits = sum(
        len(
            purchases.later[customer_id].intersection(
                [
                    product_id
                    for product_id in popular_products
                    if product_id not in purchased
                ][:10]
            )
        )
        for customer_id, purchased in purchases.owned.items()
    )
    assert sum(row[-1] for row in recommendation_rows) > baseline_hits
