"""Tests for mart surrogate keys, constraint checks, failure recovery and refreshes."""

import pytest

from tests.odd_tables import STAGED_ROWS
from tests.support import (
    Crash,
    crash,
    customer,
    lines,
    order,
    product,
    collect_sorted_rows,
    write_tables,
)
from tillmart.operators.constraints import ConstraintViolation, require_valid
from tillmart.operators.series import build_range_filter
from tillmart.plans import mart
from tillmart.plans.corrections import ORDER_DELETIONS, delete_orders
from tillmart.plans.normalize import normalize
from tillmart.plans.queries import fact_sales_load
from tillmart.quality.queries import mart_constraint_audit
from tillmart.quality.stored import reconcile
from tillmart.reports.extracts import (
    FLAT_SALES,
    SUMMARY_CUBE,
    refresh_dashboards,
    summary_cube,
)
from tillmart.reports.sales import MartSales, OperationalSales, open_sales
from tillmart.schema import DIMENSION_TABLES, FACT_SALES, STAR_TABLES
from tillmart.sources.store import Draft, Store
from tillmart.sources.warehouse import OperationalTables

COMPARED_COLUMNS = (
    "order_date",
    "ship_mode",
    "customer_id",
    "city",
    "product_id",
    "category",
    "sales",
)


@pytest.fixture(scope="module")
def source(spark, odd_dir) -> OperationalTables:
    return OperationalTables.at(spark, odd_dir)


@pytest.fixture(scope="module")
def first_load(spark, source):
    return mart.reload_mart(source, Store.scratch(spark))


@pytest.fixture
def loaded(store, first_load) -> Store:
    """Return a store containing the mart built from the edge-case tables."""
    with store.transaction() as draft:
        draft.adopt(first_load, *STAR_TABLES)
        draft.marks.update(first_load.marks)
    return store


def assert_mart_matches_source(snapshot, source: OperationalTables) -> None:
    assert collect_sorted_rows(
        MartSales(snapshot).lines(*COMPARED_COLUMNS)
    ) == collect_sorted_rows(OperationalSales(source).lines(*COMPARED_COLUMNS))
    require_valid(snapshot.read, STAR_TABLES)


def test_reload_replaces_all_rows_and_restarts_surrogate_keys_at_one(loaded, source):
    filtered_source = source._replace(
        customers=source.customers.filter("id_cliente > 1")
    )
    snapshot = mart.reload_mart(filtered_source, loaded)
    assert_mart_matches_source(snapshot, filtered_source)
    for table in STAR_TABLES:
        if table.types[table.key] == "bigint":
            keys = [
                key for (key,) in collect_sorted_rows(snapshot.read(table), table.key)
            ]
            assert keys == list(range(1, len(keys) + 1))


@pytest.mark.parametrize(
    "columns",
    [
        ("year", "month"),
        ("ship_mode",),
        ("region",),
        ("category", "month_number"),
        ("segment", "category"),
    ],
)
def test_mart_totals_match_operational_totals(
    spark, loaded, source, many_tasks, columns
):
    sales = open_sales(spark, loaded.root)
    assert isinstance(sales, MartSales)
    assert collect_sorted_rows(sales.totals(*columns)) == collect_sorted_rows(
        OperationalSales(source).totals(*columns)
    )


def test_year_filter_prunes_fact_partitions(first_load, source):
    year_df = MartSales(first_load, years=[2021]).lines("year", *COMPARED_COLUMNS)
    assert (
        collect_sorted_rows(year_df)
        == collect_sorted_rows(
            OperationalSales(source)
            .lines("year", *COMPARED_COLUMNS)
            .filter("year = 2021")
        )
        != []
    )
    assert len(first_load.folders[FACT_SALES.name]) > 1
    assert {
        path.split("/")[-2] for path in year_df.inputFiles() if FACT_SALES.name in path
    } == {"slice=2021"}
    assert collect_sorted_rows(MartSales(first_load, years=[1800]).lines("sales")) == []


def test_year_filter_applies_to_unpartitioned_facts(loaded, first_load):
    facts_df = first_load.read(FACT_SALES)
    loaded.save(FACT_SALES.name, facts_df)
    expected = collect_sorted_rows(
        facts_df.filter("order_date_sk BETWEEN 20210101 AND 20211231")
    )
    assert (
        collect_sorted_rows(loaded.current().read_slices(FACT_SALES, [2021]))
        == expected
    )


def test_interrupted_reload_is_not_published_and_can_be_retried_without_cleanup(
    loaded, source, monkeypatch
):
    before = loaded.current()
    filtered_source = source._replace(orders=source.orders.filter("id_pedido > 3"))
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(mart, "write_facts", crash)
        patch.setattr(Draft, "discard", lambda draft: None)
        mart.reload_mart(filtered_source, loaded)
    assert len(loaded.unused_folders()) == len(DIMENSION_TABLES)
    assert loaded.current().folders == before.folders
    assert_mart_matches_source(
        mart.reload_mart(filtered_source, loaded), filtered_source
    )


def test_load_with_constraint_violation_is_not_published(loaded, source):
    source_with_duplicates = source._replace(
        customers=source.customers.replace("C5", "C1", "customer_id")
    )
    with pytest.raises(
        ConstraintViolation, match="dim_customer.customer_id: 1 fail unique"
    ):
        mart.reload_mart(source_with_duplicates, loaded)
    assert loaded.versions() == [1]


def test_reconciliation_detects_stale_mart(first_load, source):
    source_after_delete = source._replace(lines=source.lines.filter("id_pedido != 1"))
    mismatches_df = reconcile(source_after_delete, first_load).filter(
        "source_lines != mart_lines + no_order + no_customer + no_product"
    )
    assert collect_sorted_rows(
        mismatches_df, "year", "month", "source_lines", "mart_lines"
    ) == [(2021, 12, 0, 3)]


def test_star_schema_satisfies_all_33_constraints_on_edge_case_data(spark, odd_dir):
    assert (
        collect_sorted_rows(mart_constraint_audit(spark, odd_dir), "violations")
        == [(0,)] * 33
    )


def test_duplicate_business_key_is_reported_and_fails_fact_load(spark, tmp_path):
    duplicate_customers = [customer(1), customer(2, customer_id="C1")]
    orders = [order(1, 1, "2024-01-01")]
    data_dir = write_tables(
        tmp_path,
        cliente=duplicate_customers,
        produto=[product(1)],
        pedido=orders,
        pedido_item=lines((1, 1, "10")),
    )
    violations_df = mart_constraint_audit(spark, data_dir).filter("violations > 0")
    assert collect_sorted_rows(violations_df) == [
        ("dim_customer", "unique", "customer_id", 1)
    ]
    with pytest.raises(ConstraintViolation, match="dim_customer.customer_id"):
        fact_sales_load(spark, data_dir)


def test_dashboard_extracts_match_mart_reports(first_load, source, store):
    snapshot = refresh_dashboards(first_load, store)
    grand_total = collect_sorted_rows(
        snapshot.read("rollup").filter("ano IS NULL"), "total_vendas"
    )
    assert (
        collect_sorted_rows(snapshot.read(FLAT_SALES).groupBy().sum("sales"))
        == grand_total
    )
    assert collect_sorted_rows(snapshot.read(SUMMARY_CUBE)) == collect_sorted_rows(
        summary_cube(OperationalSales(source))
    )


def test_range_filter_is_not_widened_by_outlier_id(spark):
    ids_df = spark.range(9990, 10_000).union(spark.range(7, 8))
    assert collect_sorted_rows(
        spark.range(20_000).filter(build_range_filter(ids_df, "id"))
    ) == collect_sorted_rows(ids_df)
