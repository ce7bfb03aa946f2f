"""End-to-end CLI tests of the warehouse lifecycle, using synthetic sales data."""

import pytest

from tests.support import collect_sorted_rows, write_exports
from tillmart.cli import main

HEADER = "Order ID,Order Date,Ship Date,Customer ID,Region,Product ID,Category,Sales"


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_initial_import_to_corrected_report(
    spark, tmp_path, warehouse, run
):
    root = tmp_path / "warehouse"

    def write_csv(name: str, *records: str) -> str:
        return write_exports(tmp_path / name, {f"{name}.csv": [HEADER, *records]})

    def run_and_collect(output_name: str, *args) -> list[tuple]:
        run(*args, "--output", tmp_path / output_name)
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / output_name)))

    first_batch = write_csv(
        "first",
        "O1,13/1/2025,,C1,North,P1,Light,10",
        "O2,1/2/2025,,C2,South,P1,Light,20",
    )
    assert "accepted" in run("check-csv", first_batch)
    assert run_and_collect(
        "overview", "run-all", root, first_batch, "--dates", "detect"
    ) == [
        (2025, 1, "North", "Light", 1, 1, 10),
        (2025, 2, "South", "Light", 1, 1, 20),
    ]
    assert ("dw", "fact_sales", 2) in run_and_collect("listed", "tables", root)

    second_batch = write_csv(
        "second", "O3,2/5/2025,,C1,East,P2,Tools,40", "O4,,,C1,East,P2,Tools,80"
    )
    assert "pedido_item: 3 rows" in run("import-csv", root, second_batch, "--audit")
    snapshot = warehouse.operational.current()
    assert collect_sorted_rows(snapshot.read("quarantine"), "order_id", "reason") == [
        ("O4", "unknown_order")
    ]
    assert collect_sorted_rows(snapshot.read("change_log")) == [
        ("customer", "C1", "region", "North", "East", "replaced", 2)
    ]
    assert "pedido_item: 3 rows" in run("apply-staging", root)
    assert "fact_sales: 3 rows" in run("load-mart", root, "--incremental")
    assert run_and_collect(
        "total", "sql", root, "SELECT sum(sales) AS sales FROM dw.fact_sales"
    ) == [(70,)]

    run(
        "replace-orders",
        root,
        write_csv("resent", "O1,1/13/2025,,C1,North,P1,Light,11"),
    )
    spark.sql("SELECT 'O2' AS order_id").write.parquet(str(tmp_path / "requests"))
    assert "pedido: 2 rows" in run("delete-orders", root, tmp_path / "requests")
    assert run_and_collect("published", "query", "sales_rollup_year_month", root)[
        -1
    ] == (None, None, 70)
    assert run_and_collect("live", "query", "sales_rollup_year_month", root / "oltp")[
        -1
    ] == (None, None, 51)

    run("load-mart", root, "--incremental")
    run("save-reports", root)
    assert collect_sorted_rows(warehouse.reports.current().read("rank")) == [
        (2025, "Light", 11, 2),
        (2025, "Tools", 40, 1),
    ]
    flat_sales_dir, _ = run("save-extracts", root).splitlines()
    assert collect_sorted_rows(
        spark.read.parquet(f"{flat_sales_dir}/order_year=2025"), "order_id"
    ) == [("O1",), ("O3",)]
    assert "/dw/fact_sales/part-" in run("unused-folders", root, "--keep-versions", 1)


def test_rejects_unknown_query(run):
    with pytest.raises(SystemExit):
        run("query", "no_such_report", "anywhere")
