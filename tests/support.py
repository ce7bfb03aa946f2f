"""Helpers for building small test tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import io
import math
import re
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.corrections import ORDER_DELETIONS
from tillmart.schema import AMOUNT_TYPE, OPERATIONAL_TABLES, SOURCE_LINE, Table
from tillmart.sources.csv_exports import EXPORT_LINES

STAGING_TABLE = Table("sales_raw", {**SOURCE_LINE.types, "load_date": "date"})
INPUT_TABLES = (EXPORT_LINES, STAGING_TABLE, *OPERATIONAL_TABLES, ORDER_DELETIONS)

# Maps each SQL type to its Arrow type and a converter for the shorthand literals used in tests.
_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    AMOUNT_TYPE: (pa.decimal128(14, 2), Decimal),
}


class Crash(Exception):
    """Simulated mid-job failure."""


def crash(*_args, **_kwargs):
    raise Crash


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Columns omitted from a row are null."""
    columns = {}
    for column, sql_type in table.types.items():
        arrow_type, convert = _TYPES[sql_type]
        values = [row.get(column) for row in rows]
        columns[column] = pa.array(
            [None if value is None else convert(value) for value in values], arrow_type
        )
    return pa.table(columns)


def make_dataframe(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(output_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def write_exports(output_dir: Path, exports: dict[str, list[str]]) -> str:
    """Write CSV files to ``output_dir`` from a mapping of file names to lines."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for file_name, csv_lines in exports.items():
        (output_dir / file_name).write_text(
            "".join(f"{line}\n" for line in csv_lines), encoding="utf-8"
        )
    return str(output_dir)


def customer(number: int, **values) -> dict:
    return {"id_cliente": number, "customer_id": f"C{number}", **values}


def product(number: int, **values) -> dict:
    return {"id_produto": number, "product_id": f"P{number}", **values}


def order(number: int, customer_key: int, ordered_on: str, **values) -> dict:
    return {
        "id_pedido": number,
        "order_id": f"O{number}",
        "id_cliente": customer_key,
        "order_date": ordered_on,
        **values,
    }


def lines(*entries: tuple) -> list[dict]:
    """Build order lines from ``(order_key, product_key, unit_price[, quantity])`` tuples. Quantity defaults to 1."""
    return [
        {
            "id_item": 2 * index + 1,
            "id_pedido": order_key,
            "id_produto": product_key,
            "quantidade": quantity,
            "preco_unitario": unit_price,
            "valor_total": Decimal(unit_price) * quantity,
        }
        for index, (order_key, product_key, unit_price, quantity) in enumerate(
            (*entry, 1)[:4] for entry in entries
        )
    ]


def make_staged_row(**values) -> dict:
    """Build a staging row from valid defaults, overridden by ``values``."""
    defaults = {
        "order_id": "N1",
        "order_date": "2024-01-10",
        "customer_id": "C1",
        "product_id": "P1",
        "sales": "10",
    }
    return {**defaults, "load_date": "2024-02-01", **values}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection.sql(sql)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls last. Float values are excluded from the sort key, since rounding may differ."""
    return sorted(
        rows,
        key=lambda row: [
            (value is None, None if isinstance(value, float) else value)
            for value in row
        ],
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same rows as ``sql``, comparing only the columns that ``sql`` selects."""
    expected = run_sql(data_dir, sql)
    assert_same_rows(
        collect_sorted_rows(df, *expected.columns), sort_rows(expected.fetchall())
    )


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    def values_match(actual_value, expected_value) -> bool:
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=tolerance, abs_tol=1e-12
            )
        return actual_value == expected_value

    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not all(map(values_match, row, expected_row))
    ]
    assert not mismatches, f"first difference, found and expected: {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
