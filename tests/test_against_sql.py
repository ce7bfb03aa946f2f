"""Compare every query expressible in SQL with its reference SQL on sample, edge-case and empty tables."""

import re
from pathlib import Path

import pytest

import tillmart
from tests.support import assert_matches_sql
from tillmart.cli import named_queries
from tillmart.expected import expected_sql

QUERIES = named_queries()
SQL_NAMES = {path.stem for path in Path(tillmart.__file__).parent.glob("*/sql/*.sql")}

# Reference SQL for the ML queries. Model output columns may vary, so only the other columns are compared.
PARTIAL_SQL_BY_QUERY = {
    "customer_behaviour_clusters": "buying_measures",
    "customer_repurchase_model": "repurchase_outcomes",
    "ship_delay_model": "latest_ship_delays",
    "monthly_sales_forecast": "forecast_months",
}
SQL_BY_QUERY = {
    name: name for name in QUERIES if name in SQL_NAMES
} | PARTIAL_SQL_BY_QUERY


def check(spark, query_name: str, data_dir: str):
    result_df = QUERIES[query_name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, expected_sql(SQL_BY_QUERY[query_name]))
    return result_df


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - SQL_BY_QUERY.keys() - {"mart_constraint_audit"})
)
def test_queries_without_reference_sql_return_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).isEmpty()
