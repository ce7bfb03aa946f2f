"""Load CSV exports into the append-only staging table, and deduplicate that table."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillmart.functions.money import sum_or_zero
from tillmart.functions.text import clean_columns
from tillmart.schema import SALES_RAW, SOURCE_LINE, Table
from tillmart.sources.csv_exports import ACCEPTED, Exports
from tillmart.sources.store import Draft, Store, validate_name

log = logging.getLogger(__name__)

# Audit log with the validation result of every export submitted for loading.
FILE_LOG = Table(
    "file_log",
    {
        "path": "string",
        "file_name": "string",
        "status": "string",
        "record_count": "bigint",
        "bad_records": "bigint",
        "first_bad_line": "bigint",
        "staging_table": "string",
        "load_date": "date",
    },
)


def staging_table(name: str) -> Table:
    """Return the staging table definition with the given name."""
    return replace(SALES_RAW, name=validate_name(name))


def stage_csv(
    staging: Store,
    csv_location: str,
    table_name: str = SALES_RAW.name,
    load_date: date | None = None,
    dates: str = "month_first",
) -> int:
    """Append the valid exports at ``csv_location`` to a staging table, creating it if absent.

    Rows are tagged with ``load_date``, today by default. ``dates`` is ``month_first``, ``day_first`` or ``detect``.
    Returns the table's total row count.
    """
    table = staging_table(table_name)
    with staging.transaction() as draft:
        append_exports(
            draft, Exports.at(staging.spark, csv_location), table, load_date, dates
        )
    return draft.row_counts([table])[table.name]


def append_exports(
    draft: Draft,
    exports: Exports,
    table: Table,
    load_date: date | None = None,
    dates: str = "month_first",
) -> DataFrame:
    """Append the accepted exports' records and return the :data:`FILE_LOG` entries, including rejections."""
    load_date = load_date or date.today()
    validation_results = log_validation_results(
        draft, exports.verdicts(), table, load_date
    )
    draft.append(
        table,
        exports.accepted_records(validation_results, dates).withColumn(
            "load_date", lit(load_date)
        ),
    )
    return validation_results


def log_validation_results(
    draft: Draft, validation_results: DataFrame, table: Table, load_date: date
) -> DataFrame:
    """Append validation results to :data:`FILE_LOG`, log a warning per rejected file, and return the new entries."""
    with_metadata = validation_results.withColumns(
        {"staging_table": lit(table.name), "load_date": lit(load_date)}
    )
    entries = draft.append(
        FILE_LOG,
        with_metadata.unionByName(
            FILE_LOG.empty(draft.spark), allowMissingColumns=True
        ),
    )
    for export in entries.filter(col("status") != ACCEPTED).toLocalIterator():
        error_location = (
            f", first at line {export.first_bad_line}" if export.first_bad_line else ""
        )
        log.warning(
            "rejected %s: %s%s", export.file_name, export.status, error_location
        )
    return entries


def file_totals(staged: DataFrame) -> DataFrame:
    """Summarize staged rows per file: row count, non-null order date count, order date range and total sales."""
    return staged.groupBy("file_name").agg(
        count("*").alias("row_count"),
        count("order_date").alias("dated_rows"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        sum_or_zero("sales").alias("total_sales"),
    )


def deduplicate_staged_lines(staged: DataFrame) -> DataFrame:
    """Cleanse and deduplicate staged lines, adding each line's ``first_load`` date and ``copy_count``."""
    return (
        staged.select(*clean_columns(*SOURCE_LINE.columns, "load_date"))
        .groupBy(*SOURCE_LINE.columns)
        .agg(F.min("load_date").alias("first_load"), count("*").alias("copy_count"))
    )
