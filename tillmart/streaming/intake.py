"""Streaming ingestion and deduplication of order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillmart.plans.staging import (
    FILE_LOG,
    append_exports,
    log_validation_results,
    staging_table,
)
from tillmart.schema import SALES_RAW, SOURCE_LINE, Table
from tillmart.sources.csv_exports import Exports, scan_text, find_skipped_files
from tillmart.sources.store import Draft, Store
from tillmart.streaming.sinks import CompactingTable, start_transactional_stream

DISTINCT_LINES = CompactingTable(Table("distinct_lines", SOURCE_LINE.types))


def start_csv_ingestion(
    staging: Store,
    csv_folder: str,
    table_name: str = SALES_RAW.name,
    every: str | None = None,
    dates: str = "month_first",
) -> StreamingQuery:
    """Stage each CSV export moved into ``csv_folder`` exactly once. Rejected files don't stop the query.

    Empty and hidden files are recorded in the file log once, at startup or with the next batch.
    """
    table = staging_table(table_name)

    def log_skipped_files(draft: Draft) -> None:
        if (skipped_files := find_skipped_files(staging.spark, csv_folder)) is not None:
            unlogged_files = skipped_files.join(
                draft.read(FILE_LOG), ["path", "status"], "left_anti"
            )
            if not unlogged_files.isEmpty():
                log_validation_results(draft, unlogged_files, table, date.today())

    def stage_batch(draft: Draft, batch_df: DataFrame) -> None:
        append_exports(draft, Exports.from_scan(batch_df), table, dates=dates)
        log_skipped_files(draft)

    with staging.transaction() as initial_draft:
        initial_draft.create(table, FILE_LOG)
        log_skipped_files(initial_draft)
    return start_transactional_stream(
        scan_text(staging.spark.readStream, csv_folder),
        staging,
        table.name,
        stage_batch,
        every,
    )


def start_deduplication_stream(
    staged: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append only the first occurrence of each line to :data:`DISTINCT_LINES`, however late its duplicates arrive.

    ``dropDuplicates`` would send all duplicates of a line to one task, whereas partial aggregation combines them
    before the shuffle. A line is new if its earliest and latest micro-batch timestamps are equal.
    """
    deduplicated = (
        staged.withColumn("batch_time", current_timestamp())
        .groupBy(*SOURCE_LINE.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    name = DISTINCT_LINES.table.name
    return start_transactional_stream(
        deduplicated.filter("is_new"),
        store,
        name,
        DISTINCT_LINES.add,
        every,
        "update",
        large_state=True,
    )
