"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import random
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.support import (
    STAGING_TABLE,
    make_arrow_table,
    assert_matches_sql,
    crash,
    collect_sorted_rows,
    make_staged_row,
    write_exports,
)
from tillmart.expected import expected_sql
from tillmart.plans.staging import FILE_LOG
from tillmart.schema import CLIENTE, PEDIDO, PEDIDO_ITEM, PRODUTO, SALES_RAW, Table
from tillmart.sources.store import Store
from tillmart.sources.warehouse import open_tables
from tillmart.streaming import entities, facts, intake, totals
from tillmart.streaming.sinks import CompactingTable, read_stream


class Job(NamedTuple):
    start: Callable
    read: Callable


JOBS = {
    "stream_distinct_lines": Job(
        lambda stream, tables, store: intake.start_deduplication_stream(stream, store),
        intake.DISTINCT_LINES.read,
    ),
    "stream_customer_upsert": Job(
        entities.upsert_customers,
        lambda snapshot: snapshot.read(entities.CURRENT_CUSTOMERS),
    ),
    "stream_order_totals": Job(
        lambda stream, tables, store: entities.assemble_orders(stream, store),
        entities.assembled_orders,
    ),
    "stream_monthly_sales": Job(
        lambda stream, tables, store: totals.maintain_monthly_sales(stream, store),
        lambda snapshot: snapshot.read(totals.MONTHLY_SALES),
    ),
    "stream_sales_by_region_segment": Job(
        lambda stream, tables, store: totals.maintain_region_segment_sales(
            stream, tables.read(CLIENTE), store
        ),
        lambda snapshot: snapshot.read(totals.REGION_SEGMENT_SALES),
    ),
}


class LandingFolder:
    """A landing folder of Parquet files for one table, read as a stream."""

    def __init__(self, spark, parent: Path, table: Table):
        self._folder = parent / table.name
        self._table = table
        self._folder.mkdir()
        self.stream = read_stream(spark, table, str(self._folder))

    def deliver(self, rows: list[dict]) -> None:
        pq.write_table(
            make_arrow_table(self._table, rows), self._folder / f"{uuid4().hex}.parquet"
        )


def split_into_three_batches(rows: list[dict]) -> list[list[dict]]:
    shuffled = random.Random(7).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def run_with_failures(
    write_batch: Callable[[int], object], start_query: Callable, monkeypatch
) -> None:
    """Run three batches, restarting on failure: one succeeds, one crashes before commit, and one just after."""
    publish = Store._publish
    for batch_id, fault in enumerate(
        (None, crash, lambda store, txn: crash(publish(store, txn)))
    ):
        write_batch(batch_id)
        if fault:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="Crash"
            ):
                patch.setattr(Store, "_publish", fault)
                start_query().awaitTermination()
        start_query().awaitTermination()


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_despite_reordering_and_restarts(
    spark, store, tmp_path, odd_dir, monkeypatch, name
):
    landing = LandingFolder(spark, tmp_path, STAGING_TABLE)
    batches = split_into_three_batches(odd_tables.STAGED_ROWS)
    job = JOBS[name]
    start_query = partial(job.start, landing.stream, open_tables(spark, odd_dir), store)
    run_with_failures(
        lambda batch_id: landing.deliver(batches[batch_id]), start_query, monkeypatch
    )
    assert_matches_sql(job.read(store.current()), odd_dir, expected_sql(name))


def test_deduplication_state_survives_batch_replay(spark, store, tmp_path, monkeypatch):
    landing = LandingFolder(spark, tmp_path, STAGING_TABLE)

    def start_query():
        return intake.start_deduplication_stream(landing.stream, store)

    run_with_failures(
        lambda batch_id: landing.deliver([make_staged_row(row_id=batch_id)]),
        start_query,
        monkeypatch,
    )
    landing.deliver(
        [make_staged_row(row_id=row_id, load_date="2030-01-01") for row_id in range(4)]
    )
    start_query().awaitTermination()
    assert collect_sorted_rows(
        intake.DISTINCT_LINES.read(store.current()), "row_id"
    ) == [(0,), (1,), (2,), (3,)]


def test_lines_are_buffered_until_their_order_arrives(
    spark, store, tmp_path, odd_dir, monkeypatch
):
    orders = LandingFolder(spark, tmp_path, PEDIDO)
    lines = LandingFolder(spark, tmp_path, PEDIDO_ITEM)
    tables = open_tables(spark, odd_dir)

    def write_batch(batch_id: int) -> None:
        orders.deliver(split_into_three_batches(odd_tables.ORDERS)[batch_id])
        lines.deliver(split_into_three_batches(odd_tables.LINES)[batch_id])

    def start_query():
        return facts.start_fact_stream(
            orders.stream,
            lines.stream,
            tables.read(CLIENTE),
            tables.read(PRODUTO),
            store,
        )

    run_with_failures(write_batch, start_query, monkeypatch)
    assert_matches_sql(
        facts.LIVE_FACTS.read(store.current()),
        odd_dir,
        expected_sql("stream_sales_facts"),
    )
    assert collect_sorted_rows(
        store.current().read(facts.PENDING_LINES), "id_pedido"
    ) == [(11,), (11,)]


def test_each_arriving_file_is_staged_once(store, tmp_path, monkeypatch):
    folder = tmp_path / "csv"
    header = "Row ID,Order Date,Ship Date"

    def write_batch(batch_id: int) -> None:
        # Use a synthetic non-numeric row ID so that one file is rejected.
        write_exports(
            folder,
            {
                f"good{batch_id}.csv": [header, str(batch_id)],
                f"bad{batch_id}.csv": [header, "9", "x"],
            },
        )

    run_with_failures(
        write_batch, lambda: intake.start_csv_ingestion(store, str(folder)), monkeypatch
    )
    assert collect_sorted_rows(store.current().read(SALES_RAW), "row_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert (
        collect_sorted_rows(store.current().read(FILE_LOG), "status")
        == [("accepted",)] * 3 + [("bad_row_id",)] * 3
    )


@pytest.mark.parametrize(
    ("file_size", "folders"), [(2**20, 2), (1, 9)], ids=["small", "large"]
)
def test_compaction_merges_only_small_files(
    spark, store, monkeypatch, file_size, folders
):
    monkeypatch.setattr("tillmart.streaming.sinks._BYTES_PER_TASK", file_size)
    numbers = CompactingTable(Table("numbers", {"id": "bigint"}))
    with store.transaction() as txn:
        for _ in range(9):
            numbers.add(txn, spark.range(2))
    assert len(store.current().folders["numbers"]) == folders
    assert collect_sorted_rows(numbers.read(store.current())) == [(0,)] * 9 + [(1,)] * 9


def test_customer_upsert_preserves_unique_ids_and_unaffected_partitions(
    spark, store, tmp_path, odd_dir
):
    landing = LandingFolder(spark, tmp_path, STAGING_TABLE)
    tables = open_tables(spark, odd_dir)
    target = entities.CURRENT_CUSTOMERS
    expected = [
        *collect_sorted_rows(tables.read(CLIENTE), *CLIENTE.unique),
        (11, "new"),
    ]
    folders = []
    for customer_ids in (["C1", "new"], ["new"]):
        landing.deliver(
            [make_staged_row(customer_id=customer_id) for customer_id in customer_ids]
        )
        entities.upsert_customers(landing.stream, tables, store).awaitTermination()
        assert (
            collect_sorted_rows(store.current().read(target), *CLIENTE.unique)
            == expected
        )
        folders.append(set(store.current().folders[target.name]))
    assert len(folders[0] - folders[1]) == 1 < len(folders[0])


def test_hidden_file_is_logged_once(store, tmp_path):
    folder = write_exports(tmp_path / "csv", {"_jan.csv": ["Order Date,Ship Date"]})
    for _ in range(2):
        intake.start_csv_ingestion(store, folder).awaitTermination()
    assert collect_sorted_rows(
        store.current().read(FILE_LOG), "file_name", "status"
    ) == [("_jan.csv", "hidden_name")]
