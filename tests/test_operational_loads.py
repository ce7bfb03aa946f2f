"""Test operational load behaviour that SQL cannot express: ID assignment, timestamps, reruns and failures."""

from itertools import cycle

import pytest

from tests.odd_tables import STAGED_ROWS
from tests.support import (
    STAGING_TABLE,
    Crash,
    crash,
    customer,
    make_dataframe,
    order,
    collect_sorted_rows,
    make_staged_row,
)
from tillmart.operators.constraints import ConstraintViolation, require_valid
from tillmart.plans import corrections, inserts, normalize
from tillmart.plans.inserts import insert, insert_or_quarantine
from tillmart.schema import CLIENTE, OPERATIONAL_TABLES, PEDIDO, PEDIDO_ITEM, PRODUTO
from tillmart.session import estimate_size_bytes
from tillmart.sources.catalog import (
    register_tables,
    list_tables,
    generate_unique_prefix,
)
from tillmart.sources.store import IDS_PER_SLICE, Draft


def requests(spark, *order_ids: str):
    return make_dataframe(
        spark,
        corrections.ORDER_DELETIONS,
        [{"order_id": order_id} for order_id in order_ids],
    )


def test_upsert_merges_attributes_per_column_and_overwrites_with_null(spark, store):
    first_batch = [
        make_staged_row(city="A", state="Z", segment="Home", ship_mode="Sea"),
        make_staged_row(city="B", state="Y", ship_mode="Air"),
    ]
    counts = normalize.normalize(
        store, make_dataframe(spark, STAGING_TABLE, first_batch)
    )
    assert counts == {"cliente": 1, "produto": 1, "pedido": 1, "pedido_item": 2}
    customer_columns = ("id_cliente", "city", "state", "segment")
    assert collect_sorted_rows(store.current().read(CLIENTE), *customer_columns) == [
        (1, "B", "Z", "Home")
    ]

    normalize.normalize(
        store,
        make_dataframe(
            spark, STAGING_TABLE, [make_staged_row(city="A", ship_mode="Aeroplane")]
        ),
    )
    assert collect_sorted_rows(store.current().read(CLIENTE), *customer_columns) == [
        (1, "A", None, None)
    ]
    assert collect_sorted_rows(store.current().read(PEDIDO), "ship_mode") == [("Air",)]
    require_valid(store.current().read, OPERATIONAL_TABLES)


def test_existing_ids_are_preserved_and_new_ids_skip_orphaned_foreign_keys(
    spark, odd_store
):
    before = odd_store.current()
    normalize.normalize(odd_store, make_dataframe(spark, STAGING_TABLE, STAGED_ROWS))
    after = odd_store.current()

    # The edge-case tables reference customer 10, product 8 and order 11, each one above the maximum stored ID.
    for table, max_used_id in (
        (CLIENTE, 10),
        (PRODUTO, 8),
        (PEDIDO, 11),
        (PEDIDO_ITEM, 45),
    ):
        rows_before, rows_after = (
            collect_sorted_rows(snapshot.read(table), *table.unique)
            for snapshot in (before, after)
        )
        new_ids = [row[0] for row in rows_after[len(rows_before) :]]
        assert rows_after[: len(rows_before)] == rows_before
        assert min(new_ids) > max_used_id and len(set(new_ids)) == len(new_ids)
    assert collect_sorted_rows(
        after.read(PEDIDO).filter("id_pedido <= 11")
    ) == collect_sorted_rows(before.read(PEDIDO))
    assert after.read(PEDIDO).filter("id_pedido > 11 AND created_at IS NULL").isEmpty()


def test_sequential_ids_are_stored_compactly(spark, store):
    df = spark.range(100_000).selectExpr(
        *(f"id AS {column}" for column in PEDIDO_ITEM.columns)
    )
    with store.transaction() as draft:
        assert estimate_size_bytes(draft.append(PEDIDO_ITEM, df)) < 100_000


def test_reapplied_batch_adds_only_order_lines(spark, odd_store):
    batch_df = make_dataframe(spark, STAGING_TABLE, STAGED_ROWS)
    first_counts = normalize.normalize(odd_store, batch_df)
    first_snapshot = odd_store.current()
    assert (
        normalize.normalize(odd_store, batch_df)["pedido_item"]
        > first_counts["pedido_item"]
    )
    for table in (CLIENTE, PRODUTO, PEDIDO):
        assert collect_sorted_rows(
            odd_store.current().read(table)
        ) == collect_sorted_rows(first_snapshot.read(table))


def test_delete_rewrites_only_affected_loads_and_ids_are_not_reused(spark, odd_store):
    (original_lines_dir,) = odd_store.current().folders[PEDIDO_ITEM.name]
    normalize.normalize(
        odd_store,
        make_dataframe(spark, STAGING_TABLE, [make_staged_row(order_id="gone")]),
    )
    after_delete = corrections.delete_orders(odd_store, requests(spark, " gone "))
    assert original_lines_dir in after_delete.folders[PEDIDO_ITEM.name]
    assert all(
        after_delete.read(table).filter("id_pedido = 12").isEmpty()
        for table in (PEDIDO, PEDIDO_ITEM)
    )
    assert (
        corrections.delete_orders(odd_store, requests(spark, "gone")).version
        == after_delete.version
    )

    normalize.normalize(
        odd_store,
        make_dataframe(spark, STAGING_TABLE, [make_staged_row(order_id="next")]),
    )
    final_snapshot = corrections.delete_orders(odd_store, requests(spark, "O1"))
    assert collect_sorted_rows(
        final_snapshot.read(PEDIDO_ITEM).filter("id_pedido IN (1, 12, 13)"),
        "id_pedido",
        "id_item",
    ) == [(13, 47)]


def test_orders_and_lines_are_deleted_atomically(spark, odd_store, monkeypatch):
    before = odd_store.current()
    original_delete = corrections._take_away

    def fail_on_lines(draft, table, orders):
        (crash if table is PEDIDO_ITEM else original_delete)(draft, table, orders)

    monkeypatch.setattr(corrections, "_take_away", fail_on_lines)
    with pytest.raises(Crash):
        corrections.delete_orders(odd_store, requests(spark, "O1"))
    assert odd_store.current().folders == before.folders


def test_second_append_on_same_day_is_applied_exactly_once(spark, warehouse):
    for append_count in (1, 2):
        with warehouse.staging.transaction() as draft:
            draft.append(
                STAGING_TABLE, make_dataframe(spark, STAGING_TABLE, [make_staged_row()])
            )
        for _ in range(2):
            counts = normalize.normalize_loads(
                warehouse.operational, warehouse.staging.current().read(STAGING_TABLE)
            )
            assert counts["pedido_item"] == append_count


def test_new_rows_in_processed_load_raise_error(spark, store):
    normalize.normalize_loads(
        store, make_dataframe(spark, STAGING_TABLE, [make_staged_row()])
    )
    with pytest.raises(ValueError, match="2024-02-01 have changed"):
        normalize.normalize_loads(
            store,
            make_dataframe(
                spark, STAGING_TABLE, [make_staged_row(), make_staged_row()]
            ),
        )


def test_duplicate_existing_customer_fails_load_instead_of_duplicating_orders(
    spark, store
):
    with store.transaction() as draft:
        draft.replace(
            CLIENTE,
            make_dataframe(
                spark, CLIENTE, [customer(1), customer(2, customer_id="C1")]
            ),
        )
    with pytest.raises(ConstraintViolation, match="cliente.customer_id: repeated_key"):
        normalize.normalize(
            store, make_dataframe(spark, STAGING_TABLE, [make_staged_row()])
        )
    assert store.versions() == [1]


def test_invalid_rows_are_reported_and_quarantined_ignoring_existing_orphans(
    spark, odd_store
):
    order_date = "2024-01-01"
    rows = [
        order(1, 1, order_date, order_id="x"),
        order(20, 99, order_date, order_id="O2"),
        order(21, 1, None),
        order(22, 1, order_date),
    ]
    with pytest.raises(
        ConstraintViolation
    ) as exc_info, odd_store.transaction() as draft:
        insert(draft, PEDIDO, make_dataframe(spark, PEDIDO, rows))
    assert str(exc_info.value) == (
        "pedido.id_cliente: missing_parent; pedido.id_pedido: repeated_id; "
        "pedido.order_date: missing_value; pedido.order_id: repeated_key"
    )
    assert insert_or_quarantine(
        odd_store, PEDIDO, make_dataframe(spark, PEDIDO, rows)
    ) == (4, 1, 1, 1, 3, True, 11)
    assert collect_sorted_rows(
        odd_store.current().read("pedido_quarantine"), "id_pedido", "faults"
    ) == [
        (1, ["repeated_id"]),
        (20, ["repeated_key", "missing_parent"]),
        (21, ["missing_value"]),
    ]


def test_rejected_rows_are_written_only_to_quarantine(spark, store, monkeypatch):
    incoming_df = make_dataframe(spark, CLIENTE, [customer(1), customer(2)])
    written_tables = []
    original_append = Draft.append
    insert_or_quarantine(store, CLIENTE, incoming_df)

    def spy_append(draft, table, df):
        written_tables.append(table.name)
        return original_append(draft, table, df)

    monkeypatch.setattr(Draft, "append", spy_append)
    assert insert_or_quarantine(store, CLIENTE, incoming_df) == (2, 2, 2, 0, 2, True, 2)
    assert written_tables == ["cliente_quarantine"]


def test_duplicate_id_does_not_cause_adjacent_ids_to_be_rejected(
    spark, store, many_tasks
):
    insert_or_quarantine(
        store,
        CLIENTE,
        make_dataframe(
            spark, CLIENTE, [customer(-64), customer(62), customer(2**63 - 1)]
        ),
    )
    ids = [-65, -64, -1, -1, 0, 62, 63, 63, 63, 64, 2**63 - 2, 2**63 - 1]
    incoming_rows = [
        customer(row_id, customer_id=f"N{index}") for index, row_id in enumerate(ids)
    ]
    assert insert_or_quarantine(
        store, CLIENTE, make_dataframe(spark, CLIENTE, incoming_rows)
    ) == (12, 8, 0, 0, 8, True, 7)
    inserted_df = store.current().read(CLIENTE).filter("customer_id LIKE 'N%'")
    assert collect_sorted_rows(inserted_df, "id_cliente") == [
        (-65,),
        (0,),
        (64,),
        (2**63 - 2,),
    ]


@pytest.mark.parametrize("few_values", [True, False])
def test_prefiltering_large_tables_detects_all_violations(
    spark, odd_store, monkeypatch, few_values
):
    broadcast_decisions = cycle(
        [False, few_values]
    )  # The stored table is checked first, then the incoming values.
    monkeypatch.setattr(inserts, "fits_broadcast", lambda df: next(broadcast_decisions))
    order_date = "2024-01-01"
    with odd_store.transaction() as draft:
        insert(draft, PEDIDO, make_dataframe(spark, PEDIDO, [order(22, 1, order_date)]))
    rows = [
        order(22, 1, order_date, order_id="x"),
        order(20, 99, order_date, order_id="O2"),
    ]
    with pytest.raises(
        ConstraintViolation
    ) as exc_info, odd_store.transaction() as draft:
        insert(draft, PEDIDO, make_dataframe(spark, PEDIDO, rows))
    assert str(exc_info.value) == (
        "pedido.id_cliente: missing_parent; pedido.id_pedido: repeated_id; pedido.order_id: repeated_key"
    )


def test_deleting_one_order_rewrites_only_its_partition(spark, store, settings):
    spark.conf.set(IDS_PER_SLICE, "10000000")
    settings({IDS_PER_SLICE: "4"})
    normalize.normalize(
        store,
        make_dataframe(
            spark,
            STAGING_TABLE,
            [make_staged_row(order_id=f"N{number}") for number in range(11)],
        ),
    )
    before = store.current()
    after = corrections.delete_orders(store, requests(spark, "N5"))
    for table in (PEDIDO, PEDIDO_ITEM):
        (replaced_dir,) = set(before.folders[table.name]) - set(
            after.folders[table.name]
        )
        assert replaced_dir in store.unused_folders()
        assert (len(after.folders[table.name]), after.read(table).count()) == (3, 10)
        assert not any(
            active_dir.startswith(tuple(store.unused_folders()))
            for active_dir in after.folders[table.name]
        )


def test_append_from_few_files_preserves_read_parallelism(spark, store, tmp_path):
    df = spark.range(0, 400, numPartitions=4).selectExpr(
        *(f"id AS {column}" for column in PEDIDO_ITEM.columns)
    )
    df.write.parquet(str(tmp_path / "lines"))
    input_df = spark.read.parquet(str(tmp_path / "lines"))
    with store.transaction() as draft:
        written_df = draft.append(PEDIDO_ITEM, input_df)
    assert len(written_df.inputFiles()) == input_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(written_df) == collect_sorted_rows(input_df)


def test_register_tables_reflects_new_loads_and_skips_tables_it_does_not_own(
    spark, warehouse, caplog
):
    prefix = generate_unique_prefix()
    spark.sql(f"CREATE NAMESPACE {prefix}oltp")
    spark.range(5).write.saveAsTable(f"{prefix}oltp.produto")
    for order_id in ("N1", "N2"):
        normalize.normalize(
            warehouse.operational,
            make_dataframe(spark, STAGING_TABLE, [make_staged_row(order_id=order_id)]),
        )
        register_tables(warehouse, prefix)
    catalog_entries = [tuple(row) for row in list_tables(spark, prefix).collect()]
    assert catalog_entries == sorted(catalog_entries) and {
        ("oltp", "produto", 5),
        ("oltp", "pedido", 2),
    } < set(catalog_entries)
    assert f"{prefix}oltp.produto belongs to someone else" in caplog.text
