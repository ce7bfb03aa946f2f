"""Read tables as streams and write micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillmart.operators.merge import find_new_rows
from tillmart.schema import Table
from tillmart.session import estimate_size_bytes, set_defaults, get_shuffle_partitions
from tillmart.sources.store import Transform, Draft, Snapshot, Store

# For state that exceeds memory: use RocksDB, checkpoint only changes, and skip row counting, which adds a read per write.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_LARGE_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

# Process a backlog in batches of this many bytes per shuffle task, so a restart reprocesses at most one batch.
_BYTES_PER_TASK = 128 * 2**20

# Number of folders of similar age that are compacted into one.
_COMPACTION_FAN_IN = 8


def read_stream(spark: SparkSession, table: Table, location: str) -> DataFrame:
    """Stream existing and new Parquet files at ``location`` using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxBytesPerTrigger", get_shuffle_partitions(spark) * _BYTES_PER_TASK
    )
    # The streaming file source accepts a folder or a glob but not a single file; this glob matches a file or a folder.
    parent, _, name = location.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


def start_transactional_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Draft, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch in its own ``store`` transaction.

    The batch ID is committed with the data, so writes are idempotent when Spark replays a batch after a failure.
    ``every`` is the trigger interval (e.g. ``"5 minutes"``); without it, the query processes available data and stops.
    ``large_state`` keeps the query's state in RocksDB rather than in memory, unless the session config overrides it.
    """
    last_batch_key = f"last_batch.{name}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as draft:
            last_batch_id = draft.marks.get(last_batch_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the checkpoint of {name} is lost: it is at batch {batch_id}, the table at {last_batch_id}"
                )
            if batch_id == last_batch_id:
                # This batch is already committed, but Spark only saves its state if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                process_batch(draft, batch_df)
                draft.marks[last_batch_key] = batch_id

    writer = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    # A query copies the session config when it starts, so these keys can be unset immediately afterwards.
    added_keys = set_defaults(
        stream.sparkSession, _LARGE_STATE_CONFIG if large_state else {}
    )
    try:
        return writer.start()
    finally:
        for key in added_keys:
            stream.sparkSession.conf.unset(key)


def merge_into(
    draft: Draft, table: Table, updates: DataFrame, merge_fn: Transform
) -> None:
    """Upsert ``updates`` into ``table``. Both must be unique on the merge key, ``table.sliced_by``.

    ``merge_fn`` receives the existing rows that match ``updates`` and returns the merged row for every key in
    ``updates``. Only slices that contain a matching key are rewritten.
    """
    merge_key = table.sliced_by
    update_keys = updates.select(merge_key)
    matched_folders = draft.folders_holding(
        table, lambda df: df.join(update_keys, merge_key, "left_semi")
    )
    merged = merge_fn(
        draft.read_folders(table, matched_folders).join(
            update_keys, merge_key, "left_semi"
        )
    )
    if matched_folders:
        draft.rewrite(
            table,
            matched_folders,
            lambda df: find_new_rows(df, update_keys, merge_key).unionByName(merged),
        )
    else:
        draft.append(table, merged)


@dataclass(frozen=True)
class CompactingTable:
    """A large append-only table with tiered compaction of its micro-batches.

    Every eight appends are compacted into one, then every eight of those, and so on up to a size threshold. This limits
    the number of small files and bounds the work per batch.
    """

    table: Table

    def add(self, draft: Draft, batch_df: DataFrame) -> None:
        """Append one batch and compact the most recent folders when due."""
        draft.append(self.table, batch_df)
        append_count_key = f"appends.{self.table.name}"
        append_count = draft.marks[append_count_key] = (
            draft.marks.get(append_count_key, 0) + 1
        )
        while append_count % _COMPACTION_FAN_IN == 0:
            recent_folders = draft.folders[self.table.name][-_COMPACTION_FAN_IN:]
            if (
                estimate_size_bytes(draft.read_folders(self.table, recent_folders))
                > _COMPACTION_FAN_IN * _BYTES_PER_TASK
            ):
                break
            draft.rewrite(self.table, recent_folders, lambda df: df.hint("rebalance"))
            append_count //= _COMPACTION_FAN_IN

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the table's rows in ``snapshot``, or an empty DataFrame before the first batch."""
        return snapshot.read_folders(
            self.table, snapshot.folders.get(self.table.name, [])
        )
