"""Sum values over each item's baskets, optimized for iterative algorithms.

Baskets are hash-partitioned into *blocks* with a bounded number of members, and items into the same number of
*groups*. Memberships are packed into one cached *cell* per block and group and are not shuffled again. Each iteration
exchanges one value in each direction per distinct item in a block, regardless of how many of the block's baskets
contain it. These messages carry no item or basket IDs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from tillmart.operators.lookup import repeated_lookup
from tillmart.sources.scratch import materialize

# Each task holds one block's members in memory at a time.
_BLOCK_MEMBERS = 4_000_000

# Larger baskets would skew their block, so they are aggregated with distributed joins instead.
_LARGEST_PACKED = 100_000

_MESSAGE_SCHEMA = "block int, group int, amounts binary"

# Maps a DataFrame of (``item``, ``sent``) to a DataFrame of (``item``, ``received``).
Pool = Callable[[DataFrame], DataFrame]


@contextmanager
def pooling(members: DataFrame) -> Iterator[Pool]:
    """Yield a function that sums ``sent`` per basket, then sums each item's basket totals into ``received``.

    ``members`` has ``basket``, ``item`` and the basket's ``size``, and should be a table scan.
    """
    members = members.filter("item IS NOT NULL")
    is_large = col("size") > _LARGEST_PACKED
    regular_count, large_count = members.agg(
        count_if(~is_large), count_if(is_large)
    ).first()
    blocks = max(
        members.sparkSession.sparkContext.defaultParallelism,
        ceil(regular_count / _BLOCK_MEMBERS),
    )
    with ExitStack() as stack:
        pool_regular = stack.enter_context(
            _pool_in_blocks(members.filter(~is_large), blocks)
        )
        if not large_count:
            yield pool_regular
            return
        large_df = members.filter(is_large).select("basket", "item")
        join_items, join_baskets = (
            stack.enter_context(repeated_lookup(large_df, key))
            for key in ("item", "basket")
        )

        def pool(contributions: DataFrame) -> DataFrame:
            basket_sums = (
                join_items(contributions)
                .groupBy("basket")
                .agg(expr("sum(sent) AS received"))
            )
            combined = (
                join_baskets(basket_sums)
                .select("item", "received")
                .union(pool_regular(contributions))
            )
            return combined.groupBy("item").agg(expr("sum(received) AS received"))

        yield pool


@contextmanager
def _pool_in_blocks(members: DataFrame, blocks: int) -> Iterator[Pool]:
    """Yield a block-partitioned pooling function. The UDFs are nested so that executors don't need this package."""

    def scatter(cells: pa.Table, items: pa.Table) -> pa.Table:
        indices = pc.index_in(
            pc.list_flatten(cells["items"]), items["item"].combine_chunks()
        )
        offsets = np.cumsum(pc.list_value_length(cells["items"]).to_numpy())
        return build_messages(
            cells,
            np.split(items["sent"].take(indices).fill_null(0.0).to_numpy(), offsets)[
                :-1
            ],
        )

    def aggregate(cells: pa.Table, messages: pa.Table) -> pa.Table:
        cells = cells.sort_by("group")
        amounts = unpack_arrays(messages.sort_by("group")["amounts"], np.float64)
        indices = unpack_arrays(cells["places"], np.int32)
        baskets = unpack_arrays(cells["baskets"], np.int32)
        sums = np.bincount(
            np.concatenate(baskets),
            np.concatenate([vals[idx] for vals, idx in zip(amounts, indices)]),
        )
        return build_messages(
            cells,
            [
                np.bincount(idx, sums[basket_idx])
                for idx, basket_idx in zip(indices, baskets)
            ],
        )

    def gather(cells: pa.Table, messages: pa.Table) -> pa.Table:
        items = (
            pc.list_flatten(cells.sort_by("block")["items"])
            .combine_chunks()
            .dictionary_encode()
        )
        amounts = np.concatenate(
            unpack_arrays(messages.sort_by("block")["amounts"], np.float64)
        )
        return pa.table(
            {
                "item": items.dictionary,
                "received": np.bincount(items.indices.to_numpy(), amounts),
            }
        )

    def build_messages(cells: pa.Table, amounts: list[np.ndarray]) -> pa.Table:
        packed = pa.array([array.tobytes() for array in amounts], pa.binary())
        return pa.table(
            {"block": cells["block"], "group": cells["group"], "amounts": packed}
        )

    def unpack_arrays(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
        return [np.frombuffer(buffer, dtype) for buffer in column.to_pylist()]

    item_type = dict(members.dtypes)["item"]
    group_expr = f"int(pmod(xxhash64(item), {blocks})) AS group"
    bucketed = members.selectExpr(
        "basket", "item", f"int(pmod(xxhash64(basket), {blocks})) AS block", group_expr
    )
    all_cells = materialize(
        _build_cells(bucketed.repartition(blocks, "block"), item_type),
        compression="zstd",
    )
    with (
        _cached_cogroup(
            all_cells.select("block", "group", "items"), "group", blocks
        ) as map_groups,
        _cached_cogroup(all_cells.drop("items"), "block", blocks) as map_blocks,
    ):

        def pool(contributions: DataFrame) -> DataFrame:
            messages = map_groups(
                contributions.selectExpr("item", "sent", group_expr),
                scatter,
                _MESSAGE_SCHEMA,
            )
            return map_groups(
                map_blocks(messages, aggregate, _MESSAGE_SCHEMA),
                gather,
                f"item {item_type}, received double",
            )

        yield pool


def _build_cells(members: DataFrame, item_type: str) -> DataFrame:
    """Build one row per block and group with its distinct ``items`` and each member's item and basket indices."""

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("group")
        basket_indices = (
            block["basket"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        groups, starts, sizes = np.unique(
            block["group"].to_numpy(), return_index=True, return_counts=True
        )
        cells = [
            block["item"].slice(*part).combine_chunks().dictionary_encode()
            for part in zip(starts, sizes)
        ]
        offsets = pa.array(
            np.cumsum([0, *(len(cell.dictionary) for cell in cells)]), pa.int32()
        )
        return pa.table(
            {
                "block": block["block"].take(starts),
                "group": groups,
                "items": pa.ListArray.from_arrays(
                    offsets, pa.concat_arrays([cell.dictionary for cell in cells])
                ),
                "places": [cell.indices.to_numpy().tobytes() for cell in cells],
                "baskets": [
                    part.tobytes() for part in np.split(basket_indices, starts[1:])
                ],
            }
        )

    schema = (
        f"block int, group int, items array<{item_type}>, places binary, baskets binary"
    )
    return members.groupBy("block").applyInArrow(pack_block, schema)


@contextmanager
def _cached_cogroup(
    cells: DataFrame, key: str, tasks: int
) -> Iterator[Callable[[DataFrame, Callable, str], DataFrame]]:
    """Cache ``cells`` partitioned by ``key``, and yield a function that cogroups rows with them and applies a UDF."""
    partitioned = cells.repartition(tasks, key).sortWithinPartitions(key)

    def apply_cogrouped(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        return (
            partitioned.groupBy(key)
            .cogroup(df.repartition(tasks, key).groupBy(key))
            .applyInArrow(func, schema)
        )

    try:
        # Spark only knows the partitioning of a cached DataFrame once it is materialized.
        partitioned.persist().count()
        yield apply_cogrouped
    finally:
        partitioned.unpersist()
