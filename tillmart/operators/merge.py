"""Deduplication, change detection and upserts for merging source rows into a target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillmart.operators.keys import KeyAssignment, assign_keys
from tillmart.schema import Table
from tillmart.session import estimate_size_bytes, fits_broadcast

# Bytes of stored data per checksum block. Blocks grow beyond this if there would be too many to collect.
_BLOCK_BYTES = 1 << 12
_MAX_BLOCKS = 1 << 16


def max_per_key(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, taking each attribute's maximum non-null value independently so row order doesn't matter."""
    return df.groupBy(*keys).agg(
        *(expr(f"max({attribute}) AS {attribute}") for attribute in attributes)
    )


def latest_per_key(
    df: DataFrame, key: str, version: str, attributes: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`max_per_key`, using only rows with each key's latest ``version``. Null is the oldest.

    The operation is idempotent and its output is valid input, so partial results can be merged in any order.
    """
    latest = (
        expr(f"max(struct({version}, {attribute})).{attribute} AS {attribute}")
        for attribute in attributes
    )
    return df.groupBy(key).agg(*latest, F.max(version).alias(version))


def resolve_surrogate_keys(
    source: DataFrame, target: DataFrame, table: Table, last_key: int
) -> KeyAssignment:
    """Look up each source row's surrogate key by business key, assigning a new one above ``last_key`` if unmatched."""
    joined = source.join(target.select(*table.unique), table.business_key, "left")
    return assign_keys(joined, table.key, last_key)


def find_new_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the source rows whose key is not in ``target``. Keys must be unique, or nearly so, on both sides."""
    return source.join(target.select(key), key, "left_anti")


def find_changed_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the source rows with no match in ``target``, using null-safe equality on all source columns.

    Large tables are first compared by a checksum per block of rows, and only the blocks that differ are shuffled.
    When few rows have changed, this costs little more than scanning the tables.
    """
    columns = source.columns
    if not fits_broadcast(target):
        # Spark's hash functions skip nulls, so also hash a null indicator for each column.
        row_hash = (
            "xxhash64("
            + ", ".join(f"`{column}`, isnull(`{column}`)" for column in columns)
            + ")"
        )
        block = f"pmod({row_hash}, {min(estimate_size_bytes(target) // _BLOCK_BYTES + 1, _MAX_BLOCKS)})"
        source_hashes = source.selectExpr(
            f"{block} AS block", f"CAST({row_hash} AS decimal(20)) AS checksum"
        )
        by_block = source_hashes.union(
            target.selectExpr(block, f"-CAST({row_hash} AS decimal(20))")
        ).groupBy("block")
        mismatches = (
            by_block.agg(F.sum("checksum").alias("rest")).filter("rest != 0").collect()
        )
        block_filter = (
            f"{block} IN ({', '.join(f'{row.block}L' for row in mismatches)})"
            if mismatches
            else "false"
        )
        source = source.filter(block_filter)
        target = target.filter(block_filter)
    join_condition = [
        col(f"new.`{column}`").eqNullSafe(col(f"old.`{column}`")) for column in columns
    ]
    return source.alias("new").join(target.alias("old"), join_condition, "left_anti")


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return ``target`` with ``source`` upserted by ``key``. Matched rows are fully replaced, even by null values."""
    return find_new_rows(target, source, key).unionByName(
        source.select(*target.columns)
    )
