"""Assign consecutive surrogate keys in parallel."""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tillmart.sources.scratch import COMPACT_WRITE_OPTIONS, materialize

# monotonically_increasing_id() stores the partition ID in the upper bits and the row's position in the lower bits.
_POSITION_BITS = 33


class KeyAssignment(NamedTuple):
    """Rows with their keys assigned, and the high-water mark for the next assignment."""

    rows: DataFrame
    last: int


def assign_keys(df: DataFrame, key: str, after: int = 0) -> KeyAssignment:
    """Assign unique, consecutive keys starting at ``after + 1`` to rows where ``key`` is missing or null.

    Rows are numbered within each partition and written to shared storage, so a task retry cannot renumber rows that
    were already used. Per-partition offsets make the numbers global. Rows are never shuffled, and only one count per
    partition is collected. Also returns the last key assigned, or ``after`` if there was none.
    """
    if key in df.columns:
        df = df.sortWithinPartitions(col(key).isNotNull())
    else:
        df = df.select(lit(None).cast("bigint").alias(key), "*")
    indexed = materialize(
        df.withColumn("_place", monotonically_increasing_id()), **COMPACT_WRITE_OPTIONS
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    null_counts = dict(
        indexed.filter(col(key).isNull()).groupBy(partition_id).count().collect()
    )

    offsets = [after + 1]
    for partition in range(max(null_counts, default=-1) + 1):
        offsets.append(offsets[-1] + null_counts.get(partition, 0))
    # Pass the offsets as JSON so the plan has a single literal rather than one expression per partition.
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), partition_id)
    position = col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)
    return KeyAssignment(
        indexed.withColumn(key, coalesce(key, offset + position)).drop("_place"),
        offsets[-1] - 1,
    )
