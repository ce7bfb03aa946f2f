"""Skew-tolerant joins from child rows to a parent table.

A shuffle join sends all rows for a key to one partition. Adaptive query execution can split a skewed partition, but
not when the parents come directly from an aggregation, when the next step requires the join's partitioning, or when
the rows are duplicates that compress to almost nothing. Instead, hot keys are detected by sampling and salted: their
rows are spread across all partitions, and their parent rows are replicated to each.

Sampling and size estimates only affect how the work is distributed, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillmart.functions.names import named, unique_column_name
from tillmart.session import fits_broadcast, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01

# Key counts below this threshold may be sampling noise.
_MIN_SIGHTINGS = 10

# No key outside the 1000 most frequent can account for more than 0.1% of the rows.
_MAX_HOT_KEYS = 1000

# Salts are hash-partitioned. With too few, collisions would overload some partitions and leave others without any.
_MIN_SALTS = 256

# Cache hot keys so that a DataFrame joined repeatedly, such as in a loop, is sampled only once.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], list[int]]] = (
    WeakKeyDictionary()
)


def lookup(
    rows: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Return ``rows.join(parents, on, how)`` for an inner or left join, salting hot keys to avoid skew.

    If ``parents`` fits the session's broadcast threshold, Spark is left to broadcast it, so select only the columns
    you need. Otherwise ``rows`` is sampled. If it is expensive to compute, pass a table with a similar key
    distribution as ``like`` to sample instead.

    Filter ``rows`` first, as Spark doesn't push filters past the salt. The salt is derived from the first non-key
    column, so that column should vary and be needed downstream anyway.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of a parent")
    keys = (on,) if isinstance(on, str) else tuple(on)
    hot_hashes = (
        []
        if fits_broadcast(parents)
        else _find_hot_keys(rows if like is None else like, keys)
    )
    if not hot_hashes:
        return rows.join(parents, list(keys), how)

    row_salt, parent_salt = _build_salt_columns(rows, keys, hot_hashes)
    return (
        rows.withColumns(row_salt)
        .join(parents.withColumns(parent_salt), [*keys, *row_salt], how)
        .drop(*row_salt)
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner `lookup` that takes the parents. ``rows`` is salted, shuffled and sorted only once.

    It stays cached until the context exits. Partitions on a lost executor are recomputed, so ``rows`` should be a
    table scan.
    """
    if fits_broadcast(rows):
        yield lambda parents: rows.join(parents, on)
        return
    hot_hashes = _find_hot_keys(rows, (on,))
    row_salt, parent_salt = (
        _build_salt_columns(rows, (on,), hot_hashes) if hot_hashes else ({}, {})
    )
    keys = [on, *row_salt]
    partitioned = (
        rows.withColumns(row_salt)
        .repartition(get_shuffle_partitions(rows.sparkSession), *keys)
        .sortWithinPartitions(keys)
    )
    try:
        # Spark only knows the partitioning of a cached DataFrame once it is materialized.
        partitioned.persist().count()
        yield lambda parents: partitioned.join(
            parents.withColumns(parent_salt), keys
        ).drop(*row_salt)
    finally:
        partitioned.unpersist()


def has_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate matching ``key`` values estimated by sampling to fill at least half a partition."""
    hot_hashes = _find_hot_keys(rows, (key,))
    return _hash_keys((key,)).isin(hot_hashes) if hot_hashes else lit(False)


def _build_salt_columns(
    rows: DataFrame, keys: tuple[str, ...], hot_hashes: list[int]
) -> tuple[dict, dict]:
    """Build two salt columns with the same name: one distributes hot-key rows, the other replicates their parents."""
    num_salts = max(get_shuffle_partitions(rows.sparkSession), _MIN_SALTS)
    is_hot = _hash_keys(keys).isin(hot_hashes)
    salt_name = unique_column_name(rows, "_salt")
    row_salt = when(is_hot, _salt(rows, keys, num_salts)).otherwise(0)
    parent_salt = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return {salt_name: row_salt}, {salt_name: parent_salt}


def _salt(rows: DataFrame, keys: tuple[str, ...], num_salts: int) -> Column:
    """Hash the first non-key column (to spread a partition's rows) and the partition ID (to spread exact duplicates).

    Unlike a random salt, this is deterministic, so a retried task sends its rows to the same partitions.
    """
    hash_columns = [
        named(column)
        for column, dtype in rows.dtypes
        if column not in keys and "map<" not in dtype
    ][:1]
    return pmod(F.hash(spark_partition_id(), *hash_columns), lit(num_salts))


def _find_hot_keys(rows: DataFrame, keys: tuple[str, ...]) -> list[int]:
    """Return the hashes of keys that would each fill at least half a partition. Small tables are skipped."""
    cached = _hot_key_cache.setdefault(rows, {})
    if keys not in cached and not fits_broadcast(rows):
        sample = rows.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
        counts = sample.select(_hash_keys(keys).alias("key")).rollup("key").count()
        top_counts = dict(counts.orderBy(desc("count"), "key").take(_MAX_HOT_KEYS + 1))
        skew_threshold = (
            top_counts.pop(None, 0) / get_shuffle_partitions(rows.sparkSession) / 2
        )
        cached[keys] = [
            key
            for key, count in top_counts.items()
            if count >= max(skew_threshold, _MIN_SIGHTINGS)
        ]
    return cached.get(keys, [])


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so that equal int and bigint values get the same hash."""
    return xxhash64(*(col(key).cast("string") for key in keys))
