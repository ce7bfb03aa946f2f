"""Insert into the operational tables, enforcing their unique, not-null and foreign key constraints.

Only incoming rows are validated, so violations in existing rows never block a valid insert. Each check reads one
column of a stored table, and large tables are pruned using the incoming values. IDs are compared as 64-bit bitmap
blocks with one bit per ID, which leaves up to 64 times fewer rows to shuffle and look up.
"""

from __future__ import annotations

import logging
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    shiftright,
    when,
)

from tillmart.operators.constraints import ConstraintViolation
from tillmart.operators.lookup import lookup
from tillmart.schema import Table
from tillmart.session import fits_broadcast, run_concurrently
from tillmart.sources.scratch import COMPACT_WRITE_OPTIONS, materialize
from tillmart.sources.store import Draft, Snapshot, Store

log = logging.getLogger(__name__)

_VIOLATION_TYPES = ("missing_value", "repeated_id", "repeated_key", "missing_parent")


class InsertResult(NamedTuple):
    """Summary of an insert. Violations are counted in rows, and a row may have several types of violation."""

    offered_rows: int
    repeated_ids: int
    repeated_keys: int
    missing_parents: int
    offending_rows: int
    was_refused: bool
    stored_rows: int


def insert(draft: Draft, table: Table, rows: DataFrame) -> DataFrame:
    """Append rows and return them as written, or raise `ConstraintViolation` listing each violated constraint."""
    prior_snapshot = Snapshot(draft.spark, draft.version, dict(draft.folders), {})
    written = draft.append(table.unconstrained, rows)
    if error_message := _describe_violated_constraints(
        written, _find_violating_values(written, prior_snapshot, table), table
    ):
        raise ConstraintViolation(error_message)
    return written


def insert_or_quarantine(
    store: Store, table: Table, incoming: DataFrame
) -> InsertResult:
    """Atomically insert rows with their supplied IDs, quarantining any that violate a constraint.

    If validation fails, the invalid rows are written in full to ``<table>_quarantine`` with a ``faults`` column, and
    the valid rows are inserted in the same transaction. Validation runs before writing, so a rejected batch wastes
    no write. The rows are read more than once, so ``incoming`` should be a table scan.
    """
    store.create(table, *table.parents.values())
    incoming = incoming.select(
        *(col(column).cast(sql_type) for column, sql_type in table.types.items())
    )
    with store.transaction() as draft:
        checks = _find_violating_values(incoming, draft, table)
        violations = dict(
            zip(
                checks,
                run_concurrently(
                    draft.spark, *(partial(materialize, df) for df in checks.values())
                ),
            )
        )
        if error_message := _describe_violated_constraints(incoming, violations, table):
            log.warning("insert refused: %s", error_message)
            counts = _quarantine(
                draft, table, _flag_violations(incoming, violations, table)
            )
        else:
            counts = (insert(draft, table, incoming).count(), 0, 0, 0, 0)
    return InsertResult(
        *counts, was_refused=counts[-1] > 0, stored_rows=draft.read(table).count()
    )


def _quarantine(draft: Draft, table: Table, flagged: DataFrame) -> tuple[int, ...]:
    """Quarantine invalid rows and insert the rest. Returns the counts for the leading fields of `InsertResult`."""
    is_invalid = greatest(*_VIOLATION_TYPES)
    counts = flagged.agg(
        count("*"), *map(count_if, _VIOLATION_TYPES[1:]), count_if(is_invalid)
    ).first()
    # Unlike array_compact, array_remove supports whole-stage code generation.
    labels = array_remove(
        array(*(when(col(name), name).otherwise("") for name in _VIOLATION_TYPES)), ""
    )
    invalid_rows = flagged.filter(is_invalid).select(
        *table.columns, labels.alias("faults")
    )
    draft.append(Table.like(f"{table.name}_quarantine", invalid_rows), invalid_rows)
    if counts[-1] < counts[0]:
        insert(draft, table, flagged.filter(~is_invalid))
    return tuple(counts)


def _describe_violated_constraints(
    incoming: DataFrame, violations: dict[str, DataFrame], table: Table
) -> str:
    """Return a message listing the constraints that the incoming rows violate, or an empty string if there are none."""
    labels = (
        violations[column].select(lit(f"{column}: {violation_type}"))
        for column, violation_type in _get_violation_types(table).items()
    )
    null_labels = (
        when(isnull(column), f"{column}: missing_value") for column in table.not_null
    )
    incomplete_rows = incoming.filter(
        " OR ".join(f"{column} IS NULL" for column in table.not_null)
    )
    all_labels = (
        reduce(
            DataFrame.union,
            labels,
            incomplete_rows.select(explode(array(*null_labels))),
        )
        .dropna()
        .distinct()
    )
    return "; ".join(
        sorted(f"{table.name}.{label}" for (label,) in all_labels.collect())
    )


def _get_violation_types(table: Table) -> dict[str, str]:
    """Map each unique key and foreign key column to its violation type."""
    return dict(zip(table.unique, ("repeated_id", "repeated_key"))) | dict.fromkeys(
        table.parents, "missing_parent"
    )


def _find_violating_values(
    incoming: DataFrame, snapshot: Snapshot, table: Table
) -> dict[str, DataFrame]:
    """Return the incoming values that violate each unique or foreign key, as (``block``, ``bits``) bitmaps.

    Partial aggregation merges equal values before the shuffle, so a heavily referenced parent key causes no skew.
    """
    violations = {}
    for column, reference_table in {
        **dict.fromkeys(table.unique, table),
        **table.parents,
    }.items():
        incoming_keys = incoming.select(column).filter(isnotnull(column))
        existing_keys = _prune_stored_values(
            snapshot.read(reference_table).select(column), incoming_keys
        )
        (block, bitmask), zero = _get_bitmap_position(table, column), lit(0).cast(
            "bigint"
        )
        key_bits = (
            incoming_keys.select(block, bitmask, zero)
            .union(existing_keys.select(block, zero, bitmask))
            .toDF("block", "offered", "stored")
        )
        bitmaps = (
            _find_duplicate_keys(key_bits)
            if column in table.unique
            else _find_orphan_keys(key_bits)
        )
        violations[column] = bitmaps.filter("bits != 0")
    return violations


def _get_bitmap_position(table: Table, column: str) -> tuple[Column, Column]:
    """Return the bitmap block and bitmask expressions for a column. Each non-integer value gets its own block."""
    if table.types[column] not in ("int", "bigint"):
        return col(column), lit(1).cast("bigint")
    return shiftright(column, 6), expr(f"shiftleft(1L, int({column} & 63))")


def _find_orphan_keys(key_bits: DataFrame) -> DataFrame:
    return key_bits.groupBy("block").agg(
        expr("bit_or(offered) & ~bit_or(stored) AS bits")
    )


def _find_duplicate_keys(key_bits: DataFrame) -> DataFrame:
    """Find duplicate keys, counting per key only in blocks that have more incoming rows than distinct values."""
    has_duplicates_sql = (
        "count_if(offered != 0) > bit_count(bit_or(offered)) AS has_repeats"
    )
    blocks = key_bits.groupBy("block").agg(
        expr("bit_or(offered) & bit_or(stored) AS bits"), expr(has_duplicates_sql)
    )
    blocks = materialize(blocks.filter("bits != 0 OR has_repeats"))
    blocks_with_duplicates = blocks.filter("has_repeats").select("block")
    if blocks_with_duplicates.isEmpty():
        return blocks.drop("has_repeats")
    candidates = lookup(
        key_bits.filter("offered != 0"),
        materialize(blocks_with_duplicates),
        "block",
        "left_semi",
    )
    duplicates = (
        candidates.groupBy("block", "offered").count().filter("count > 1").drop("count")
    )
    return (
        blocks.drop("has_repeats")
        .union(duplicates)
        .groupBy("block")
        .agg(bit_or("bits").alias("bits"))
    )


def _prune_stored_values(
    existing_keys: DataFrame, incoming_keys: DataFrame
) -> DataFrame:
    """Cheaply prune existing keys that cannot match ``incoming_keys``. Small tables aren't worth the extra jobs."""
    if fits_broadcast(existing_keys):
        return existing_keys
    ((column, sql_type),) = existing_keys.dtypes
    if sql_type != "string":
        existing_keys = existing_keys.filter(
            col(column).between(
                *incoming_keys.agg(F.min(column), F.max(column)).first()
            )
        )
    return (
        existing_keys.join(incoming_keys, column, "left_semi")
        if fits_broadcast(incoming_keys)
        else existing_keys
    )


def _flag_violations(
    incoming: DataFrame, violations: dict[str, DataFrame], table: Table
) -> DataFrame:
    """Add a flag per violation type to the incoming rows, materializing the result if it requires a shuffle."""
    joined, needs_shuffle = incoming, False
    flags = dict.fromkeys(_VIOLATION_TYPES, lit(False)) | {
        "missing_value": greatest(*map(isnull, table.not_null))
    }
    for column, violation_type in _get_violation_types(table).items():
        if not violations[column].isEmpty():
            (block, bitmask), bits_column = (
                _get_bitmap_position(table, column),
                f"bits_of_{column}",
            )
            bitmaps = violations[column].withColumnRenamed("bits", bits_column)
            blocks = incoming.select(block.alias("block"))
            joined = lookup(
                joined.withColumn("block", block), bitmaps, "block", "left", like=blocks
            )
            flags[violation_type] |= coalesce(
                col(bits_column).bitwiseAND(bitmask) != 0, lit(False)
            )
            needs_shuffle |= not fits_broadcast(bitmaps)
    flagged = joined.select(
        *table.columns,
        *(flag.alias(violation_type) for violation_type, flag in flags.items()),
    )
    return materialize(flagged, **COMPACT_WRITE_OPTIONS) if needs_shuffle else flagged
