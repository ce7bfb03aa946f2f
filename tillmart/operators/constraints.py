"""Validate declared constraints, which a database would enforce but Parquet does not.

Checks of the same type share one aggregation across all tables, and each reads only its own column. Values are
partially aggregated before the shuffle, so skewed foreign keys add no extra cost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, shiftright

from tillmart.schema import Table

Reader = Callable[[Table], DataFrame]


class ConstraintViolation(Exception):
    """Raised when rows violate a declared constraint."""


class _Check(NamedTuple):
    """A single constraint. For row-level checks, ``broken_if`` is a SQL predicate that matches invalid rows."""

    table: Table
    name: str
    column: str
    broken_if: str | None = None


# Checks are keyed by integer ID so that shuffled rows don't have to carry their names.
_Checks = Mapping[int, _Check]


def audit(
    read: Reader, tables: Iterable[Table], numbered: Mapping[Table, int] | None = None
) -> DataFrame:
    """Return ``table_name``, ``check_name``, ``column_name`` and ``violations`` for each constraint of ``tables``.

    The checks are ``unique`` (duplicates after the first occurrence), ``not_null``, ``foreign_key`` (orphaned rows)
    and ``computed``. Nulls only count against ``not_null`` and ``computed``. ``read`` loads the tables and their
    parent tables, whose keys must be integers.

    ``numbered`` maps tables whose keys must be 1 to n to their row count n, and adds that check. If n unique keys
    lie in that range they have no gaps, so foreign keys to them are validated by a range check, without a shuffle.
    """
    checks = dict(
        enumerate(
            check
            for table in tables
            for check in _declared_checks(table, numbered or {})
        )
    )
    checks_by_runner: dict[
        Callable[[Reader, _Checks], DataFrame], dict[int, _Check]
    ] = {}
    for check_id, check in checks.items():
        checks_by_runner.setdefault(_get_check_runner(check), {})[check_id] = check
    read = cache(read)
    counts = _union(
        runner(read, runner_checks)
        for runner, runner_checks in checks_by_runner.items()
    )

    zero_counts = counts.sparkSession.range(0, len(checks), numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    labels = ", ".join(
        f"struct('{check.table.name}' AS table_name, '{check.name}' AS check_name, '{check.column}' AS column_name)"
        for check in checks.values()
    )
    totals = (
        counts.filter("found > 0")
        .union(zero_counts)
        .groupBy("number")
        .agg(F.sum("found").alias("violations"))
    )
    return totals.withColumn("label", expr(f"array({labels})[number]")).select(
        "label.*", "violations"
    )


def require_valid(
    read: Reader, tables: Iterable[Table], numbered: Mapping[Table, int] | None = None
) -> None:
    """Raise :class:`ConstraintViolation` listing every failed constraint if :func:`audit` finds any."""
    failures = audit(read, tables, numbered).filter("violations > 0").collect()
    if failures:
        raise ConstraintViolation(
            "; ".join(
                f"{row.table_name}.{row.column_name}: {row.violations} fail {row.check_name}"
                for row in failures
            )
        )


def _declared_checks(table: Table, numbered: Mapping[Table, int]) -> list[_Check]:
    def build_out_of_range_predicate(column: str, key_table: Table) -> str | None:
        return (
            f"({column} < 1 OR {column} > {numbered[key_table]})"
            if key_table in numbered
            else None
        )

    checks = [_Check(table, "unique", column) for column in table.unique]
    checks += [
        _Check(table, "not_null", column, f"{column} IS NULL")
        for column in table.not_null
    ]
    for column, parent in table.parents.items():
        checks.append(
            _Check(
                table,
                "foreign_key",
                column,
                build_out_of_range_predicate(column, parent),
            )
        )
    for column, expression in table.computed.items():
        checks.append(
            _Check(table, "computed", column, f"{column} IS DISTINCT FROM {expression}")
        )
    if table in numbered:
        checks.append(
            _Check(
                table,
                "numbered",
                table.key,
                build_out_of_range_predicate(table.key, table),
            )
        )
    return checks


def _get_check_runner(check: _Check) -> Callable[[Reader, _Checks], DataFrame]:
    """Return the runner for this check type. Runners output check IDs (``number``) and violation counts (``found``)."""
    if check.broken_if:
        return _count_invalid_rows
    if check.name == "foreign_key":
        return _count_orphans
    return (
        _count_duplicate_ids
        if check.table.types[check.column] in ("int", "bigint")
        else _count_duplicate_values
    )


def _count_invalid_rows(read: Reader, checks: _Checks) -> DataFrame:
    """Count row-level violations. Predicate pushdown lets Spark skip valid row groups using Parquet statistics."""

    def check_table(table: Table) -> DataFrame:
        predicates = {
            check_id: check.broken_if
            for check_id, check in checks.items()
            if check.table is table
        }
        stack_args = ", ".join(
            f"{check_id}, IF({predicate}, 1L, 0L)"
            for check_id, predicate in predicates.items()
        )
        invalid_df = read(table).filter(" OR ".join(predicates.values()))
        return invalid_df.selectExpr(
            f"stack({len(predicates)}, {stack_args}) AS (number, found)"
        )

    return _union(
        map(check_table, dict.fromkeys(check.table for check in checks.values()))
    )


def _count_duplicate_ids(read: Reader, checks: _Checks) -> DataFrame:
    """Count duplicate IDs using 64-bit bitmaps, which reduces the shuffle size by up to 64x."""
    ids = _union(
        _select_non_null_values(read(check.table), check.column, check_id)
        for check_id, check in checks.items()
    )
    duplicate_count = expr(
        "count(*) - bit_count(bit_or(shiftleft(1L, int(value & 63)))) AS found"
    )
    return (
        ids.groupBy("number", shiftright("value", 6))
        .agg(duplicate_count)
        .select("number", "found")
    )


def _count_duplicate_values(read: Reader, checks: _Checks) -> DataFrame:
    values = _union(
        _select_non_null_values(read(check.table), check.column, check_id, "string")
        for check_id, check in checks.items()
    )
    return (
        values.groupBy("number", "value")
        .agg(expr("count(*) - 1 AS found"))
        .drop("value")
    )


def _count_orphans(read: Reader, checks: _Checks) -> DataFrame:
    parents = {
        check_id: check.table.parents[check.column]
        for check_id, check in checks.items()
    }
    parent_keys = _union(
        _select_non_null_values(read(parent), parent.key, check_id)
        for check_id, parent in parents.items()
    )
    foreign_keys = _union(
        _select_non_null_values(read(check.table), check.column, check_id)
        for check_id, check in checks.items()
    )
    key_counts = foreign_keys.groupBy("number", "value").agg(count("*").alias("found"))
    return key_counts.join(parent_keys, ["number", "value"], "left_anti").drop("value")


def _select_non_null_values(
    df: DataFrame, column: str, check_id: int, sql_type: str = "bigint"
) -> DataFrame:
    return df.filter(f"{column} IS NOT NULL").selectExpr(
        f"{check_id} AS number", f"{sql_type}({column}) AS value"
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
