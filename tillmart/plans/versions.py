"""Diff two published mart versions. Surrogate key changes are ignored because every load regenerates the keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillmart.functions.money import sum_or_zero
from tillmart.operators.lookup import has_hot_key, lookup
from tillmart.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SHIP_MODE,
    DIMENSION_TABLES,
    FACT_SALES,
    TOTAL_TYPE,
    Table,
)
from tillmart.sources.scratch import materialize
from tillmart.sources.store import Snapshot

# Number of salt buckets used to compare a skewed order.
_NUM_SALTS = 1024


def mart_differences(old: Snapshot, new: Snapshot) -> DataFrame:
    """Return row counts and sales for each table and business key that was ``added``, ``removed`` or ``changed``.

    Facts are compared per order: any difference in its lines, except row order, is a change. Comparisons are null-safe.
    """
    facts = (
        df.select(*FACT_SALES.attributes)
        for df in (_remap_fact_keys(old, new), new.read(FACT_SALES))
    )
    is_hot_key = has_hot_key(
        old.read(FACT_SALES).union(new.read(FACT_SALES)), "dd_order_id"
    )
    diffs = [_diff_table(FACT_SALES, "dd_order_id", *facts, is_hot_key)]
    for table in DIMENSION_TABLES:
        key = table.key if table is DIM_DATE else table.business_key
        members = (
            mart.read(table).select(key, *table.attributes) for mart in (old, new)
        )
        diffs.append(_diff_table(table, key, *members, lit(False)))
    return reduce(DataFrame.union, diffs)


def _remap_fact_keys(old: Snapshot, new: Snapshot) -> DataFrame:
    """Remap the old facts to the new mart's surrogate keys. Removed dimension members get their old key, negated.

    Business keys are unique in a published mart, so the new facts need no join and neither side needs the string keys.
    """
    facts = original_facts = old.read(FACT_SALES).select(*FACT_SALES.attributes)
    for table in (DIM_PRODUCT, DIM_CUSTOMER, DIM_SHIP_MODE):
        new_keys = new.read(table).select(
            table.business_key, col(table.key).alias("new_key")
        )
        joined = old.read(table).join(new_keys, table.business_key, "left")
        key_mapping = materialize(
            joined.selectExpr(table.key, f"coalesce(new_key, -{table.key}) AS new_key")
        )
        facts = lookup(facts, key_mapping, table.key, "left", like=original_facts)
        facts = facts.withColumn(table.key, col("new_key")).select(
            *FACT_SALES.attributes
        )
    return facts


def _diff_table(
    table: Table, key: str, old: DataFrame, new: DataFrame, is_hot_key: Column
) -> DataFrame:
    """Diff two table versions without a join by counting identical rows in their union. Hot keys are salted.

    The rows are shuffled once, by key and salt. Only changed or salted keys reach the final aggregation.
    """
    combined = old.withColumn("is_new", lit(False)).union(
        new.withColumn("is_new", lit(True))
    )
    salt = when(is_hot_key, pmod(xxhash64(*old.columns), lit(_NUM_SALTS)))
    grouped = (
        combined.withColumn("part", salt)
        .repartition(key, "part")
        .groupBy("part", *old.columns)
    )
    row_counts = grouped.agg(
        expr("count_if(NOT is_new) AS old"), count_if("is_new").alias("new")
    )
    sides = ("old", "new")
    has_sales = table is FACT_SALES
    per_salt = row_counts.groupBy(key, "part").agg(
        expr("bool_or(old != new) AS differs"),
        *(F.sum(side).alias(side) for side in sides),
        *(
            F.sum(col("sales") * col(side)).alias(f"{side}_sales")
            for side in sides
            if has_sales
        ),
    )
    sales = {
        side: sum_or_zero(f"{side}_sales") if has_sales else lit(None).cast(TOTAL_TYPE)
        for side in sides
    }
    candidates = per_salt.filter("differs OR part IS NOT NULL")
    per_key = candidates.groupBy(key).agg(
        bool_or("differs").alias("differs"),
        *(F.sum(side).alias(f"{side}_rows") for side in sides),
        *(amount.alias(f"{side}_sales") for side, amount in sales.items()),
    )
    return per_key.filter("differs").select(
        lit(table.name).alias("table_name"),
        col(key).cast("string").alias("business_key"),
        expr(
            "IF(old_rows = 0, 'added', IF(new_rows = 0, 'removed', 'changed')) AS change_kind"
        ),
        *("old_rows", "new_rows", "old_sales", "new_sales"),
    )
