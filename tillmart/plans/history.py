"""Track the attribute values that upserts overwrite, and measure the impact on reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    first,
    isnull,
    lag,
    last,
    lead,
    row_number,
    struct,
    when,
)

from tillmart.functions.money import total, sum_or_zero
from tillmart.operators.merge import max_per_key
from tillmart.plans.normalize import (
    deduplicate_staged_records,
    select_staged_attributes,
)
from tillmart.reports.sales import OperationalSales
from tillmart.schema import CLIENTE, ENTITIES, Table
from tillmart.sources.store import Snapshot
from tillmart.sources.warehouse import OperationalTables


def change_log(staged: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return one row per existing customer or product attribute value that upserting the batch would change.

    ``change_kind`` is ``filled``, ``replaced`` or ``erased``. Watch for ``erased``: a null overwrites a known value.
    """
    changes = (
        _get_attribute_changes(entity, table, staged, snapshot.read(table))
        for entity, table in ENTITIES.items()
    )
    change_kind = (
        when(isnull("old_value"), "filled")
        .when(isnull("new_value"), "erased")
        .otherwise("replaced")
    )
    return reduce(DataFrame.union, changes).withColumn("change_kind", change_kind)


def restated_sales(
    changes: DataFrame,
    source: OperationalTables,
    attributes: tuple[str, ...] = ("region", "segment", "category"),
) -> DataFrame:
    """Sum the historical sales that ``changes`` from :func:`change_log` reassign to a different attribute value.

    The mart stores only current attributes (SCD Type 1), so changing a customer's region, for example, restates all
    their earlier sales, and previously published reports no longer match.
    """
    sales = OperationalSales(source)
    sales_total = total("sales").alias("sales")
    customer_sales = sales.per_customer([], sales_total).selectExpr(
        "'customer'", "customer_id", "sales"
    )
    product_sales = sales.per_product([], sales_total).selectExpr(
        "'product'", "product_id", "sales"
    )
    return (
        changes.filter(col("attribute").isin(*attributes))
        .join(
            customer_sales.union(product_sales).toDF("entity", "business_key", "sales"),
            ["entity", "business_key"],
        )
        .groupBy("attribute", "old_value", "new_value")
        .agg(count("*").alias("member_count"), total("sales").alias("moved_sales"))
    )


def _get_attribute_changes(
    entity: str, table: Table, staged: DataFrame, existing: DataFrame
) -> DataFrame:
    joined = existing.alias("old").join(
        deduplicate_staged_records(staged, table).alias("new"), table.business_key
    )
    stack_args = ", ".join(
        f"'{attribute}', old.{attribute}, new.{attribute}"
        for attribute in table.attributes
    )
    return joined.selectExpr(
        f"'{entity}' AS entity",
        f"{table.business_key} AS business_key",
        f"stack({len(table.attributes)}, {stack_args}) AS (attribute, old_value, new_value)",
    ).filter("old_value IS DISTINCT FROM new_value")


def build_customer_history(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer history that results from applying the loads in date order.

    A version is valid from its load date (null for the existing row) up to but excluding the next version's.
    Each load is first deduplicated by customer, so a window partition has at most one row per load date.
    """
    attributes = CLIENTE.attributes
    staged_states = max_per_key(
        select_staged_attributes(staged, CLIENTE, "load_date"),
        ["customer_id", "load_date"],
        attributes,
    )
    states = staged_states.unionByName(
        customers.drop(CLIENTE.key), allowMissingColumns=True
    )

    customer_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first("load_date")
    )
    state = struct(*attributes)
    valid_to = lead("load_date").over(customer_window)
    version_starts = states.withColumn(
        "unchanged", state.eqNullSafe(lag(state).over(customer_window))
    ).filter("NOT unchanged")
    return version_starts.select(
        "customer_id",
        row_number().over(customer_window).alias("version_no"),
        *attributes,
        col("load_date").alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", isnull("valid_to"))


def compare_historical_and_current_sales(
    staged: DataFrame, versions: DataFrame, attribute: str = "region"
) -> DataFrame:
    """Aggregate staged sales by the customer's ``attribute`` as of the order date and by its current value.

    ``versions`` comes from :func:`build_customer_history`. Orders that predate a customer's first version are
    attributed to that version. The as-of join is a window over the union of daily totals and versions, so even the
    busiest customer has at most two rows per day, and no range join is needed.
    """
    daily_sales = (
        select_staged_attributes(
            staged.filter("order_date IS NOT NULL"), CLIENTE, "order_date", "sales"
        )
        .groupBy("customer_id", col("order_date").alias("day"))
        .agg(count("*").alias("lines"), total("sales").alias("sales"))
    )
    # Wrap the attribute in a struct to distinguish a version with a null value from a row with no version.
    version_starts = versions.select(
        "customer_id",
        col("valid_from").alias("day"),
        struct(attribute).alias("version"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first("day"), asc_nulls_first("lines")
    )
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_version = first("version", ignorenulls=True)
    last_version = last("version", ignorenulls=True)
    attribute_columns = {
        f"{attribute}_then": coalesce(
            last_version.over(running_window), first_version.over(unbounded_window)
        )[attribute],
        f"{attribute}_now": last_version.over(unbounded_window)[attribute],
    }
    return (
        daily_sales.unionByName(version_starts, allowMissingColumns=True)
        .withColumns(attribute_columns)
        .filter("lines IS NOT NULL")
        .groupBy(*attribute_columns)
        .agg(
            F.sum("lines").alias("line_count"),
            sum_or_zero("sales").alias("total_sales"),
        )
    )
