"""Register the warehouse in the Spark catalog, so users and reporting tools can ``SELECT ... FROM dw.fact_sales``.

A store table consists of a list of folders, so it is exposed as a view over the folders that were current when it was
last registered. Views are read-only, so data cannot be modified or deleted through them.
"""

from __future__ import annotations

import logging
import posixpath
from functools import reduce
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillmart.schema import Table
from tillmart.sources.store import validate_name
from tillmart.sources.warehouse import LAYERS, Warehouse

log = logging.getLogger(__name__)

# Table property that identifies the store that owns a view.
_OWNER_PROPERTY = "tillmart.store"


def generate_unique_prefix() -> str:
    """Generate a namespace prefix that isolates a trial run from the rest of the catalog."""
    return f"trial_{uuid4().hex[:12]}_"


def register_tables(warehouse: Warehouse, prefix: str = "") -> None:
    """Create the three namespaces if missing and register the ten tables as views over their published files.

    No data is copied, modified or deleted, so this is safe to run after every load. An existing table of the same name
    that this warehouse doesn't own is skipped with a warning. ``prefix`` is prepended to the namespace names so that
    several warehouses can share one catalog.
    """
    spark = warehouse.spark
    for layer, store in warehouse.layers.items():
        namespace = validate_name(prefix + layer)
        snapshot = store.current()
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_sql_string(f'{store.root}/_catalog')}"
        )
        for table in LAYERS[layer]:
            name = f"{namespace}.{table.name}"
            if spark.catalog.tableExists(name) and _get_table_owner(
                spark, name
            ) != _get_store_id(store.root):
                log.warning(
                    "%s belongs to someone else and is left as it is; it doesn't show %s",
                    name,
                    store.root,
                )
                continue
            query = _build_select_sql(table, snapshot.folders.get(table.name, []))
            spark.sql(
                f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{_get_store_id(store.root)}') AS {query}"
            )


def list_tables(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return ``table_schema``, ``table_name`` and ``row_count`` for each table in the three namespaces, sorted."""
    count_dfs = [
        spark.table(f"{table.namespace}.{table.tableName}").agg(
            lit(layer).alias("table_schema"),
            lit(table.tableName).alias("table_name"),
            count("*").alias("row_count"),
        )
        for layer in LAYERS
        for table in spark.sql(
            f"SHOW TABLES IN {validate_name(prefix + layer)}"
        ).collect()
        if not table.isTemporary
    ]
    return reduce(DataFrame.union, count_dfs).orderBy("table_schema", "table_name")


def _get_table_owner(spark: SparkSession, name: str) -> str | None:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(_OWNER_PROPERTY)


def _get_store_id(root: str) -> str:
    """Hash the root path into a stable ID. Spark would redact the raw path in listings if it looked like a secret."""
    return uuid5(NAMESPACE_URL, root).hex


def _build_select_sql(table: Table, folders: list[str]) -> str:
    columns = (
        f"CAST({column if folders else 'NULL'} AS {dtype}) AS {column}"
        for column, dtype in table.types.items()
    )
    source = (
        f"FROM parquet.`{_build_glob_pattern(folders).replace('`', '``')}`"
        if folders
        else "LIMIT 0"
    )
    return f"SELECT {', '.join(columns)} {source}"


def _build_glob_pattern(folders: list[str]) -> str:
    """Combine folders into a ``parent/{a,b}`` glob so that they are all read in a single scan."""
    if len(folders) == 1:
        return folders[0]
    parent = posixpath.commonprefix(folders).rpartition("/")[0]
    return (
        parent + "/{" + ",".join(folder[len(parent) + 1 :] for folder in folders) + "}"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
