"""Column name helpers for DataFrames with arbitrary caller-defined columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
