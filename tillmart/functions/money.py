"""Exact arithmetic on monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from tillmart.schema import TOTAL_TYPE


def total(amount: Column | str) -> Column:
    """Return the exact sum, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum, or 0 if there are no non-null values."""
    return coalesce_zero(total(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0. Decimal division would lose precision."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
