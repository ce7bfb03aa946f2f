"""Calendar expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, floor, month, quarter, weekday, year


def date_key(day: Column | str) -> Column:
    """Return the date dimension key, an integer in yyyymmdd format."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def day_of_week(day: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return day_of_week(day) >= 6


# Functions that derive the date dimension attributes, keyed by column name.
DATE_PART_FUNCTIONS: dict[str, Callable[[Column | str], Column]] = {
    "year": year,
    "quarter": quarter,
    "month": month,
    "day": dayofmonth,
    "day_of_week": day_of_week,
    "is_weekend": is_weekend,
}


def month_number(day: Column | str) -> Column:
    """Return the months since January of year 0, so consecutive months differ by 1 across year boundaries."""
    return year(day) * 12 + month(day) - 1


def split_month_number(column_name: str) -> list[Column]:
    """Split a :func:`month_number` column into ``year`` and ``month`` columns."""
    months = col(column_name)
    return [
        floor(months / 12).cast("int").alias("year"),
        (months % 12 + 1).alias("month"),
    ]
