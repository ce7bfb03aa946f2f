"""Expressions for splitting CSV records into fields and parsing them into typed values.

Parsers return null for invalid input and never raise, leaving error handling to the caller. They are stricter than
a cast, which would also accept tabs, non-ASCII digits or a fractional value for an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from tillmart.schema import AMOUNT_TYPE

# Null markers written by spreadsheets and DataFrame libraries. A marker must match the entire field.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "null",
    "NULL",
    "None",
    "nan",
    "NaN",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER = r"\A *[+-]?\d+ *\z"
_NUMBER = r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
_SLASHED_DATE = r"\A *(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) *\z"
_QUOTED_TEXT = '"(?:[^"]++|"")*+'
_FIELD_AND_COMMA = f'((?:{_QUOTED_TEXT}")?+[^,]*+),'
_UNCLOSED_QUOTE = rf'\A(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}\z'


def split_record(record: Column) -> Column:
    """Split a CSV record into an array of all its raw fields, preserving quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA)
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes. Unquoted fields are unchanged."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)


def has_odd_quotes(line: Column) -> Column:
    """Return whether the line has an odd number of quotes, and so may open or close a multiline field."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a quoted field is still open at the end of the line."""
    return has_odd_quotes(line) & line.rlike(_UNCLOSED_QUOTE)


def unless_missing(text: Column) -> Column:
    """Replace empty strings and null markers with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def read_integer(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def read_amount(text: Column) -> Column:
    """Parse a decimal with an optional exponent, rounding to the nearest cent with ties away from zero.

    The string is cast directly to decimal, as going through a double would round 1.005 to 1.00. Near-zero amounts
    are replaced with 0 first, because rescaling ``1e-999999999`` to cents exactly would take hours.
    """
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    return when(
        text.rlike(_NUMBER),
        when(is_near_zero, lit("0")).otherwise(text).try_cast(AMOUNT_TYPE),
    )


def read_date(text: Column, day_first: Column | bool = False) -> Column:
    """Parse a valid calendar date in month/day/year format, or day/month/year where ``day_first`` is true."""
    iso = regexp_replace(
        text, _SLASHED_DATE, when(lit(day_first), "$3-$2-$1").otherwise("$3-$1-$2")
    )
    return when(text.rlike(_SLASHED_DATE), iso.try_cast("date"))
