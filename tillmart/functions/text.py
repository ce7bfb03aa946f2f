"""Cleansing of staged text.

*Space* means U+0020 only. *ASCII whitespace* also includes tabs and line breaks. Non-breaking spaces, case and
Unicode normalization form are preserved, as they may be the only difference between two accounts.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, translate, trim

from tillmart.schema import SOURCE_LINE


def clean_key(text: Column | str) -> Column:
    """Remove all ASCII whitespace, including internal whitespace. An empty result is still a valid key."""
    return regexp_replace(text, r"\s+", "")


def clean_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


_KEY_CLEANERS = {"customer_id": clean_key, "product_id": clean_key, "order_id": trim}


def clean_columns(*columns: str) -> list[Column | str]:
    """Apply the matching cleansing rule to each given staging column. Non-string columns are unchanged."""
    return [
        (
            _KEY_CLEANERS.get(column, clean_text)(column).alias(column)
            if is_text_column(column)
            else column
        )
        for column in columns
    ]


def is_text_column(column: str) -> bool:
    """Return whether ``column`` is a string column in the source schema."""
    return SOURCE_LINE.types.get(column) == "string"
