"""Value-level tests for column expressions. All malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, explode, lit

from tillmart.functions.dates import date_key, day_of_week, is_weekend, month_number
from tillmart.functions.fields import (
    NULL_MARKERS,
    read_amount,
    read_date,
    read_integer,
    unless_missing,
)
from tillmart.functions.text import ascii_lower, clean_key, clean_text


def assert_maps(spark, function, expected: dict) -> None:
    input_df = spark.range(1).select(explode(lit(list(expected))).alias("text"))
    assert dict(input_df.select("text", function(col("text"))).collect()) == expected


def test_clean_key_removes_only_ascii_whitespace(spark):
    expected = {
        " AB  12 ": "AB12",
        "a\t\n\x0b\x0c\rb": "ab",
        "a\xa0b": "a\xa0b",
        " ": "",
        None: None,
    }
    assert_maps(spark, clean_key, expected)


def test_clean_text_trims_only_leading_and_trailing_spaces(spark):
    assert_maps(
        spark,
        clean_text,
        {
            " a  b ": "a  b",
            "\tX ": "\tX",
            "\xa0": "\xa0",
            "   ": None,
            "": None,
            None: None,
        },
    )


def test_ascii_lower_lowercases_only_ascii_letters(spark):
    assert_maps(spark, ascii_lower, {"ÉVA Ω-Z": "Éva Ω-z"})


def test_null_marker_must_match_entire_field(spark):
    unchanged_cases = {text: text for text in (" NA", "na", " ", "0")}
    assert_maps(spark, unless_missing, dict.fromkeys(NULL_MARKERS) | unchanged_cases)


def test_read_integer_parses_only_valid_bigints(spark):
    invalid_cases = dict.fromkeys(("1.0", "1e3", "\t1", "1 1", "٣", "-", str(2**63)))
    assert_maps(
        spark, read_integer, {" +007 ": 7, str(-(2**63)): -(2**63), **invalid_cases}
    )


def test_read_amount_rounds_half_away_from_zero(spark):
    valid_cases = {
        "1.005": "1.01",
        "-0.005": "-0.01",
        "0.0049": "0",
        " .5 ": "0.5",
        "5.": "5",
        "1.2E+2": "120",
    }
    valid_cases |= {
        "999999999999.994": "999999999999.99",
        "1e-999999999": "0",
        "0e999999999": "0",
    }
    invalid_cases = dict.fromkeys(
        ("999999999999.995", "1e999999999", "1,5", "Infinity", "1d", "e5", ".", "\t1")
    )
    assert_maps(
        spark,
        read_amount,
        {text: Decimal(value) for text, value in valid_cases.items()} | invalid_cases,
    )


def test_read_date_parses_only_valid_complete_dates(spark):
    invalid_cases = dict.fromkeys(("2/29/2023", "13/6/2017", "0/1/2020", "1/1/0000"))
    invalid_cases |= dict.fromkeys(("1/1/25", "2025-01-03", "1/1/2025 9:00"))
    assert_maps(
        spark,
        read_date,
        {
            " 2/29/2024 ": date(2024, 2, 29),
            "03/04/2025": date(2025, 3, 4),
            **invalid_cases,
        },
    )
    day_first_cases = {
        "03/04/2025": date(2025, 4, 3),
        "13/6/2017": date(2017, 6, 13),
        "6/13/2017": None,
    }
    assert_maps(spark, lambda text: read_date(text, day_first=True), day_first_cases)


def test_calendar_attributes(spark):
    assert_maps(spark, date_key, {"2024-01-07": 20240107, None: None})
    assert_maps(spark, day_of_week, {"2024-01-07": 7, "2024-01-08": 1})
    assert_maps(
        spark,
        is_weekend,
        {
            "2024-01-05": False,
            "2024-01-06": True,
            "2024-01-07": True,
            "2024-01-08": False,
        },
    )
    assert_maps(spark, month_number, {"2023-12-31": 24287, "2024-01-01": 24288})
