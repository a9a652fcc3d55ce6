"""Tests for data cleaning and schema transformations."""

import calendar
import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, month

from tallymart.operators import repairs, shaping
from tallymart.schemas import BIGINT, DATE, INT, TEXT, build_schema
from tests.support import day, make_df, get_physical_plan, rows_of, settings

# Synthetic date strings, most of them deliberately malformed.
VALID_DATES = {
    "05-03-2024": "2024-03-05",
    "5-3-2024": "2024-03-05",
    "  29-02-2024 ": "2024-02-29",
    "01-01-0001": "0001-01-01",
    "10-10-1582": "1582-10-10",
    "31-12-9999": "9999-12-31",
}
INVALID_DATES = [
    "",
    "29-02-2023",
    "00-00-0000",
    "01-01-0000",
    "12-25-2024",
    "2024-03-05",
    "05/03/2024",
    "05-03-24",
    "005-03-2024",
    "05-03--2024",
    "05-03-2024 tbc",
    "05-03-2024\n",
    "\t05-03-2024",
    "٠٥-٠٣-٢٠٢٤",
]


def test_parse_dates_accepts_only_valid_day_first_dates(spark):
    df = make_df(
        spark,
        "text string, day string",
        [(t, t) for t in [*VALID_DATES, *INVALID_DATES]],
    )
    expected = {text: day(iso) for text, iso in VALID_DATES.items()} | dict.fromkeys(
        INVALID_DATES
    )
    assert dict(rows_of(repairs.parse_dates(df, ["day"]))) == expected


def test_parse_dates_matches_calendar_regardless_of_padding_or_time_zone(spark):
    expected = {}
    for d, m, year in product(
        range(33), range(14), (999, 1582, 1900, 2000, 2011, 2024)
    ):
        is_valid = 1 <= m <= 12 and 1 <= d <= calendar.monthrange(year, m)[1]
        date_strings = f"{d}-{m}-{year:04}", f"{d:02}-{m:02}-{year:04}"
        expected |= dict.fromkeys(
            date_strings, datetime.date(year, m, d) if is_valid else None
        )
    df = make_df(spark, "text string, day string", zip(expected, expected))
    # Samoa's clocks skipped 30 December 2011.
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert dict(rows_of(repairs.parse_dates(df, ["day"]))) == expected


def test_parse_dates_accepts_custom_format_and_preserves_date_columns(spark):
    df = make_df(
        spark, "text string, typed date", [(" 2024/03/05", "2020-01-02"), ("x", None)]
    )
    parsed_df = repairs.parse_dates(df, ["text", "typed"], "yyyy/MM/dd")
    assert rows_of(parsed_df) == [(None, None), (day("2024-03-05"), day("2020-01-02"))]


def test_strict_parsing_accepts_nulls_and_raises_on_invalid_dates(spark):
    valid_df = make_df(spark, "day string", [("5-3-2024",), (None,)])
    assert len(repairs.parse_dates(valid_df, ["day"], strict=True).collect()) == 2
    with pytest.raises(PySparkException, match="unreadable day: soon"):
        repairs.parse_dates(
            make_df(spark, "day string", [("soon",)]), ["day"], strict=True
        ).collect()


def test_date_is_parsed_once_for_multiple_references(spark):
    parsed_df = repairs.parse_dates(
        spark.range(3).select(col("id").cast("string")), ["id"]
    )
    result_df = parsed_df.filter(isnotnull("id")).select(F.year("id"), month("id"))
    assert get_physical_plan(result_df).count("RLIKE") == 1


def test_drop_and_select_null_rows_are_complementary(spark):
    df = make_df(spark, "a string, b string", [("", "x"), (None, "x"), ("x", None)])
    assert rows_of(repairs.drop_null_rows(df, ["a", "b"])) == [("", "x")]
    assert rows_of(repairs.select_null_rows(df, ["a", "b"])) == [
        (None, "x"),
        ("x", None),
    ]


def test_fill_defaults_and_fix_negative_preserve_column_types(spark):
    df = make_df(spark, "who string, cut decimal(5,2)", [(None, None), ("", "-0.25")])
    cleaned_df = repairs.fix_negative(
        repairs.fill_defaults(df, {"who": "?", "cut": 0}), ["cut"]
    )
    assert cleaned_df.dtypes == df.dtypes
    assert rows_of(cleaned_df) == [("", Decimal("0.25")), ("?", 0)]


def test_swap_inverted_preserves_all_values(spark):
    df = make_df(spark, "low int, high int", [(2, 1), (3, 4), (None, 5), (6, None)])
    swapped_df = repairs.swap_inverted(df, "low", "high")
    assert rows_of(swapped_df) == [(None, 5), (1, 2), (3, 4), (6, None)]


def test_normalize_text_trims_only_ascii_spaces(spark):
    df = make_df(spark, "label string", [(" décor ",), ("\ta",), ("b ",), ("straße",)])
    normalized_df = repairs.normalize_text(df, ["label"])
    assert rows_of(normalized_df) == [("\tA",), ("B ",), ("DÉCOR",), ("STRASSE",)]


def test_delete_where_keeps_rows_with_null_condition(spark):
    df = make_df(spark, "key string", [("a",), ("b",), (None,)])
    is_a = col("key") == "a"
    assert rows_of(repairs.select_where(df, is_a)) == [("a",)]
    assert rows_of(repairs.delete_where(df, is_a)) == [(None,), ("b",)]


def test_conform_schema_reorders_casts_and_drops_columns(spark):
    df = make_df(spark, "extra int, b string, a int, note int", [(0, "7", 1, 2)])
    conformed_df = shaping.conform_schema(
        df, build_schema(a=TEXT, b=INT), keep=["note"]
    )
    assert conformed_df.dtypes == [("a", "string"), ("b", "int"), ("note", "int")]
    assert rows_of(conformed_df) == [("1", 7, 2)]


def test_conform_schema_raises_where_coerce_schema_returns_null(spark):
    df = make_df(spark, "a string", [("seven",)])
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        shaping.conform_schema(df, build_schema(a=INT)).collect()
    with pytest.raises(PySparkException, match="UNRESOLVED_COLUMN"):
        shaping.conform_schema(df, build_schema(b=DATE))
    assert rows_of(shaping.coerce_schema(df, build_schema(a=INT, b=DATE))) == [
        (None, None)
    ]


def test_add_and_drop_columns_round_trip(spark):
    df = make_df(spark, "a int", [(1,)])
    extended_df = shaping.add_columns(df, {"b": BIGINT, "c": "decimal(19,4)"})
    assert extended_df.dtypes == [("a", "int"), ("b", "bigint"), ("c", "decimal(19,4)")]
    assert rows_of(extended_df) == [(1, None, None)]
    assert shaping.drop_columns(extended_df, ["b", "c"]).dtypes == df.dtypes
    with pytest.raises(ValueError, match="exist already"):
        shaping.add_columns(df, {"a": INT})
    with pytest.raises(ValueError, match="no such columns"):
        shaping.drop_columns(df, ["b"])


def test_append_rows_by_name_or_position(spark):
    target_df = make_df(spark, "a bigint, b string", [(1, "x")])
    by_name_df = shaping.append_rows(target_df, make_df(spark, "b string", [("y",)]))
    assert rows_of(by_name_df) == [(None, "y"), (1, "x")]
    source_df = make_df(spark, "first int, second string", [(1, "x")])
    assert rows_of(shaping.append_rows(target_df, source_df, by_position=True)) == [
        (1, "x"),
        (1, "x"),
    ]
    with pytest.raises(ValueError, match="no columns"):
        shaping.append_rows(target_df, source_df)
