"""Row-level cleaning and filtering. These narrow transformations chain into a single pass."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    trim,
    try_to_date,
    when,
)
from pyspark.sql.types import DateType

from tallymart.functions.dates import parse_day_first_date
from tallymart.functions.rows import any_null
from tallymart.functions.text import standard_text
from tallymart.operators.shaping import with_computed_once


def parse_dates(
    rows: DataFrame,
    columns: Sequence[str],
    date_format: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse date strings as day-month-year, or with the given Spark date format.

    Invalid strings become null, or fail the job if ``strict``. Date columns are left unchanged.
    """

    def parse_column(name: str) -> Column:
        text = col(name)
        parsed_date = (
            try_to_date(trim(text), date_format)
            if date_format
            else parse_day_first_date(text)
        )
        if not strict:
            return parsed_date
        parse_error = raise_error(concat(lit(f"unreadable {name}: "), text))
        return when(text.isNotNull(), coalesce(parsed_date, parse_error))

    cols_to_parse = [
        name for name in columns if rows.schema[name].dataType != DateType()
    ]
    return with_computed_once(
        rows, {name: parse_column(name) for name in cols_to_parse}
    )


def drop_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return rows.filter(~any_null(columns))


def select_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows that :func:`drop_null_rows` removes."""
    return rows.filter(any_null(columns))


def fill_defaults(rows: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls with a per-column default, preserving each column's type."""
    return rows.withColumns(
        {
            name: coalesce(name, lit(value).cast(rows.schema[name].dataType))
            for name, value in defaults.items()
        }
    )


def fix_negative(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace negative values with their absolute values."""
    return rows.withColumns({name: F.abs(name) for name in columns})


def swap_inverted(rows: DataFrame, low: str, high: str) -> DataFrame:
    """Swap the values where ``low`` exceeds ``high``. If either is null, both are unchanged."""
    inverted = col(low) > col(high)
    return rows.withColumns(
        {
            low: when(inverted, col(high)).otherwise(col(low)),
            high: when(inverted, col(low)).otherwise(col(high)),
        }
    )


def normalize_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim and upper-case labels so that variants of the same label group together."""
    return rows.withColumns({name: standard_text(name) for name in columns})


def select_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Return rows where the condition is true, the exact complement of :func:`delete_where`."""
    return rows.filter(condition)


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition is true. Rows where it evaluates to null are kept."""
    return rows.filter(~condition.eqNullSafe(True))
