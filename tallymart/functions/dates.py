"""Date expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    month,
    quarter,
    regexp_replace,
    regexp_substr,
    trunc,
    unix_seconds,
    when,
    year,
)

# Spark's built-in date formats would also accept signed years, year 0 and days such as 001.
DAY_FIRST_PATTERN = r"\A *(\d\d?)-(\d\d?)-(?!0000)(\d{4}) *\z"
ZERO_PADDED_PATTERN = r"\A\d\d-\d\d-[1-9]\d\d\d\z"
SECONDS_PER_DAY = 86_400


def parse_day_first_date(text: Column) -> Column:
    """Parse a day-first date such as ``5-3-2024`` or ``05-03-2024``, returning null if invalid.

    Leading and trailing spaces are ignored. Nearly all dates are zero-padded, so those take a
    fast path that reorders the parts by byte position.
    """
    text_bytes = text.cast("binary")
    by_position = concat(
        text_bytes.substr(7, 4), text_bytes.substr(3, 4), text_bytes.substr(1, 2)
    )
    by_regex = regexp_replace(
        regexp_substr(text, lit(DAY_FIRST_PATTERN)), DAY_FIRST_PATTERN, "$3-$2-$1"
    )
    year_first = when(
        text.rlike(ZERO_PADDED_PATTERN), by_position.cast("string")
    ).otherwise(by_regex)
    return year_first.try_cast("date")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Return the year, month and quarter of a date, keyed by column name."""
    return {"year": year(date), "month": month(date), "quarter": quarter(date)}


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month").alias("month_start")


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(date) * 12 + month(date)
