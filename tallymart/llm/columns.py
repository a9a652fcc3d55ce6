"""Column expressions shared by the corpus operators. They run entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def columns_except(df: DataFrame, excluded: Sequence[str]) -> list[Column]:
    """Return the columns whose lowercased names are not in ``excluded``, quoted so any name is safe."""
    column_names = (name for name in df.columns if name.lower() not in excluded)
    return [col("`" + name.replace("`", "``") + "`") for name in column_names]
