"""Operators for conforming schemas, adding, casting and dropping columns, and unioning tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StructType

from tallymart.functions.rows import explode_records


def conform_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast and order columns to match the schema, followed by the columns in ``keep``.

    As with an insert into a typed table, a missing column or an invalid cast raises an error.
    """
    current_types = {field.name: field.dataType for field in df.schema}
    required_casts = {
        f.name: f.dataType for f in schema if current_types.get(f.name) != f.dataType
    }
    return retype_columns(df, required_casts).select(*schema.names, *keep)


def coerce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Like :func:`conform_schema`, but missing columns and invalid casts produce nulls."""
    current_types = {field.name: field.dataType for field in df.schema}
    missing_cols = {f.name: f.dataType for f in schema if f.name not in current_types}
    casts = {
        f.name: col(f.name).cast("string").try_cast(f.dataType)
        for f in schema
        if current_types.get(f.name, f.dataType) != f.dataType
    }
    return add_columns(df, missing_cols).withColumns(casts).select(*schema.names)


def retype_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast columns to new types. Invalid casts fail under ANSI mode, Spark's default."""
    casts = {name: col(name).cast(data_type) for name, data_type in types.items()}
    return df.withColumns(casts) if casts else df


def add_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Add typed null columns. Raise ``ValueError`` if a column already exists."""
    if existing_cols := sorted(set(types) & set(df.columns)):
        raise ValueError(f"columns exist already: {existing_cols}")
    null_cols = {name: lit(None).cast(data_type) for name, data_type in types.items()}
    return df.withColumns(null_cols) if null_cols else df


def with_computed_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate expensive expressions such as parsers only once.

    Spark inlines a projected expression into every downstream filter that uses it. It does not
    inline generator output, so the values are emitted through a single-row generator.
    """
    if not columns:
        return df
    passthrough_cols = [name for name in df.columns if name not in columns]
    column_order = dict.fromkeys([*df.columns, *columns])
    return df.select(*passthrough_cols, explode_records([columns])).select(
        *column_order
    )


def with_constants(df: DataFrame, /, **values: Any) -> DataFrame:
    """Add a literal column for each keyword argument."""
    return df.withColumns({name: lit(value) for name, value in values.items()})


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that aggregations always include a null group."""
    return append_rows(df, df.sparkSession.range(1, numPartitions=1).select())


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance partitions after a selective filter to avoid writing small files."""
    return df.hint("rebalance")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise ``ValueError`` for unknown column names."""
    if unknown_cols := sorted(set(columns) - set(df.columns)):
        raise ValueError(f"no such columns: {unknown_cols}")
    return df.drop(*columns)


def append_rows(
    target: DataFrame, source: DataFrame, by_position: bool = False
) -> DataFrame:
    """Append the source rows, cast to the target schema. Missing columns are filled with nulls."""
    if by_position:
        source = source.toDF(*target.columns)
    if unknown_cols := sorted(set(source.columns) - set(target.columns)):
        raise ValueError(f"the target has no columns {unknown_cols}")
    missing_cols = {
        f.name: f.dataType for f in target.schema if f.name not in source.columns
    }
    return target.unionByName(
        conform_schema(add_columns(source, missing_cols), target.schema)
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
