"""Row, key and null counts. All counts are pre-aggregated before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, length, lit, struct, when
from pyspark.sql.types import StringType

from tallymart.functions.money import ratio
from tallymart.functions.rows import explode_records
from tallymart.operators.shaping import rebalance_for_write, union_all
from tallymart.operators.skew import Lookup, join_lookups
from tallymart.sources.scratch import materialize


def count_by_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per distinct combination of the columns. Nulls group together."""
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the simple or composite keys that occur more than once, with their ``row_count``."""
    return count_by_columns(df, keys).filter(col("row_count") > 1)


def build_duplicate_key_lookup(
    df: DataFrame, keys: Sequence[str], how: str = "left"
) -> Lookup:
    """Build a lookup that adds ``row_count`` to rows with duplicate keys.

    Spark would estimate as many duplicate keys as input rows. Materializing them lets their
    actual size determine whether the join has to shuffle the input.
    """
    return Lookup(
        materialize(rebalance_for_write(find_duplicate_keys(df, keys))), keys, how
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with the ``rows_before`` and ``rows_after`` counts for a step."""
    tables = {"rows_before": before, "rows_after": after}
    table_name = col("table_name")
    count = col("row_count")
    return count_table_rows(tables).agg(
        *(F.sum(when(table_name == name, count)).alias(name) for name in tables)
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``column_name`` and ``null_count`` of each column in a single pass."""
    totals = df.agg(*(count_if(isnull(name)).alias(name) for name in columns))
    return totals.unpivot([], list(columns), "column_name", "null_count")


def compute_column_profile(df: DataFrame) -> DataFrame:
    """Profile each column's data type, null count and maximum string length in a single pass."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    stats = df.agg(
        F.count("*").alias("rows"),
        struct(*(F.count(name).alias(name) for name in df.columns)).alias("filled"),
        struct(*(F.max(length(name)).alias(name) for name in string_cols)).alias(
            "longest"
        ),
    )
    null_length = lit(None).cast("int")
    return stats.select(
        explode_records(
            {
                "column_name": name,
                "data_type": data_type,
                "row_count": col("rows"),
                "null_count": col("rows") - col("filled")[name],
                "max_length": (
                    col("longest")[name] if name in string_cols else null_length
                ),
            }
            for name, data_type in df.dtypes
        )
    )


def find_join_fanout(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the keys that a join would output more than once, with their ``match_count``.

    Matches are counted without generating the rows, so this is safe to run on an exploding join.
    """
    matched = join_lookups(
        df, Lookup(count_by_columns(lookup_df, join_keys), join_keys, "inner")
    )
    totals = matched.groupBy(*keys).agg(F.sum("row_count").alias("match_count"))
    return totals.filter(col("match_count") > 1)


def with_contribution_share(
    groups: DataFrame, measure: str, output_col: str
) -> DataFrame:
    """Add each group's share of the measure's total.

    The groups are materialized first, so computing the total does not rescan their input.
    """
    groups = materialize(groups)
    return groups.withColumn(
        output_col, ratio(col(measure), groups.agg(F.sum(measure)).scalar())
    )
