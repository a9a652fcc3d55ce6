"""Row numbers, ranks and running totals over groups of any size, up to a whole table.

A window would sort each group in one task. Instead, rows are range-partitioned into slices of
similar size, and each slice is summed independently and offset by the preceding slices' totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    lit,
    rank,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallymart.operators.skew import (
    Lookup,
    join_lookups,
    fits_broadcast,
    find_hot_keys,
    get_shuffle_partitions,
)
from tallymart.sources.scratch import materialize


def add_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
    num_slices: int | None = None,
) -> DataFrame:
    """Add a running total for each named amount, including the current row. Nulls count as 0.

    If ``num_slices`` is not set, Spark uses as few range partitions as the data size allows.
    """
    sliced = _assign_range_slices(df, [*within, *order], num_slices)
    window = Window.partitionBy("_slice", *within).orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {
        name: zeroifnull(F.sum(amount).over(window)) for name, amount in amounts.items()
    }
    if (slice_count := len(sliced.inputFiles())) > 1:
        sliced = (
            sliced.repartitionById(slice_count, "_slice")
            .withColumn("_piece", struct("_slice", *within))
            .join(_compute_slice_offsets(sliced, amounts, within), "_piece", "left")
        )
        totals = {
            name: total + zeroifnull(f"_before_{name}")
            for name, total in totals.items()
        }
    return sliced.select(
        *df.columns, *(total.alias(name) for name, total in totals.items())
    )


def rank_within_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number each key's rows from 1 without gaps. Identical rows get consecutive numbers.

    Only hot keys are too large for a window and need range partitioning. The input is materialized
    first and the file row index breaks ties, so even a large run of duplicates from a single task
    is split into slices, deterministically across retries.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    )
    df = materialize(df)
    key = struct(*keys).alias("_key")
    hot_keys = find_hot_keys(df, keys)[0].select(key)
    indexed = df.select("*", key, col("_metadata.row_index").alias("_row"))
    regular_df, skewed_df = (
        indexed.join(hot_keys, "_key", how) for how in ("left_anti", "left_semi")
    )
    skewed_ranked = add_running_totals(
        skewed_df,
        [*order, "_row"],
        {output_col: lit(1)},
        keys,
        get_shuffle_partitions(df),
    )
    regular_ranked = regular_df.repartition(
        get_shuffle_partitions(df), *keys
    ).withColumn(output_col, row_number)
    return regular_ranked.unionByName(skewed_ranked).drop("_key", "_row")


def assign_surrogate_keys(
    df: DataFrame,
    order: Sequence[Column | str],
    key_col: str,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive surrogate keys, starting at 1 or just after the maximum existing key."""
    numbered = add_running_totals(df, order, {key_col: lit(1)})
    if existing_df is None:
        return numbered
    return numbered.withColumn(
        key_col, col(key_col) + zeroifnull(existing_df.agg(F.max(key_col)).scalar())
    )


def rank_descending(df: DataFrame, metric: str, output_col: str) -> DataFrame:
    """Rank rows by descending metric with SQL ``RANK`` semantics. Nulls tie for last."""
    df = materialize(df)
    score = struct(metric).alias("_score")
    if fits_broadcast(df):
        window = Window.orderBy(desc_nulls_last(metric))
        return df.withColumn(output_col, rank().over(window).cast("long"))
    value_counts = df.groupBy(metric).agg(count("*").alias("_tied"))
    running_counts = add_running_totals(
        value_counts, [desc_nulls_last(metric)], {output_col: col("_tied")}
    )
    ranks = running_counts.select(
        score, (col(output_col) - col("_tied") + 1).alias(output_col)
    )
    return join_lookups(
        df.select("*", score), Lookup(materialize(ranks), ["_score"])
    ).drop("_score")


def _assign_range_slices(
    df: DataFrame, order: Sequence[Column | str], num_slices: int | None
) -> DataFrame:
    """Range-partition the rows and add a ``_slice`` ID that is non-decreasing in the sort order.

    The source partition ID breaks ties, so large runs of equal rows are also split. The result
    is materialized because Spark resamples the range boundaries on every evaluation.
    """
    with_partition_id = df.withColumn("_slice", spark_partition_id())
    partitioned = with_partition_id.repartitionByRange(
        *([num_slices] if num_slices else []), *order, "_slice"
    )
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def _compute_slice_offsets(
    sliced: DataFrame, amounts: Mapping[str, Column], within: Sequence[str]
) -> DataFrame:
    """Compute a group's total over the preceding slices for each slice it continues into.

    Only a slice's first group can start in an earlier slice, so there is at most one row per slice.
    """
    window = Window.partitionBy(*within).orderBy("_slice")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = {f"_before_{name}": F.sum(name).over(window) for name in amounts}
    return broadcast(
        sliced.groupBy("_slice", *within)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns(offsets)
        .dropna(how="all", subset=list(offsets))
        .select(struct("_slice", *within).alias("_piece"), *offsets)
    )
