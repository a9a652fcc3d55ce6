"""Rank-based row selection: deduplication, latest record per key, and top and bottom N.

Each operator filters on a small row number. Spark pushes this limit down to each input
partition before the shuffle, so even a hot key with a third of the table's rows sends
only a few rows per partition to its final task.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from tallymart.functions.rows import any_null, nulls_last
from tallymart.operators.repairs import drop_null_rows, select_null_rows

# Config key for the largest window row limit that Spark applies before the shuffle.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given order. Null keys are treated as equal."""
    return _top_n_per_key(rows, keys, order, 1)


def dedupe_keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    from_files: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the first row. Rows with a null key are always kept.

    Set ``from_files`` only if the rows are read from files without a shuffle. It avoids a second
    scan for rows with null keys.
    """
    return _deduplicate_non_null_keys(
        rows, keys, partial(first_per_key, order=order), from_files
    )


def purge_duplicated(
    rows: DataFrame, keys: Sequence[str], from_files: bool = False
) -> DataFrame:
    """Remove all rows whose key occurs more than once. Rows with a null key are always kept.

    See :func:`dedupe_keep_first` for the ``from_files`` precondition.
    """
    return _deduplicate_non_null_keys(rows, keys, _filter_unique_keys, from_files)


def get_latest_per_key(rows: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the latest row per non-null key, breaking ties by the other columns, ascending."""
    tiebreak_cols = [name for name in rows.columns if name not in (key, time_col)]
    order = [desc_nulls_last(time_col), *nulls_last(tiebreak_cols)]
    return first_per_key(drop_null_rows(rows, [key]), [key], order)


def get_latest_non_null(
    rows: DataFrame, key: str, value_col: str, time_col: str
) -> DataFrame:
    """Return the latest non-null value (the smallest on a tie) and its time per non-null key."""
    return get_latest_per_key(
        drop_null_rows(rows.select(key, value_col, time_col), [value_col]),
        key,
        time_col,
    )


def rank_top_bottom(
    rows: DataFrame, metric: str, key: str, n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top and bottom ``n`` rows by a metric, overall or within groups.

    Adds ``side`` (``top`` or ``bottom``) and ``place``, the 1-based rank on that side.
    Ties are broken by ascending key, and rows with a null metric are excluded.
    """
    sides = explode(array(lit("top"), lit("bottom")))
    sort_value = when(col("side") == "top", -col(metric)).otherwise(col(metric))
    order = sort_value, asc_nulls_last(key)
    window = Window.partitionBy(*within, "side").orderBy(*order)
    ranked = drop_null_rows(rows, [metric]).withColumn("side", sides)
    if not within and n > int(rows.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        top, bottom = (
            ranked.filter(col("side") == side).orderBy(*order).limit(n)
            for side in ("top", "bottom")
        )
        ranked = top.union(bottom)
    return (
        ranked.withColumn("place", F.row_number().over(window))
        .filter(col("place") <= n)
        .select(*within, "side", "place", *rows.drop(*within).columns)
    )


def preview(rows: DataFrame, n: int, order: Sequence[Column | str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order``, or arbitrary rows if no order is given."""
    return (rows.orderBy(*order) if order else rows).limit(n)


def _deduplicate_non_null_keys(
    rows: DataFrame,
    keys: Sequence[str],
    deduplicate: Callable[[DataFrame, Sequence[str]], DataFrame],
    from_files: bool,
) -> DataFrame:
    """Apply ``deduplicate`` to rows with non-null keys and keep all rows with a null key.

    A row's position can replace a null key as a synthetic key only if it is stable across task
    retries. That holds for file scans, but not after a shuffle.
    """
    if not from_files:
        return deduplicate(drop_null_rows(rows, keys), keys).unionByName(
            select_null_rows(rows, keys)
        )
    synthetic_key = when(any_null(keys), monotonically_increasing_id())
    return deduplicate(
        rows.withColumn("_own_key", synthetic_key), [*keys, "_own_key"]
    ).drop("_own_key")


def _filter_unique_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Two rows per key are enough to detect a duplicate, so avoid shuffling the rest.
    candidates = _top_n_per_key(rows, keys, [], 2)
    counted = candidates.withColumn(
        "_copies", count("*").over(Window.partitionBy(*keys))
    )
    return counted.filter(col("_copies") == 1).drop("_copies")


def _top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*(order or keys))
    )
    numbered = rows.withColumn("_position", row_number)
    return numbered.filter(col("_position") <= n).drop("_position")
