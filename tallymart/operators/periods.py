"""Convert daily snapshots into validity periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, struct


def build_validity_periods(
    daily_df: DataFrame, key: str, date_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive rows with equal values into ``[valid_from, valid_to)`` periods.

    Each key's last period is open-ended, and missing dates don't end a period. The input must have
    at most one row per key and date, so the date range bounds the size of each window partition.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    state = struct(*value_cols)
    flagged = daily_df.withColumn(
        "_changed", ~state.eqNullSafe(lag(state).over(window))
    )
    valid_to = lead(date_col).over(window).alias("valid_to")
    return flagged.filter("_changed").select(
        key, col(date_col).alias("valid_from"), valid_to, *value_cols
    )
