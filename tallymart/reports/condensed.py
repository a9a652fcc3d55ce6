"""Exact order counts across multiple grouping sets without repeatedly shuffling every order.

Distinct counts are not additive, so Spark would replicate each order ID for every grouping set.
A single-line order belongs to exactly one group per grouping set, so a plain count is enough.
After one shuffle by order, only the IDs of multi-line orders are kept for the distinct count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tallymart.operators.skew import fits_broadcast, find_hot_keys
from tallymart.reports.slicers import NO_SLICERS, Slicers
from tallymart.reports.view import build_sales_view
from tallymart.sources.warehouse import Tables


def with_order_count_columns(
    star: Tables, *attributes: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return the sales view with columns that distinguish single-line from multi-line orders.

    ``whole_orders`` is 1 for a single-line order; ``split_order`` holds the ID of a multi-line order.
    """
    sales = build_sales_view(
        star, *attributes, slicers=slicers, if_stored=["split_order"]
    )
    if "split_order" not in sales.columns:
        sales = _mark_multi_line_orders(sales, star[slicers.sales_table])
    return sales.withColumn("whole_orders", isnull("split_order").cast("int"))


def preaggregate_sales(
    sales: DataFrame, group_columns: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    """Sum :func:`with_order_count_columns` output per group, keeping multi-line orders separate."""
    sums = (F.sum(name).alias(name) for name in ("whole_orders", *amount_columns))
    return sales.groupBy(*group_columns, "split_order").agg(*sums)


def preaggregated_order_count() -> Column:
    """Return the exact order count from the order count columns, before or after pre-aggregation."""
    order_count = zeroifnull(F.sum("whole_orders")) + count_distinct("split_order")
    return order_count.alias("order_count")


def _mark_multi_line_orders(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Add ``split_order``. Hot order keys are known to be multi-line, so they can safely be salted."""
    columns = sales.columns
    salt_buckets = col("_pieces")
    if fits_broadcast(fact):
        sales = sales.withColumn("_pieces", lit(None).cast("int"))
    else:
        sales = sales.join(*find_hot_keys(fact, ["order_id"]), "order_id", "left")
    order_window = Window.partitionBy(
        "order_id", pmod(xxhash64("product_id"), salt_buckets)
    )
    is_multi_line = salt_buckets.isNotNull() | (count("*").over(order_window) > 1)
    return sales.select(
        *columns, when(is_multi_line, col("order_id")).alias("split_order")
    )
