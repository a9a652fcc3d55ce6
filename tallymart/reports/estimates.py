"""Approximate reports using mergeable sketches, for when exact distinct counts or quantiles are too costly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_date,
    when,
    xxhash64,
    year,
)

from tallymart.functions import measures as m
from tallymart.functions.rows import explode_records
from tallymart.operators.skew import get_shuffle_partitions
from tallymart.reports.slicers import (
    NO_SLICERS,
    SLICER_COLUMNS,
    Slicers,
    cube_grouping_id,
)
from tallymart.reports.view import purchase_history, build_sales_view
from tallymart.sources.warehouse import Warehouse

# Standard error is 1.2% with 2^13 HyperLogLog registers and 1.6% with 2^12 Theta entries.
HLL_SIZE_LOG2 = 13
THETA_SIZE_LOG2 = 12
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

ACTIVITY_WINDOWS = (30, 365)
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers for every combination of the four slicers.

    Sketches are built at the finest grain and merged for coarser grains, so no IDs are shuffled.
    """
    sales = build_sales_view(Warehouse(spark, data_dir), *SLICER_COLUMNS)
    id_columns = {"orders_estimate": "order_id", "customers_estimate": "customer_id"}
    sketches = (
        hll_sketch_agg(_hash_id(key), HLL_SIZE_LOG2).alias(key)
        for key in id_columns.values()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(key)).alias(name)
        for name, key in id_columns.items()
    )
    cube = (
        sales.groupBy(*SLICER_COLUMNS)
        .agg(m.sale_count(), *sketches)
        .cube(*SLICER_COLUMNS)
        .agg(cube_grouping_id(), F.sum("sale_count").alias("sale_count"), *estimates)
    )
    return cube.select("grain", *cube.drop("grain").columns)


def approx_active_customers(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Estimate rolling 30-day and 365-day active customers for each day with sales.

    Dates are split into blocks of the window length. Each window is then a prefix of its own
    block plus a suffix of the previous one. Both are cumulative unions, so each daily sketch is
    merged twice instead of 365 times. Theta sketches depend only on the set of customers,
    so estimates are unaffected by repeat sales or row order.
    """
    sales = purchase_history(Warehouse(spark, data_dir), slicers.for_all_years())
    customer_sketch = theta_sketch_agg(_hash_id("customer_id"), THETA_SIZE_LOG2).alias(
        "buyers"
    )
    daily_sketches = sales.groupBy("order_date").agg(m.sale_count(), customer_sketch)

    # Emit two events per day and window: one when the day enters the window, one when it exits.
    epoch_day = unix_date("order_date")
    is_exit = col("leaving")
    events = explode_records(
        {"span": window_days, "day": epoch_day + offset, "leaving": offset > 0}
        for window_days in ACTIVITY_WINDOWS
        for offset in (0, window_days)
    )
    block_window = Window.partitionBy("span", "block")
    prefix_window = block_window.orderBy("day").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = block_window.orderBy(desc("day")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    active_sketch = theta_union(
        theta_union_agg(when(~is_exit, col("buyers")), THETA_SIZE_LOG2).over(
            prefix_window
        ),
        theta_union_agg(when(is_exit, col("buyers")), THETA_SIZE_LOG2).over(
            suffix_window
        ),
        THETA_SIZE_LOG2,
    )
    active_counts = (
        F.max(when(col("span") == window_days, col("active"))).alias(
            f"active_{window_days}"
        )
        for window_days in ACTIVITY_WINDOWS
    )
    return (
        daily_sketches.select("*", events)
        .withColumn("block", floor(col("day") / col("span")))
        # Rows are few but expensive to process, so use more partitions than Spark would pick by size.
        .repartition(get_shuffle_partitions(daily_sketches), "span", "block")
        .withColumn("active", theta_sketch_estimate(active_sketch))
        .filter(~is_exit & slicers.selects_year(year("order_date")))
        .groupBy("order_date", "sale_count")
        .agg(*active_counts)
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Estimate the median and upper quantiles of order value by year and region."""
    warehouse = Warehouse(spark, data_dir)
    has_price = isnotnull("total_price")
    sales = build_sales_view(
        warehouse, "year", "region", slicers=slicers, where=has_price
    )
    orders = sales.groupBy("year", "region", "order_id").agg(
        F.sum("net_revenue").cast("double").alias("value")
    )
    values = percentile_approx(
        "value", list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = (
        values[index].alias(name) for index, name in enumerate(ORDER_VALUE_QUANTILES)
    )
    return orders.groupBy("year", "region").agg(
        count("*").alias("order_count"), *quantiles
    )


def _hash_id(id_column: str) -> Column:
    """Hash non-null IDs to longs, because sketches skip empty strings, which are valid IDs here."""
    return when(isnotnull(id_column), xxhash64(id_column))
