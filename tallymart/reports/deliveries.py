"""Delivery time reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from tallymart.functions.dates import month_start
from tallymart.plans.cleaning import clean
from tallymart.schemas import SALE_DATE_COLUMNS
from tallymart.sources.warehouse import Warehouse


def delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, 90th percentile and maximum days to delivery by region and month.

    Reads cleaned sales because the star schema's date key may point to another sale's delivery date.
    Percentiles come from a histogram of delivery days, to avoid collecting or sorting individual sales.
    """
    sales = clean(
        Warehouse(spark, data_dir)["raw_sales"], ["region", *SALE_DATE_COLUMNS]
    )
    delivery_days = datediff("delivery_date", "order_date").alias("delay")
    histogram = sales.groupBy(
        "region", month_start("order_date"), delivery_days
    ).count()
    window = Window.partitionBy("region", "month_start")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy("delay")),
            "all": F.sum("count").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("all") * percent, col("delay")))

    return cumulative_counts.groupBy("region", "month_start").agg(
        F.sum("count").alias("sale_count"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("delay").alias("max_days"),
    )
