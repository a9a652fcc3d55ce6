"""Customer value and retention reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_set,
    count,
    datediff,
    desc,
    element_at,
    explode,
    floor,
    lag,
    lit,
    size,
    sort_array,
    when,
    year,
    zeroifnull,
    zip_with,
)

from tallymart.functions import measures as m
from tallymart.functions.dates import month_index, month_start
from tallymart.functions.money import ratio
from tallymart.functions.rows import nulls_last
from tallymart.operators.counts import with_contribution_share
from tallymart.operators.periods import build_validity_periods
from tallymart.operators.ranking import first_per_key, rank_top_bottom
from tallymart.operators.sequences import add_running_totals
from tallymart.plans.cleaning import clean
from tallymart.reports.slicers import NO_SLICERS, Slicers
from tallymart.reports.view import (
    has_known_customer,
    purchase_history,
    build_sales_view,
    with_member_name,
)
from tallymart.schemas import NET_TOTAL
from tallymart.sources.warehouse import Warehouse


def customer_revenue_orders(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return each customer's order count, net revenue and share of total net revenue."""
    star = Warehouse(spark, data_dir)
    sales = build_sales_view(star, slicers=slicers)
    customers = sales.groupBy("customer_id").agg(m.order_count(), m.net_revenue())
    named_customers = with_member_name(star, customers, "customer_id")
    return with_contribution_share(named_customers, "net_revenue", "net_share")


def customer_category_analysis(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return order count and net revenue by customer and product category."""
    star = Warehouse(spark, data_dir)
    sales = build_sales_view(star, "category", slicers=slicers)
    spending = sales.groupBy("customer_id", "category").agg(
        m.order_count(), m.net_revenue()
    )
    return with_member_name(star, spending, "customer_id")


def top_bottom_customers(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS, places: int = 10
) -> DataFrame:
    """Return the customers with the highest and lowest net revenue."""
    star = Warehouse(spark, data_dir)
    sales = build_sales_view(star, slicers=slicers, where=has_known_customer())
    customers = sales.groupBy("customer_id").agg(m.net_revenue())
    ranked = rank_top_bottom(customers, "net_revenue", "customer_id", places)
    return with_member_name(star, ranked, "customer_id")


def customer_revenue_concentration(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Rank customers by descending net revenue, with a running total and cumulative share."""
    sales = build_sales_view(
        Warehouse(spark, data_dir), slicers=slicers, where=has_known_customer()
    )
    customers = sales.groupBy("customer_id").agg(
        zeroifnull(m.net_revenue()).alias("net_revenue")
    )
    amounts = {"place": lit(1), "running_net": col("net_revenue")}
    ranked = add_running_totals(
        customers, [desc("net_revenue"), "customer_id"], amounts
    )
    total = ranked.agg(F.sum("net_revenue")).scalar()
    return ranked.select(
        "customer_id",
        "place",
        "net_revenue",
        col("running_net").cast(NET_TOTAL),
        ratio(col("running_net"), total).alias("running_share"),
    )


def customer_cohort_retention(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return monthly active customers and retention for each first-purchase-month cohort.

    The year filter selects the cohorts, which are then tracked across all later years.
    """
    sales = purchase_history(Warehouse(spark, data_dir), slicers.for_all_years())
    # The collected set is bounded by the number of calendar months, regardless of sales volume.
    customers = sales.groupBy("customer_id").agg(
        collect_set(month_start("order_date")).alias("months")
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_activity = (
        customers.withColumn("cohort_month", array_min("months"))
        .filter(slicers.selects_year(year("cohort_month")))
        .withColumn("month", explode("months"))
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"))
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": ratio(col("active_customers"), cohort_size),
        }
    )


def new_vs_returning_customers(
    spark: SparkSession,
    data_dir: str,
    slicers: Slicers = NO_SLICERS,
    lapse_months: int = 6,
) -> DataFrame:
    """Return monthly customer counts and net revenue for new, retained and won-back customers.

    A customer is ``won_back`` if their previous active month was more than ``lapse_months`` earlier.
    """
    sales = purchase_history(Warehouse(spark, data_dir), slicers.for_all_years())
    customer_months = sales.groupBy("customer_id", month_start("order_date")).agg(
        m.net_revenue()
    )
    month = month_index("month_start")
    gap_months = month - lag(month).over(
        Window.partitionBy("customer_id").orderBy("month_start")
    )
    status = (
        when(gap_months.isNull(), "new")
        .when(gap_months > lapse_months, "won_back")
        .otherwise("retained")
    )
    return (
        customer_months.withColumn("standing", status)
        .filter(slicers.selects_year(year("month_start")))
        .groupBy("month_start", "standing")
        .agg(count("*").alias("customer_count"), m.net_revenue())
    )


def customer_place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's location history as validity periods.

    The dimension stores only one location per customer. If a customer has several on the same day,
    the first in sort order is used, matching the dimension load's tie-breaker.
    """
    location_columns = ["city", "state", "region"]
    sales = clean(
        Warehouse(spark, data_dir)["raw_sales"],
        ["customer_id", "order_date", *location_columns],
    )
    known_customer_sales = sales.filter(has_known_customer())
    daily_locations = first_per_key(
        known_customer_sales,
        ["customer_id", "order_date"],
        nulls_last(location_columns),
    )
    return build_validity_periods(
        daily_locations, "customer_id", "order_date", location_columns
    )


def customer_reorder_gaps(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return each customer's first and last order dates and median and maximum days between orders.

    Only distinct order dates are collected, so array size is bounded by the date range. Additional
    orders on the same date are zero-day gaps and only need to be counted.
    """
    sales = purchase_history(Warehouse(spark, data_dir), slicers)
    orders = sales.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("day")
    )
    customers = orders.groupBy("customer_id").agg(
        count("*").alias("order_count"), sort_array(collect_set("day")).alias("days")
    )
    nonzero_count = size("days") - 1
    nonzero_gaps = zip_with(
        F.slice("days", 2, nonzero_count), F.slice("days", 1, nonzero_count), datediff
    )
    gap_count = col("order_count") - 1

    def get_gap_at(position: Column) -> Column:
        nonzero_position = position - (gap_count - nonzero_count)
        gap = element_at("waits", nonzero_position.cast("int"))
        return when(nonzero_position > 0, gap).otherwise(0)

    median = (
        get_gap_at(ceil(gap_count / 2)) + get_gap_at(floor(gap_count / 2) + 1)
    ) / 2
    return customers.withColumn("waits", sort_array(nonzero_gaps)).select(
        "customer_id",
        "order_count",
        array_min("days").alias("first_order"),
        array_max("days").alias("last_order"),
        when(gap_count > 0, median).alias("median_gap"),
        when(gap_count > 0, get_gap_at(gap_count)).alias("max_gap"),
    )
