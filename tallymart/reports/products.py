"""Product reports: profit, returns, missing costs and price changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, zeroifnull

from tallymart.functions import measures as m
from tallymart.functions.money import ratio
from tallymart.functions.text import is_return
from tallymart.operators.counts import with_contribution_share
from tallymart.operators.joins import with_group_aggregates
from tallymart.operators.periods import build_validity_periods
from tallymart.operators.ranking import rank_top_bottom
from tallymart.operators.repairs import drop_null_rows
from tallymart.operators.sequences import add_running_totals
from tallymart.plans.cleaning import clean
from tallymart.reports.slicers import NO_SLICERS, Slicers
from tallymart.reports.view import product_subtotals, build_sales_view
from tallymart.sources.warehouse import Warehouse

# Cumulative percentage of category net revenue at which each class ends. The product that
# crosses a threshold still belongs to that class.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def top_bottom_products(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS, n: int = 5
) -> DataFrame:
    """Return the top and bottom ``n`` products by profit in each category."""
    warehouse = Warehouse(spark, data_dir)
    sales = product_subtotals(warehouse, "profit", slicers=slicers)
    products = sales.groupBy("product_id").agg(
        m.net_revenue(), m.discount_pct(), m.profit()
    )
    enriched = products.join(warehouse["dim_products"], "product_id", "left").select(
        "category",
        "product_id",
        "product_name",
        "net_revenue",
        "discount_pct",
        "profit",
    )
    return rank_top_bottom(enriched, "profit", "product_id", n, within=["category"])


def product_abc_classes(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Rank products by descending net revenue within each category and assign ABC classes.

    Class A covers the first 80% of net revenue, B the next 15% and C the rest, including
    products without positive net revenue.
    """
    warehouse = Warehouse(spark, data_dir)
    net_revenue = col("net_revenue")
    sales_by_product = build_sales_view(warehouse, slicers=slicers).groupBy(
        "product_id"
    )
    products = sales_by_product.agg(
        zeroifnull(m.net_revenue()).alias("net_revenue")
    ).join(
        warehouse["dim_products"].select("product_id", "category"), "product_id", "left"
    )
    positive_revenue = when(net_revenue > 0, net_revenue)
    increments = {"place": lit(1), "gained": positive_revenue}
    ranked = add_running_totals(
        products, [net_revenue.desc(), "product_id"], increments, within=["category"]
    )
    ranked = ranked.withColumn("peers", struct("category"))
    preceding_total = col("gained") - positive_revenue
    category_total = col("whole")
    classes = (
        when(100 * preceding_total < pct * category_total, name)
        for name, pct in ABC_THRESHOLDS.items()
    )
    return (
        with_group_aggregates(ranked, ["peers"], F.sum(positive_revenue).alias("whole"))
        .withColumn("abc_class", coalesce(*classes, lit("C")))
        .select("category", "place", "product_id", "net_revenue", "abc_class")
    )


def return_impact(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Compute return rates and net revenue lost to returns by category and subcategory."""
    warehouse = Warehouse(spark, data_dir)
    group_columns = ("category", "sub_category")
    subtotals = product_subtotals(
        warehouse, *group_columns, by=["return_status"], slicers=slicers
    )
    is_returned = is_return("return_status")
    sale_count = col("sales")
    returned_count = F.sum(when(is_returned, sale_count).otherwise(0))
    return subtotals.groupBy(*group_columns).agg(
        F.sum(sale_count).alias("sale_count"),
        returned_count.alias("returned_count"),
        ratio(returned_count, F.sum(sale_count)).alias("return_rate"),
        m.net_revenue(),
        m.net_sum(when(is_returned, col("net_revenue"))).alias("returned_net"),
    )


def uncosted_products(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return sold products with no unit cost and their revenue, which profit figures exclude."""
    warehouse = Warehouse(spark, data_dir)
    totals = (
        build_sales_view(warehouse, slicers=slicers)
        .groupBy("product_id")
        .agg(m.sale_count(), m.revenue())
    )
    costs = warehouse["product_costs"].withColumn("listed", lit(True))
    reason = when(col("listed"), "null_cost").otherwise("no_row").alias("reason")
    return (
        with_contribution_share(
            totals.join(costs, "product_id", "left"), "revenue", "revenue_share"
        )
        .filter(isnull("unit_cost"))
        .select("product_id", reason, "sale_count", "revenue", "revenue_share")
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price validity periods; ``valid_to`` is exclusive or open-ended.

    Sales are first aggregated to the minimum daily price, so even a high-volume product
    contributes only one row per day to its window partition.
    """
    raw_sales = Warehouse(spark, data_dir)["raw_sales"]
    sales = clean(raw_sales, ["product_id", "order_date", "unit_price"])
    daily_prices = (
        drop_null_rows(sales, ["product_id", "unit_price"])
        .groupBy("product_id", "order_date")
        .agg(F.min("unit_price").alias("unit_price"))
    )
    return build_validity_periods(
        daily_prices, "product_id", "order_date", ["unit_price"]
    )


def latest_price_drift(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Compare actual revenue with revenue at the latest prices, by year and category.

    The star schema stores only each product's latest price. ``drift_pct`` is the error from
    valuing historical sales at that price. Sales that cannot be valued both ways are excluded.
    """
    warehouse = Warehouse(spark, data_dir)
    sales = product_subtotals(
        warehouse, "year", "category", "unit_price", slicers=slicers
    )
    repriced_revenue = m.net_sum(col("order_quantity") * col("unit_price"))
    return (
        drop_null_rows(sales, ["order_quantity", "unit_price", "total_price"])
        .groupBy("year", "category")
        .agg(
            F.sum("sales").alias("sale_count"),
            m.revenue(),
            repriced_revenue.alias("revenue_at_latest_price"),
            (
                100 * ratio(repriced_revenue - m.net_sum("total_price"), m.revenue())
            ).alias("drift_pct"),
        )
    )
