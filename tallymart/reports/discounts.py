"""Reports on the impact of discounts on revenue and profit."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.functions import measures as m
from tallymart.functions.money import discount_or_zero
from tallymart.reports.slicers import NO_SLICERS, Slicers
from tallymart.reports.view import product_subtotals, build_sales_view
from tallymart.sources.warehouse import Warehouse


def discount_vs_profit(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return profit and margin by discount level."""
    sales = build_sales_view(Warehouse(spark, data_dir), "profit", slicers=slicers)
    return sales.groupBy(discount_or_zero().alias("discount")).agg(
        m.order_count(),
        m.net_revenue(),
        m.profit(),
        m.costed_net(),
        m.margin(),
        m.revenue_profit_ratio(),
    )


def yearly_discount_pct(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return discounts as a share of revenue by year."""
    sales = build_sales_view(Warehouse(spark, data_dir), "year", slicers=slicers)
    return sales.groupBy("year").agg(m.revenue(), m.discount_amount(), m.discount_pct())


def yearly_profit_discount_impact(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return profit, discount amount and profit before discounts by year."""
    sales = product_subtotals(
        Warehouse(spark, data_dir), "year", "profit", slicers=slicers
    )
    return sales.groupBy("year").agg(
        m.profit(), m.discount_amount(), m.profit_before_discount()
    )


def discounted_vs_full_price(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Compare discounted and full-price sales. An order containing both is counted in each group."""
    sales = build_sales_view(Warehouse(spark, data_dir), "profit", slicers=slicers)
    measures = m.order_count(), m.revenue(), m.net_revenue(), m.profit()
    return sales.groupBy((discount_or_zero() > 0).alias("discounted")).agg(*measures)
