"""Headline KPIs and ad hoc measures at a caller-specified grain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymart.functions import measures as m
from tallymart.functions.money import DiscountUnit
from tallymart.reports.slicers import NO_SLICERS, Slicers
from tallymart.reports.view import product_subtotals, build_sales_view
from tallymart.schemas import FACT_SALES
from tallymart.sources.warehouse import Warehouse


def kpi_cards(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return one row with order count, revenue, average order value and discount percentage."""
    sales = build_sales_view(Warehouse(spark, data_dir), slicers=slicers)
    return sales.agg(
        m.order_count(), m.revenue(), m.net_revenue(), m.aov(), m.discount_pct()
    )


def revenue_vs_profit(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return total revenue, net revenue and profit, unpivoted to one row per measure."""
    sales = product_subtotals(Warehouse(spark, data_dir), "profit", slicers=slicers)
    totals = sales.agg(
        m.net_sum("total_price").alias("revenue"), m.net_revenue(), m.profit()
    )
    return totals.unpivot([], totals.columns, "measure", "amount")


def regional_sales(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Aggregate order count, net revenue and profit by customer region and state."""
    sales = build_sales_view(
        Warehouse(spark, data_dir), "region", "state", "profit", slicers=slicers
    )
    return sales.groupBy("region", "state").agg(
        m.order_count(), m.net_revenue(), m.profit()
    )


def evaluate_measures(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("year", "quarter", "category"),
    measures: Sequence[str] = tuple(m.MEASURES),
    slicers: Slicers = NO_SLICERS,
    discount_unit: DiscountUnit = "fraction",
) -> DataFrame:
    """Compute the given measures grouped by any star schema columns, for ad hoc analysis."""
    if unknown_measures := sorted(set(measures) - set(m.MEASURES)):
        raise ValueError(f"no such measures: {unknown_measures}")
    attributes = [column for column in by if column not in FACT_SALES.names]
    if set(measures) & set(m.PROFIT_MEASURES):
        attributes.append("profit")
    warehouse = Warehouse(spark, data_dir)
    sales = build_sales_view(
        warehouse, *attributes, slicers=slicers, discount_unit=discount_unit
    )
    return sales.groupBy(*by).agg(*(m.MEASURES[name]() for name in measures))
