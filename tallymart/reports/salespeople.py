"""Salesperson performance reports. Sales without a salesperson form a separate group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, grouping, isnotnull

from tallymart.functions import measures as m
from tallymart.operators.counts import with_contribution_share
from tallymart.operators.sequences import rank_descending
from tallymart.operators.shaping import append_null_row
from tallymart.reports.condensed import (
    preaggregate_sales,
    preaggregated_order_count,
    with_order_count_columns,
)
from tallymart.reports.slicers import NO_SLICERS, Slicers
from tallymart.reports.view import build_sales_view, with_member_name
from tallymart.sources.warehouse import Tables, Warehouse


def aggregate_by_salesperson(
    tables: Tables, sales: DataFrame, *measures: Column
) -> DataFrame:
    """Aggregate the measures by salesperson ID and add the salesperson's name."""
    return with_member_name(
        tables, sales.groupBy("salesperson_id").agg(*measures), "salesperson_id"
    )


def net_revenue_by_salesperson(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return each salesperson's net revenue and share of the total."""
    warehouse = Warehouse(spark, data_dir)
    totals = aggregate_by_salesperson(
        warehouse, build_sales_view(warehouse, slicers=slicers), m.net_revenue()
    )
    return with_contribution_share(totals, "net_revenue", "net_share")


def profit_comparison(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return each salesperson's profit, share of the total and count of sales excluded from profit."""
    warehouse = Warehouse(spark, data_dir)
    sales = build_sales_view(warehouse, "profit", slicers=slicers)
    totals = aggregate_by_salesperson(warehouse, sales, m.profit(), m.uncosted_count())
    return with_contribution_share(totals, "profit", "profit_share").select(
        "salesperson_id", "salesperson_name", "profit", "profit_share", "uncosted_count"
    )


def salesperson_performance(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return each salesperson's order count, revenue, profit and average order value."""
    warehouse = Warehouse(spark, data_dir)
    measures = m.order_count(), m.revenue(), m.net_revenue(), m.profit(), m.aov()
    return aggregate_by_salesperson(
        warehouse, build_sales_view(warehouse, "profit", slicers=slicers), *measures
    )


def salesperson_revenue_profit_ratio(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return each salesperson's margin and ratio of net revenue to profit."""
    warehouse = Warehouse(spark, data_dir)
    measures = m.profit(), m.costed_net(), m.revenue_profit_ratio(), m.margin()
    return aggregate_by_salesperson(
        warehouse, build_sales_view(warehouse, "profit", slicers=slicers), *measures
    )


def profit_leaderboard(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Rank all salespeople by profit. Ties share a rank and leave a gap, as in SQL ``RANK``."""
    warehouse = Warehouse(spark, data_dir)
    sales = build_sales_view(
        warehouse, "profit", slicers=slicers, where=isnotnull("salesperson_id")
    )
    return rank_descending(
        aggregate_by_salesperson(warehouse, sales, m.profit()), "profit", "profit_rank"
    )


def sales_kpi_table(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return all KPIs per salesperson, plus a grand total row."""
    warehouse = Warehouse(spark, data_dir)
    sales = with_order_count_columns(warehouse, "profit", slicers=slicers)
    order_count = preaggregated_order_count()
    totals = preaggregate_sales(
        sales, ["salesperson_id"], ["total_price", "net_revenue", "profit"]
    )
    # A rollup of empty input has no grand total row. A null row forces one without affecting any measure.
    rollup = (
        append_null_row(totals)
        .rollup("salesperson_id")
        .agg(
            grouping("salesperson_id").cast("boolean").alias("is_total"),
            order_count,
            m.revenue(),
            m.net_revenue(),
            m.aov(order_count),
            m.discount_pct(),
            m.discount_amount(),
            m.profit(),
        )
    )
    filtered = rollup.filter(col("is_total") | (col("order_count") > 0))
    reordered = filtered.select("is_total", *rollup.drop("is_total").columns)
    return with_member_name(warehouse, reordered, "salesperson_id")
