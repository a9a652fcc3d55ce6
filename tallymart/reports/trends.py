"""Sales trend reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    try_add,
    when,
    zeroifnull,
)

from tallymart.functions import measures as m
from tallymart.functions.dates import month_index, month_start
from tallymart.functions.money import ratio
from tallymart.operators.counts import with_contribution_share
from tallymart.operators.repairs import drop_null_rows
from tallymart.reports.slicers import NO_SLICERS, Slicers
from tallymart.reports.view import is_dated, product_subtotals, build_sales_view
from tallymart.schemas import GROSS_TOTAL
from tallymart.sources.scratch import materialize
from tallymart.sources.warehouse import Warehouse


def monthly_trend(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Aggregate order count, revenue and profit by year and month."""
    sales = build_sales_view(
        Warehouse(spark, data_dir), "year", "month", "profit", slicers=slicers
    )
    measures = m.order_count(), m.revenue(), m.net_revenue(), m.profit()
    return sales.groupBy("year", "month").agg(*measures)


def category_revenue_by_year(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Aggregate revenue by year and product category."""
    sales = product_subtotals(
        Warehouse(spark, data_dir), "year", "category", slicers=slicers
    )
    return sales.groupBy("year", "category").agg(m.revenue(), m.net_revenue())


def seasonal_sales(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Aggregate order count and net revenue by calendar quarter and month, across years."""
    sales = build_sales_view(
        Warehouse(spark, data_dir), "quarter", "month", slicers=slicers
    )
    monthly_totals = sales.groupBy("quarter", "month").agg(
        m.order_count(), m.net_revenue()
    )
    return with_contribution_share(monthly_totals, "net_revenue", "net_share")


def category_growth(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return monthly net revenue per category, with its YTD total and MoM and YoY growth."""
    warehouse = Warehouse(spark, data_dir)
    sales = build_sales_view(
        warehouse, "category", slicers=slicers.for_all_years(), during=is_dated()
    )
    monthly_totals = sales.groupBy("category", month_start("order_date")).agg(
        m.net_revenue()
    )
    category_window = Window.partitionBy("category").orderBy(month_index("month_start"))
    ytd_window = Window.partitionBy("category", F.year("month_start")).orderBy(
        "month_start"
    )

    def growth_rate(lag_months: int) -> Column:
        prior_revenue = F.max("net_revenue").over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        return ratio(col("net_revenue") - prior_revenue, prior_revenue)

    with_growth = monthly_totals.withColumns(
        {"month_growth": growth_rate(1), "year_growth": growth_rate(12)}
    )
    ytd_net = F.sum("net_revenue").over(ytd_window).alias("ytd_net")
    with_growth = with_growth.select(
        *monthly_totals.columns, ytd_net, "month_growth", "year_growth"
    )
    return with_growth.filter(slicers.selects_year(F.year("month_start")))


def revenue_bridge(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Decompose each category's year-over-year change in net revenue.

    Products sold in both years contribute a ``volume_effect`` (change in units at the prior year's
    price), a ``price_effect`` (the remaining change before discounts), an ``uncounted_effect``
    (change in sales with a null quantity, attributable to neither) and a ``discount_effect``.
    Together with ``new_products`` and ``dropped_products``, these reconcile ``previous_net`` to
    ``net_revenue``, so a year's rows sum to its total change. Only the first year with sales is omitted.
    """
    warehouse = Warehouse(spark, data_dir)
    has_price = isnotnull("total_price")
    sales = build_sales_view(
        warehouse, "year", slicers=slicers.for_all_years(), where=has_price
    )
    null_quantity_revenue = zeroifnull(
        F.sum(when(isnull("order_quantity"), col("total_price")))
    )
    measures = struct(
        zeroifnull(F.sum("order_quantity")).alias("units"),
        (F.sum("total_price") - null_quantity_revenue).alias("counted"),
        null_quantity_revenue.alias("uncounted"),
        m.revenue(),
        m.net_revenue(),
    )
    yearly_totals = materialize(
        drop_null_rows(sales, ["year"])
        .groupBy("product_id", "year")
        .agg(measures.alias("now"))
    )
    current = col("now")
    prior = col("before")
    year = col("year")
    next_year = try_add(year, lit(1)).alias("year")
    prior_year_totals = yearly_totals.select(
        "product_id", next_year, current.alias("before")
    )
    # Take the year range from unfiltered sales, so a slice that starts or ends within it is new or dropped.
    years = yearly_totals
    unfiltered = Slicers(published=slicers.published)
    if slicers.for_all_years() != unfiltered:
        years = build_sales_view(warehouse, "year", slicers=unfiltered, where=has_price)
    year_range = years.agg(
        struct(F.min(year).alias("first"), F.max(year).alias("last"))
    ).scalar()

    def yoy_change(name: str) -> Column:
        return current[name] - prior[name]

    def sum_or_zero(amount: Column, name: str) -> Column:
        return zeroifnull(F.sum(amount)).alias(name)

    unit_prices = (
        ratio(period["counted"], period["units"]) for period in (prior, current)
    )
    volume_effect = zeroifnull(yoy_change("units") * coalesce(*unit_prices))
    return (
        yearly_totals.join(prior_year_totals, ["product_id", "year"], "full")
        .filter(
            (year > year_range["first"])
            & (year <= year_range["last"])
            & slicers.selects_year(year)
        )
        .join(
            warehouse["dim_products"].select("product_id", "category"),
            "product_id",
            "left",
        )
        .groupBy("category", "year")
        .agg(
            sum_or_zero(prior["net_revenue"], "previous_net"),
            sum_or_zero(volume_effect, "volume_effect"),
            sum_or_zero(yoy_change("counted") - volume_effect, "price_effect"),
            sum_or_zero(yoy_change("uncounted").cast(GROSS_TOTAL), "uncounted_effect"),
            sum_or_zero(
                yoy_change("net_revenue") - yoy_change("revenue"), "discount_effect"
            ),
            sum_or_zero(when(prior.isNull(), current["net_revenue"]), "new_products"),
            sum_or_zero(
                when(current.isNull(), -prior["net_revenue"]), "dropped_products"
            ),
            sum_or_zero(current["net_revenue"], "net_revenue"),
        )
    )
