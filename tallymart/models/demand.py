"""Demand response to discounts, and profit-maximizing discount recommendations."""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    regr_sxx,
    regr_sxy,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallymart.functions import measures as m
from tallymart.functions.money import discount_or_zero, ratio
from tallymart.operators.joins import with_group_aggregates
from tallymart.reports.slicers import NO_SLICERS, Slicers
from tallymart.reports.view import build_sales_view
from tallymart.schemas import FACT_SALES, SCHEMAS
from tallymart.sources.scratch import materialize
from tallymart.sources.warehouse import Tables, Warehouse

DISCOUNT_LEVELS = tuple(Decimal(percent) / 100 for percent in range(0, 100, 5))
# The sum of squared discount deviations at which a product's own response gets the same weight
# as its category's: about 140 sales with a discount standard deviation of 13 percentage points.
PRIOR_VARIATION = 2.5
# Floor on demand as a fraction of its baseline, since the linear model would reach zero.
MIN_DEMAND = 0.05


def discount_quantity_response(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Fit a least-squares regression of units per sale on discount for each category.

    The fit is null if the discount is constant, and ``r_squared`` is null if units are constant.
    """
    tables = Warehouse(spark, data_dir)
    has_quantity = isnotnull("order_quantity")
    units = col("order_quantity")
    discount = discount_or_zero()
    discount_varies = F.min(discount) < F.max(discount)
    has_r_squared = discount_varies & (F.min(units) < F.max(units))
    return (
        build_sales_view(tables, "category", slicers=slicers, where=has_quantity)
        .groupBy("category")
        .agg(
            m.sale_count(),
            when(discount_varies, regr_slope(units, discount)).alias("slope"),
            when(discount_varies, regr_intercept(units, discount)).alias("intercept"),
            when(has_r_squared, regr_r2(units, discount)).alias("r_squared"),
        )
    )


def estimate_seasonal_demand(tables: Tables) -> DataFrame:
    """Estimate demand per product and quarter of the year, and attach unit price and cost.

    ``demand_lift`` is the relative gain in units per unit of discount: at 2, a discount ten points
    above ``usual_discount`` sells 20% more. For products with few sales, both are shrunk towards
    category estimates. Those use within-product variation, so that cheap products being discounted
    more often does not confound the response. Corrections and giveaways are excluded because they
    do not reflect demand.
    """
    units = col("order_quantity")
    discount = discount_or_zero()
    is_regular_sale = (units > 0) & (discount >= 0) & (discount < 1)
    list_price = F.sum("total_price") / F.sum(when(isnotnull("total_price"), units))
    quarterly_stats = (
        build_sales_view(tables, "quarter", where=is_regular_sale)
        .filter(isnotnull("quarter"))
        .groupBy("product_id", "quarter")
        .agg(
            m.sale_count(),
            list_price.cast(SCHEMAS["dim_products"]["unit_price"].dataType).alias(
                "sold_price"
            ),
            avg(units).alias("mean_units"),
            avg(discount.cast("double")).alias("mean_discount"),
            F.max(discount).alias("deepest"),
            regr_sxx(units, discount).alias("variation"),
            regr_sxy(units, discount).alias("covariation"),
        )
        .join(tables["dim_products"], "product_id", "left")
        .join(tables["product_costs"], "product_id", "left")
        .withColumn("unit_price", coalesce("unit_price", "sold_price"))
        .withColumn("peers", struct("category", "quarter"))
    )
    variation = col("variation")
    weighted_lift = col("covariation") / col("mean_units")
    weighted_discount = variation * col("mean_discount")
    with_peer_stats = with_group_aggregates(
        materialize(quarterly_stats),
        ["peers"],
        (F.sum(weighted_lift) / (F.sum(variation) + PRIOR_VARIATION / 10)).alias(
            "peer_lift"
        ),
        zeroifnull(ratio(F.sum(weighted_discount), F.sum(variation))).alias(
            "peer_discount"
        ),
        F.max("deepest").alias("deepest_tried"),
    )

    def shrink(weighted_value: Column, prior_col: str) -> Column:
        return (weighted_value + PRIOR_VARIATION * col(prior_col)) / (
            variation + PRIOR_VARIATION
        )

    lift = shrink(weighted_lift, "peer_lift")
    baseline = shrink(weighted_discount, "peer_discount")
    return with_peer_stats.withColumns(
        {"demand_lift": lift, "usual_discount": baseline}
    )


def select_best_discount(
    levels: Sequence[Decimal], profit_at: Callable[[Column], Column]
) -> Column:
    """Return the lowest profit-maximizing level up to ``deepest_tried``; null if profit is null."""
    candidates = array(
        *(lit(level).cast(FACT_SALES["discount"].dataType) for level in levels)
    )
    allowed = F.filter(candidates, lambda level: level <= col("deepest_tried"))
    outcomes = transform(
        allowed, lambda level: struct(-profit_at(level), level.alias("level"))
    )
    return when(
        profit_at(col("deepest_tried")).isNotNull(), array_min(outcomes)["level"]
    )


def recommend_discount_levels(
    spark: SparkSession, data_dir: str, levels: Sequence[Decimal] = DISCOUNT_LEVELS
) -> DataFrame:
    """Recommend the discount that maximizes expected profit per sale, by product and quarter.

    ``expected_profit`` is the modelled profit per sale at that level, and ``current_profit`` at
    the current mean discount. Recommendations never exceed the category's largest observed
    discount, ties go to the smaller discount, and products without a price or cost get null.
    """

    def demand_at(discount: Column) -> Column:
        response = 1 + col("demand_lift") * (discount - col("usual_discount"))
        return greatest(response, lit(MIN_DEMAND))

    def profit_at(discount: Column) -> Column:
        units = (
            col("mean_units") * demand_at(discount) / demand_at(col("mean_discount"))
        )
        return units * (
            col("unit_price") * (1 - discount.cast("double")) - col("unit_cost")
        )

    return (
        estimate_seasonal_demand(Warehouse(spark, data_dir))
        .withColumn("recommended_discount", select_best_discount(levels, profit_at))
        .select(
            "product_id",
            "quarter",
            "category",
            "sale_count",
            "unit_price",
            "unit_cost",
            "mean_discount",
            "demand_lift",
            "recommended_discount",
            profit_at(col("mean_discount")).alias("current_profit"),
            profit_at(col("recommended_discount")).alias("expected_profit"),
        )
    )
