"""Discount conversion models based on all offers shown, whether or not they led to a sale.

Sales data only captures purchase quantities. Offer data adds the shoppers who did not convert.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallymart.functions.money import discount_or_zero, ratio
from tallymart.models.demand import DISCOUNT_LEVELS, MIN_DEMAND, select_best_discount
from tallymart.operators.joins import with_group_aggregates
from tallymart.operators.shaping import union_all
from tallymart.reports.view import is_dated, build_sales_view
from tallymart.schemas import FACT_SALES
from tallymart.sources.scratch import materialize
from tallymart.sources.warehouse import Tables, Warehouse

# Sum of squared discount deviations at which the product and category estimates get equal
# weight: about 20,000 shoppers with a discount standard deviation of 12 percentage points.
PRIOR_EXPOSURE = 300


def aggregate_offer_outcomes(tables: Tables) -> DataFrame:
    """Aggregate ``shoppers``, ``sale_count`` and ``units`` by product and ``discount``.

    A sale counts only if it matches an offer on product, discount and date. Offers without a
    positive shopper count and discounts outside [0, 1) are ignored. Offers and sales are unioned
    and aggregated instead of joined, so hot products are pre-aggregated before the shuffle.
    """
    discount = (
        discount_or_zero().cast(FACT_SALES["discount"].dataType).alias("discount")
    )
    offers = tables["product_offers"].filter(
        (col("shoppers") > 0) & isnotnull("offer_date")
    )
    order_date = col("offer_date").alias("order_date")
    offers = offers.select("product_id", order_date, discount, "shoppers")
    units = greatest("order_quantity", lit(0)).alias("units")
    sales = build_sales_view(tables, during=is_dated()).select(
        "product_id", "order_date", discount, units
    )
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("shoppers", "sale_count", "units")
    ]
    return (
        union_all([offers, sales.withColumn("sale_count", lit(1))])
        .filter("product_id is not null and discount >= 0 and discount < 1")
        .groupBy("product_id", "order_date", "discount")
        .agg(*sums)
        .filter(col("shoppers") > 0)
        .groupBy("product_id", "discount")
        .agg(*sums)
    )


def offer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate and units per shopper by category and discount."""
    warehouse = Warehouse(spark, data_dir)
    outcomes = aggregate_offer_outcomes(warehouse).join(
        warehouse["dim_products"], "product_id", "left"
    )
    shoppers, sales, units = (
        F.sum(name) for name in ("shoppers", "sale_count", "units")
    )
    return outcomes.groupBy("category", "discount").agg(
        shoppers.alias("shoppers"),
        sales.alias("sale_count"),
        ratio(sales, shoppers).alias("conversion"),
        ratio(units, shoppers).alias("units_per_shopper"),
    )


def recommend_offer_discounts(
    spark: SparkSession, data_dir: str, levels: Sequence[Decimal] = DISCOUNT_LEVELS
) -> DataFrame:
    """Recommend the discount that maximises expected profit per shopper for each offered product.

    Units per shopper are regressed linearly on the discount, so ``demand_lift`` captures both
    conversion and purchase size, relative to the product's baseline demand. Estimates for products
    with few shoppers shrink towards their category's. Recommendations never exceed the category's
    maximum observed discount, and products with no sales, price or cost get no recommendation.
    """
    warehouse = Warehouse(spark, data_dir)
    discount = col("discount").cast("double")
    shoppers = F.sum("shoppers")
    units = F.sum("units")
    weighted_mean = F.sum(col("shoppers") * discount) / shoppers
    products = (
        aggregate_offer_outcomes(warehouse)
        .groupBy("product_id")
        .agg(
            shoppers.alias("shoppers"),
            (units / shoppers).alias("units_per_shopper"),
            weighted_mean.alias("mean_discount"),
            F.max("discount").alias("deepest"),
            (
                F.sum(col("shoppers") * discount**2) - shoppers * weighted_mean**2
            ).alias("exposure"),
            (F.sum(col("units") * discount) - units * weighted_mean).alias("response"),
        )
        .join(warehouse["dim_products"], "product_id", "left")
        .join(warehouse["product_costs"], "product_id", "left")
        .withColumn("peers", struct("category"))
    )
    base_rate = col("units_per_shopper")
    exposure = col("exposure")
    mean_discount = col("mean_discount")
    category_lift = zeroifnull(
        ratio(F.sum("response"), F.round(F.sum(base_rate * exposure), 6))
    )
    category_aggs = category_lift.alias("peer_lift"), F.max("deepest").alias(
        "deepest_tried"
    )
    weighted_prior = PRIOR_EXPOSURE * col("peer_lift")
    lift = (ratio(col("response"), base_rate) + weighted_prior) / (
        exposure + PRIOR_EXPOSURE
    )

    def estimate_profit(level: Column) -> Column:
        demand = greatest(
            1 + col("demand_lift") * (level - mean_discount), lit(MIN_DEMAND)
        )
        margin = col("unit_price") * (1 - level.cast("double")) - col("unit_cost")
        return when(base_rate > 0, base_rate * demand * margin)

    return (
        with_group_aggregates(materialize(products), ["peers"], *category_aggs)
        .withColumn("demand_lift", lift)
        .withColumn(
            "recommended_discount", select_best_discount(levels, estimate_profit)
        )
        .select(
            "product_id",
            "category",
            "shoppers",
            "units_per_shopper",
            "mean_discount",
            "demand_lift",
            "recommended_discount",
            estimate_profit(mean_discount).alias("current_profit"),
            estimate_profit(col("recommended_discount")).alias("expected_profit"),
        )
    )
