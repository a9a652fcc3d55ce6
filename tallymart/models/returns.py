"""Predict the probability that a sale is returned."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    struct,
    zeroifnull,
)

from tallymart.functions.money import discount_or_zero
from tallymart.functions.text import is_return
from tallymart.models.logistic import fit_log_odds, logit, sigmoid
from tallymart.operators.skew import Lookup, join_lookups
from tallymart.reports.view import build_sales_view
from tallymart.schemas import SALE_KEY
from tallymart.sources.scratch import materialize
from tallymart.sources.warehouse import Warehouse

# Pseudo-count of sales used to smooth each category's return rate towards the overall rate.
PRIOR_SALES = 10
# Prior variances of the product and region effects on the log-odds. A smaller variance
# means more shrinkage, so a group needs more sales before its data outweighs the prior.
EFFECT_VARIANCES = {"product_id": 0.1, "region_key": 0.02}


def predict_return_probabilities(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``return_probability`` to ``sales``, training on the ``returned`` label in ``history``.

    Fits a logistic regression on the category return rate and the discount, then estimates
    product and region effects from the residuals. Unseen products and regions have zero effect.
    """
    features = {
        "category_key": struct("category"),
        "region_key": struct("region"),
        "depth": least(F.abs(discount_or_zero()), lit(1)),
    }
    labelled = history.filter(isnotnull("returned")).withColumns(features)
    grouped = materialize(labelled.groupBy(*features, "product_id", "returned").count())
    sale_count = col("count")
    return_count = F.sum(sale_count * col("returned").cast("int"))

    total_returns, total_sales = grouped.agg(
        zeroifnull(return_count), zeroifnull(F.sum(sale_count))
    ).first()
    overall_rate = (total_returns + 1) / (total_sales + 2)
    smoothed_rate = (return_count + PRIOR_SALES * overall_rate) / (
        F.sum(sale_count) + PRIOR_SALES
    )
    category_rates = materialize(
        grouped.groupBy("category_key").agg(smoothed_rate.alias("rate"))
    )
    lookups = [Lookup(category_rates, ["category_key"])]

    train_df = join_lookups(grouped, *lookups)
    base_log_odds = logit(coalesce("rate", lit(overall_rate)))
    fitted = fit_log_odds(
        train_df, [base_log_odds, col("depth")], "returned", sale_count
    )
    log_odds = base_log_odds if fitted is None else fitted
    probability = sigmoid(log_odds)
    for key, variance in EFFECT_VARIANCES.items():
        effect = _estimate_group_effect(
            return_count, sale_count, probability, variance
        ).alias(f"shift_{key}")
        lookups.append(Lookup(materialize(train_df.groupBy(key).agg(effect)), [key]))
        log_odds += zeroifnull(f"shift_{key}")
    scored = join_lookups(sales.withColumns(features), *lookups)
    return scored.select(*sales.columns, sigmoid(log_odds).alias("return_probability"))


def predict_returns(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = datetime.date(2023, 1, 1),
) -> DataFrame:
    """Train on sales before the cutoff and return predictions and actual outcomes for the rest."""
    warehouse = Warehouse(spark, data_dir)
    before_cutoff = col("order_date") < cutoff

    def load_labelled_sales(period: Column) -> DataFrame:
        sales = build_sales_view(warehouse, "category", "region", during=period)
        return sales.withColumn("returned", is_return("return_status"))

    scored = predict_return_probabilities(
        load_labelled_sales(before_cutoff), load_labelled_sales(~before_cutoff)
    )
    return scored.select(*SALE_KEY, "returned", "return_probability")


def _estimate_group_effect(
    return_count: Column, sale_count: Column, probability: Column, variance: float
) -> Column:
    """Estimate a group's log-odds offset with one Newton step under a zero-mean normal prior."""
    residual = return_count - F.sum(sale_count * probability)
    return residual / (
        F.sum(sale_count * probability * (1 - probability)) + 1 / variance
    )
