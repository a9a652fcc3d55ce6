"""Repeat purchase prediction."""

import datetime
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    inline,
    lit,
    log1p,
    struct,
    when,
)

from tallymart.models.logistic import fit_log_odds, sigmoid
from tallymart.reports.view import purchase_history
from tallymart.sources.scratch import materialize
from tallymart.sources.warehouse import Warehouse

RECENT_MONTHS = 12


def predict_repeat_probabilities(
    sales: DataFrame, cutoff: datetime.date, months: int
) -> DataFrame:
    """Return each customer's purchase probability and outcome for the ``months`` from the cutoff.

    To avoid leakage, the model is fitted on the same season of the latest year whose outcome is
    known by the cutoff. Without enough history, it falls back to assuming that orders continue at
    their recent rate.
    """
    scoring_date = lit(cutoff)
    training_date = add_months(scoring_date, -12 * math.ceil(months / 12))
    snapshots = (_order_as_of(day, months) for day in (training_date, scoring_date))
    orders = sales.groupBy("customer_id", "order_id").agg(
        array(*snapshots).alias("views")
    )
    as_of = col("as_of")
    last_day = col("last_day")
    customers = materialize(
        orders.select("customer_id", inline("views"))
        .groupBy("customer_id", "as_of")
        .agg(
            count(last_day).alias("past_orders"),
            count_if(last_day >= add_months(as_of, -RECENT_MONTHS)).alias(
                "recent_orders"
            ),
            floor(datediff(as_of, F.max(last_day)) / 7).alias("idle_weeks"),
            bool_or("in_horizon").alias("bought_again"),
        )
        .filter(col("past_orders") > 0)
    )
    features = [log1p(name) for name in ("recent_orders", "past_orders", "idle_weeks")]
    log_odds = fit_log_odds(
        customers.filter(as_of < scoring_date), features, "bought_again"
    )
    poisson_fallback = 1 - exp(-(col("recent_orders") + 0.5) * months / RECENT_MONTHS)
    probability = poisson_fallback if log_odds is None else sigmoid(log_odds)
    return customers.filter(as_of == scoring_date).select(
        "customer_id",
        "recent_orders",
        "bought_again",
        probability.alias("repeat_probability"),
    )


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = datetime.date(2023, 7, 1),
    months: int = 6,
) -> DataFrame:
    """Predict how likely each customer known at the cutoff is to buy again within ``months``."""
    return predict_repeat_probabilities(
        purchase_history(Warehouse(spark, data_dir)), cutoff, months
    )


def _order_as_of(as_of: Column, months: int) -> Column:
    """Return an order's last sale date before ``as_of`` and whether it has one in the horizon."""
    date = col("order_date")
    return struct(
        as_of.alias("as_of"),
        F.max(when(date < as_of, date)).alias("last_day"),
        bool_or((date >= as_of) & (date < add_months(as_of, months))).alias(
            "in_horizon"
        ),
    )
