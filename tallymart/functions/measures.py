"""Report measures, defined as named aggregates over the sales view.

Measures are valid at any grain and under any filter, because ratios are recomputed from
sums rather than averaged. Sums ignore nulls, so a sale with no cost contributes to revenue but
not to profit. Any other aggregate expression can be used alongside these.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    when,
)

from tallymart.functions.money import ratio, sale_cost
from tallymart.schemas import GROSS_TOTAL, NET_TOTAL


def net_sum(amount: Column | str) -> Column:
    """Return the exact sum of amounts with four decimal places."""
    return F.sum(amount).cast(NET_TOTAL)


def sale_count() -> Column:
    """Count sales rows."""
    return count("*").alias("sale_count")


def order_count() -> Column:
    """Count distinct orders, so an order with several products counts once."""
    return count_distinct("order_id").alias("order_count")


def revenue() -> Column:
    """Return gross revenue, before discounts."""
    return F.sum("total_price").cast(GROSS_TOTAL).alias("revenue")


def net_revenue() -> Column:
    """Return net revenue, after discounts."""
    return net_sum("net_revenue").alias("net_revenue")


def discount_amount() -> Column:
    """Return the total discount: gross revenue minus net revenue."""
    return (
        (F.sum("total_price") - F.sum("net_revenue"))
        .cast(NET_TOTAL)
        .alias("discount_amount")
    )


def discount_pct() -> Column:
    """Return discounts as a percentage of gross revenue (a revenue-weighted average)."""
    return (100 * ratio(discount_amount(), revenue())).alias("discount_pct")


def aov(orders: Column | None = None) -> Column:
    """Return average order value (net revenue per order). ``orders`` overrides the order count."""
    return ratio(net_revenue(), order_count() if orders is None else orders).alias(
        "aov"
    )


def profit() -> Column:
    """Return net revenue minus cost of goods sold, for sales with a known cost."""
    return net_sum("profit").alias("profit")


def profit_before_discount() -> Column:
    """Return gross revenue minus cost of goods sold, for sales with a known cost."""
    return net_sum(col("total_price") - sale_cost()).alias("profit_before_discount")


def costed_net() -> Column:
    """Return the net revenue of sales with a non-null profit, used as the margin denominator."""
    return net_sum(when(isnotnull("profit"), col("net_revenue"))).alias("costed_net")


def uncosted_count() -> Column:
    """Count sales with a null profit, which the profit measure excludes."""
    return count_if(isnull("profit")).alias("uncosted_count")


def margin() -> Column:
    """Return profit divided by net revenue, for sales with a non-null profit."""
    return ratio(profit(), costed_net()).alias("margin")


def revenue_profit_ratio() -> Column:
    """Return net revenue divided by profit, for sales with a non-null profit."""
    return ratio(costed_net(), profit()).alias("revenue_profit_ratio")


def _index_by_name(*measures: Callable[[], Column]) -> dict[str, Callable[[], Column]]:
    return {measure.__name__: measure for measure in measures}


REVENUE_MEASURES = _index_by_name(
    sale_count, order_count, revenue, net_revenue, discount_amount, discount_pct, aov
)
PROFIT_MEASURES = _index_by_name(
    profit,
    profit_before_discount,
    costed_net,
    uncosted_count,
    margin,
    revenue_profit_ratio,
)
MEASURES = REVENUE_MEASURES | PROFIT_MEASURES
