"""Per-sale monetary expressions. Amounts stay exact decimals; only ratios are doubles."""

from decimal import Decimal
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide

DiscountUnit = Literal["fraction", "percent", "amount"]


def discount_or_zero() -> Column:
    """Return the sale's discount, treating null as zero."""
    return coalesce("discount", lit(Decimal(0)))


def sale_net(discount_unit: DiscountUnit = "fraction") -> Column:
    """Return ``total_price`` after the discount, which is interpreted as a fraction by default."""
    total = col("total_price")
    discount = discount_or_zero()
    if discount_unit == "fraction":
        return total * (1 - discount)
    if discount_unit == "percent":
        return total * (1 - discount * Decimal("0.01"))
    if discount_unit == "amount":
        return total - discount
    raise ValueError(f"unknown discount unit {discount_unit!r}")


def sale_cost() -> Column:
    """Return the cost of goods sold, or null if the quantity or unit cost is null."""
    return col("order_quantity") * col("unit_cost")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
