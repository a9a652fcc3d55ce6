"""Denormalized sales views over the star schema, used by the reports."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct

from tallymart.functions.money import DiscountUnit, sale_cost, sale_net
from tallymart.functions.rows import all_of
from tallymart.operators.joins import lookup_join
from tallymart.operators.shaping import retype_columns
from tallymart.operators.skew import Lookup, join_lookups, fits_broadcast
from tallymart.reports.slicers import NO_SLICERS, Slicers, slicer_conditions
from tallymart.schemas import (
    ATTRIBUTE_TABLES,
    FACT_SALES,
    PRIMARY_KEYS,
    NET_TOTAL,
    FOREIGN_KEYS,
    SCHEMAS,
    UNKNOWN,
)
from tallymart.sources.warehouse import Tables, Warehouse

# The attributes each lookup table provides: all of its non-key columns.
ATTRIBUTES = {name: SCHEMAS[name].names[1:] for name in ATTRIBUTE_TABLES}
ALL_ATTRIBUTES = tuple(column for columns in ATTRIBUTES.values() for column in columns)
PRODUCT_ATTRIBUTES = {
    *ATTRIBUTES["dim_products"],
    *ATTRIBUTES["product_costs"],
    "profit",
}
FLAT_SALES = "sales_flat"


def flat_sales_label(warehouse: Warehouse) -> str:
    """Return the version label for a flat sales table built from the current source tables."""
    return f"star-{warehouse.fingerprint('fact_sales', *ATTRIBUTES)}"


def current_flat_sales(
    tables: Tables, slicers: Slicers = NO_SLICERS
) -> DataFrame | None:
    """Read the flat sales table. Return None if it is missing or stale, or for published sales."""
    if slicers.published:
        return None
    if (
        not isinstance(tables, Warehouse)
        or not (flat_table := tables.table(FLAT_SALES)).exists()
    ):
        return None
    return (
        flat_table.read()
        if flat_table.history()[-1].label == flat_sales_label(tables)
        else None
    )


def attribute_lookups(
    tables: Tables, attributes: Iterable[str], **conditions: Column
) -> list[Lookup]:
    """Build only the lookups needed for the given attributes. ``profit`` requires ``unit_cost``.

    A condition on an attribute filters its lookup table, and an inner join drops unmatched sales.
    """
    requested = {
        "unit_cost" if name == "profit" else name for name in [*attributes, *conditions]
    }
    if unknown_attributes := requested.difference(ALL_ATTRIBUTES):
        raise ValueError(f"no such attributes: {sorted(unknown_attributes)}")
    lookups = []
    for name, columns in ATTRIBUTES.items():
        if selected_columns := [column for column in columns if column in requested]:
            table = tables[name].select(*PRIMARY_KEYS[name], *selected_columns)
            how = "left"
            if predicates := [
                conditions[column]
                for column in selected_columns
                if column in conditions
            ]:
                table = table.filter(all_of(predicates))
                how = "inner"
            lookups.append(Lookup(table, PRIMARY_KEYS[name], how))
    return lookups


def with_amounts(
    sales: DataFrame, discount_unit: DiscountUnit = "fraction"
) -> DataFrame:
    """Add ``net_revenue`` and, if there is a ``unit_cost`` column, ``profit``."""
    return _with_profit(sales.withColumn("net_revenue", sale_net(discount_unit)))


def build_sales_view(
    tables: Tables,
    *attributes: str,
    slicers: Slicers = NO_SLICERS,
    where: Column | None = None,
    during: Column | None = None,
    discount_unit: DiscountUnit = "fraction",
    if_stored: Sequence[str] = (),
) -> DataFrame:
    """Return the sales matching the slicers, with ``net_revenue`` and the requested attributes.

    An attribute is a dimension column, ``unit_cost`` or ``profit``. Sales with no matching
    dimension row are kept, with null attributes. ``where`` is an additional predicate on fact
    table columns, and ``during`` is a predicate on ``order_date``. The columns in ``if_stored``
    are included only when reading from the materialized flat sales table.
    """
    where = lit(True) if where is None else where
    conditions = slicer_conditions(slicers) | (
        {} if during is None else {"order_date": during}
    )
    # Loads write the fact table last, so opening it first ensures that its dimension rows are visible.
    fact = tables[slicers.sales_table]
    lookups = attribute_lookups(tables, attributes, **conditions)
    if (flat_sales := current_flat_sales(tables, slicers)) is None:
        sales = join_lookups(fact.filter(where), *lookups)
    else:
        attribute_columns = (
            column for lookup in lookups for column in lookup.table.columns[1:]
        )
        filtered = flat_sales.filter(all_of([where, *conditions.values()]))
        sales = filtered.select(*FACT_SALES.names, *attribute_columns, *if_stored)
    return with_amounts(sales, discount_unit)


def product_subtotals(
    tables: Tables,
    *attributes: str,
    by: Sequence[str] = (),
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Like :func:`build_sales_view`, but for additive measures; ``sales`` is each row's sale count.

    If the product tables are too large to broadcast, sales are pre-aggregated by product, the other
    attributes and the fact columns in ``by``, so only the subtotals are shuffled and joined.
    """
    lookups = attribute_lookups(tables, PRODUCT_ATTRIBUTES.intersection(attributes))
    can_broadcast = all(fits_broadcast(lookup.table) for lookup in lookups)
    if can_broadcast or current_flat_sales(tables, slicers) is not None:
        return build_sales_view(tables, *attributes, slicers=slicers).withColumn(
            "sales", lit(1)
        )

    other_attributes = [name for name in attributes if name not in PRODUCT_ATTRIBUTES]
    # Group sales with a null quantity or price separately so that their profit stays null.
    null_flags = struct(isnull("order_quantity"), isnull("total_price")).alias("gaps")
    aggregates = (
        F.sum(name).alias(name)
        for name in ("order_quantity", "total_price", "net_revenue")
    )
    subtotals = (
        build_sales_view(tables, *other_attributes, slicers=slicers)
        .groupBy("product_id", *other_attributes, *by, null_flags)
        .agg(count("*").alias("sales"), *aggregates)
    )
    for lookup in lookups:
        subtotals = subtotals.join(lookup.table, "product_id", "left")
    return _with_profit(subtotals.drop("gaps"))


def purchase_history(tables: Tables, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return the sales that have both a known customer and an ``order_date``."""
    return build_sales_view(
        tables, slicers=slicers, where=has_known_customer(), during=is_dated()
    )


def is_dated() -> Column:
    """Return whether a sale has an order date."""
    return isnotnull("order_date")


def has_known_customer() -> Column:
    """Return whether a sale has a known customer. Anonymous buyers all share one placeholder ID."""
    return col("customer_id") != UNKNOWN


def with_member_name(tables: Tables, aggregated: DataFrame, key: str) -> DataFrame:
    """Add a dimension member's name after its ID. Call after aggregating to keep names out of the shuffle."""
    name_column = key.removesuffix("_id") + "_name"
    columns = list(aggregated.columns)
    columns.insert(columns.index(key) + 1, name_column)
    return aggregated.join(
        tables[FOREIGN_KEYS[key]].select(key, name_column), key, "left"
    ).select(*columns)


def sales_view(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return each sale with all dimension attributes, net revenue and profit."""
    sales = build_sales_view(
        Warehouse(spark, data_dir), *ALL_ATTRIBUTES, slicers=slicers
    )
    return retype_columns(sales, {"net_revenue": NET_TOTAL, "profit": NET_TOTAL})


def fact_with_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales of products in ``dim_products`` with the latest unit price, which the fact table lacks."""
    warehouse = Warehouse(spark, data_dir)
    return lookup_join(
        warehouse["fact_sales"], warehouse["dim_products"], "product_id", ["unit_price"]
    )


def _with_profit(sales: DataFrame) -> DataFrame:
    if "unit_cost" not in sales.columns:
        return sales
    return sales.withColumn("profit", col("net_revenue") - sale_cost())
