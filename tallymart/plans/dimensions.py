"""Loading the dimension tables from cleaned sales.

Each ``merge_`` function takes a stored dimension and sales, and returns the full dimension with
a ``load_action`` per member: ``inserted``, ``updated`` or ``kept``. Members are never deleted
or assigned new keys, the sales are never modified, and loads are idempotent.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, when

from tallymart.functions.dates import calendar_parts
from tallymart.functions.rows import all_of, is_grouped_by
from tallymart.operators.constraints import Unique, require
from tallymart.operators.joins import find_missing_keys, update_from
from tallymart.operators.ranking import get_latest_non_null, get_latest_per_key
from tallymart.operators.repairs import delete_where, drop_null_rows
from tallymart.operators.sequences import assign_surrogate_keys
from tallymart.operators.shaping import append_rows, retype_columns, with_constants
from tallymart.plans.cleaning import clean
from tallymart.plans.rules import resolve_load_rules
from tallymart.schemas import (
    PRIMARY_KEYS,
    SALE_DATE_COLUMNS,
    UNKNOWN,
    UNKNOWN_CUSTOMER,
    UNKNOWN_LOCATION,
    UNKNOWN_PRODUCT,
)
from tallymart.sources.scratch import materialize
from tallymart.sources.warehouse import Warehouse

ACTION_COLUMN = "load_action"
CUSTOMER_DETAILS = ("customer_id", "customer_name", "city", "state", "region")
PRODUCT_DETAILS = ("product_id", "product_name", "category", "sub_category")
SALESPERSON_DETAILS = ("salesperson_id", "salesperson_name")


def with_inserts(stored: DataFrame, inserts: DataFrame) -> DataFrame:
    """Union the stored rows, marked ``kept``, with the new rows, marked ``inserted``."""
    return append_rows(
        stored.withColumn(ACTION_COLUMN, lit("kept")),
        inserts.withColumn(ACTION_COLUMN, lit("inserted")),
    )


def merge_customers(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Insert new customers with their latest attributes, and upsert the unknown member.

    All anonymous sales share that member, so it must not hold any one customer's attributes.
    """
    is_unknown = col("customer_id") == UNKNOWN
    known = delete_where(stored, is_unknown)
    inserts = _find_new_members(
        known, delete_where(sales, is_unknown), CUSTOMER_DETAILS
    )
    return with_inserts(known, inserts).unionByName(
        _upsert_unknown_member(stored.filter(is_unknown))
    )


def merge_products(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Insert new products with their latest attributes, and set every price to the latest known."""
    members = with_inserts(stored, _find_new_members(stored, sales, PRODUCT_DETAILS))
    prices = get_latest_non_null(sales, "product_id", "unit_price", "order_date")
    prices = retype_columns(
        prices, {"unit_price": stored.schema["unit_price"].dataType}
    )
    merged = update_from(
        members,
        prices,
        ["product_id"],
        ["unit_price"],
        changed="repriced",
        one_to_one=True,
    )
    is_updated = col("repriced") & (col(ACTION_COLUMN) == "kept")
    action = when(is_updated, "updated").otherwise(col(ACTION_COLUMN))
    return merged.withColumn(ACTION_COLUMN, action).drop("repriced")


def merge_salespeople(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Insert new salespeople with their latest name."""
    return with_inserts(stored, _find_new_members(stored, sales, SALESPERSON_DETAILS))


def merge_dates(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Insert the order and delivery date pairs missing from the dimension."""
    return with_inserts(stored, build_new_date_rows(stored, sales))


def merge_product_placeholders(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Insert a placeholder with a null price for each sold product missing from the dimension."""
    missing_keys = find_missing_keys(
        drop_null_rows(sales, ["product_id"]), stored, ["product_id"]
    )
    return with_inserts(stored, with_constants(missing_keys, **UNKNOWN_PRODUCT))


def build_new_date_rows(
    stored: DataFrame, sales: DataFrame, batch_col: str | None = None
) -> DataFrame:
    """Build rows for new date pairs, continuing the stored surrogate keys in date order.

    If ``batch_col`` is given, each pair is assigned to the first batch that contains it and
    gets the same id as if the batches were loaded sequentially.
    """
    pairs = sales.select(*SALE_DATE_COLUMNS).distinct()
    order_by = list(SALE_DATE_COLUMNS)
    if batch_col:
        pairs = sales.groupBy(*SALE_DATE_COLUMNS).agg(F.min(batch_col).alias(batch_col))
        order_by = [batch_col, *order_by]
    new_pairs = pairs.join(
        stored.select(*SALE_DATE_COLUMNS), list(SALE_DATE_COLUMNS), "left_anti"
    )
    with_ids = assign_surrogate_keys(new_pairs, order_by, "date_id", stored)
    return with_ids.withColumns(calendar_parts("order_date"))


def build_new_location_rows(stored: DataFrame, fact: DataFrame) -> DataFrame:
    """Build placeholders with surrogate keys for the customers in ``fact`` that have no location."""
    missing_keys = find_missing_keys(
        drop_null_rows(fact, ["customer_id"]), stored, ["customer_id"]
    )
    with_ids = assign_surrogate_keys(
        missing_keys, ["customer_id"], "location_id", stored
    )
    return with_constants(with_ids, **UNKNOWN_LOCATION)


class DimensionLoad(NamedTuple):
    """A dimension's table name, merge function and required columns from the cleaned sales."""

    table: str
    merge: Callable[[DataFrame, DataFrame], DataFrame]
    sales_columns: Sequence[str]


CUSTOMERS = DimensionLoad(
    "dim_customers", merge_customers, (*CUSTOMER_DETAILS, "order_date")
)
PRODUCTS = DimensionLoad(
    "dim_products", merge_products, (*PRODUCT_DETAILS, "order_date", "unit_price")
)
SALESPEOPLE = DimensionLoad(
    "dim_salesperson", merge_salespeople, (*SALESPERSON_DETAILS, "order_date")
)
DATES = DimensionLoad("dim_dates", merge_dates, SALE_DATE_COLUMNS)
PRODUCT_PLACEHOLDERS = DimensionLoad(
    "dim_products", merge_product_placeholders, ("product_id",)
)


def extract_salespeople_and_dates(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extract the salesperson and date dimension inputs in one scan, without sorting the sales.

    Returns each salesperson id and name with its latest ``order_date``, and the distinct date pairs.
    """
    columns = (*SALESPERSON_DETAILS, *SALE_DATE_COLUMNS)
    is_pair = is_grouped_by(SALE_DATE_COLUMNS, columns).alias("is_pair")
    grouped = sales.groupingSets([SALESPERSON_DETAILS, SALE_DATE_COLUMNS], *columns)
    aggregated = materialize(
        grouped.agg(is_pair, F.max("order_date").alias("last_sale"))
    )
    salespeople = aggregated.filter(~col("is_pair")).withColumn(
        "order_date", col("last_sale")
    )
    return salespeople.select(*SALESPEOPLE.sales_columns), aggregated.filter(
        "is_pair"
    ).select(*SALE_DATE_COLUMNS)


def write_dimension(
    spec: DimensionLoad,
    stored: DataFrame,
    sales: DataFrame,
    target: Warehouse,
    label: str = "",
) -> DataFrame:
    """Write the merged dimension, validate key uniqueness, and return it with ``load_action``."""
    loaded = target.table(spec.table).replace(
        spec.merge(stored, sales), label, notes=[ACTION_COLUMN]
    )
    require(spec.table, loaded, [Unique(PRIMARY_KEYS[spec.table])])
    return loaded


def append_missing_locations(
    target: Warehouse, fact: DataFrame, label: str = ""
) -> DataFrame:
    """Append placeholder locations, validate that both keys are unique, and return the new rows."""
    locations = target.table("dim_locations")
    inserted = locations.append(build_new_location_rows(locations.read(), fact), label)
    require(
        locations.name,
        locations.read(),
        [Unique(["location_id"]), Unique(["customer_id"])],
    )
    return inserted


def load_dim_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new customers from the extract and return the dimension."""
    return _load_from_extract(CUSTOMERS, spark, data_dir, output_dir)


def load_dim_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new products and price updates from the extract and return the dimension."""
    return _load_from_extract(PRODUCTS, spark, data_dir, output_dir)


def load_dim_salesperson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new salespeople from the extract and return the dimension."""
    return _load_from_extract(SALESPEOPLE, spark, data_dir, output_dir)


def load_dim_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new date pairs from the extract and return the dimension."""
    return _load_from_extract(DATES, spark, data_dir, output_dir)


def backfill_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert placeholders for products found only in the extract, and return the dimension."""
    return _load_from_extract(PRODUCT_PLACEHOLDERS, spark, data_dir, output_dir)


def backfill_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert placeholders for customers with sales but no location, and return the new rows."""
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, output_dir)
    target.start_from(source, "dim_locations")
    return append_missing_locations(target, source["fact_sales"])


def _load_from_extract(
    spec: DimensionLoad, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, output_dir)
    rules = resolve_load_rules(source, target)
    sales = clean(
        rules.spell(source["raw_sales"]), spec.sales_columns, rules.duplicates
    )
    return write_dimension(spec, target.stored(spec.table, source), sales, target)


def _find_new_members(
    stored: DataFrame, sales: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each new member's latest sale. The first column must be the key."""
    key = columns[0]
    latest = get_latest_per_key(sales.select(*columns, "order_date"), key, "order_date")
    return latest.drop("order_date").join(stored.select(key), key, "left_anti")


def _upsert_unknown_member(stored_member: DataFrame) -> DataFrame:
    """Return the canonical unknown customer, with a ``load_action`` relative to the stored row."""
    expected = {
        name: lit(UNKNOWN_CUSTOMER.get(name)).cast("string")
        for name in stored_member.columns
    }
    is_unchanged = bool_and(
        all_of(col(name).eqNullSafe(value) for name, value in expected.items())
    )
    action = (
        when(is_unchanged, "kept").when(~is_unchanged, "updated").otherwise("inserted")
    )
    return stored_member.agg(action.alias(ACTION_COLUMN)).withColumns(expected)
