"""Pre-load checks against the stored dimensions, run without loading any data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, min_by, struct

from tallymart.functions.rows import explode_records
from tallymart.operators.counts import find_join_fanout
from tallymart.operators.joins import (
    keys_not_in,
    find_missing_keys,
    find_unmatched_rows,
)
from tallymart.operators.ranking import get_latest_per_key
from tallymart.operators.shaping import union_all
from tallymart.operators.skew import Lookup, join_lookups
from tallymart.plans.cleaning import clean
from tallymart.plans.dimensions import (
    CUSTOMER_DETAILS,
    PRODUCT_DETAILS,
    SALESPERSON_DETAILS,
)
from tallymart.schemas import FOREIGN_KEYS, SALE_DATE_COLUMNS, SALE_KEY, UNKNOWN
from tallymart.sources.warehouse import Warehouse


def sales_without_date_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned sales whose order date is missing from the stored date dimension."""
    source = Warehouse(spark, data_dir)
    sales = clean(source["raw_sales"], [*SALE_KEY, "order_date"])
    return find_unmatched_rows(sales, source["dim_dates"], ["order_date"])


def date_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that would fan out in a join on order date, with their match counts."""
    source = Warehouse(spark, data_dir)
    sales = clean(source["raw_sales"], [*SALE_KEY, "order_date"])
    return find_join_fanout(sales, source["dim_dates"], ["order_date"], SALE_KEY)


def resolve_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each sale's date key both by order date and by (order date, delivery date)."""
    source = Warehouse(spark, data_dir)
    sales = clean(source["raw_sales"], [*SALE_KEY, *SALE_DATE_COLUMNS])
    dates = source["dim_dates"]
    by_order_date = dates.groupBy("order_date").agg(
        F.min("date_id").alias("date_id"),
        min_by("delivery_date", "date_id").alias("mapped_delivery_date"),
    )
    by_date_pair = dates.groupBy(*SALE_DATE_COLUMNS).agg(
        F.min("date_id").alias("pair_date_id")
    )
    joined = join_lookups(
        sales,
        Lookup(by_order_date, ["order_date"]),
        Lookup(by_date_pair, SALE_DATE_COLUMNS),
    )
    return joined.filter(isnotnull("date_id"))


def missing_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys missing from the customer, product and location dimensions.

    Customer and product keys come from the extract; location keys come from the fact table.
    """
    source = Warehouse(spark, data_dir)
    sales = clean(source["raw_sales"], ["customer_id", "product_id"])
    references = {
        "dim_customers": (sales, "customer_id"),
        "dim_products": (sales, "product_id"),
        "dim_locations": (source["fact_sales"], "customer_id"),
    }
    return union_all(
        find_missing_keys(df, source[name], [key]).select(
            lit(name).alias("table_name"), col(key).alias("key_value")
        )
        for name, (df, key) in references.items()
    )


def customers_not_in_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw customer IDs missing from the dimension, using SQL ``NOT IN`` semantics.

    A null ID could match any customer, so only IDs that are definitely missing are returned.
    """
    source = Warehouse(spark, data_dir)
    return keys_not_in(source["raw_sales"], source["dim_customers"], "customer_id")


def stale_member_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored dimension attributes that differ from those on the member's latest sale.

    Dimension loads are insert-only, so location, name and category changes appear nowhere else.
    """
    source = Warehouse(spark, data_dir)
    dimension_columns = *CUSTOMER_DETAILS, *PRODUCT_DETAILS, *SALESPERSON_DETAILS
    sales = clean(source["raw_sales"], [*dimension_columns, "order_date"])

    def find_stale_attributes(df: DataFrame, key: str, *columns: str) -> DataFrame:
        latest = get_latest_per_key(
            df.select(key, *columns, "order_date"), key, "order_date"
        )
        stored = source[FOREIGN_KEYS[key]].select(key, struct(*columns).alias("stored"))
        comparisons = explode_records(
            {
                "table_name": FOREIGN_KEYS[key],
                "key_value": col(key),
                "column_name": name,
                "stored_value": col("stored")[name],
                "latest_value": col(name),
                "last_sold": col("order_date"),
            }
            for name in columns
        )
        is_unchanged = col("stored_value").eqNullSafe(col("latest_value"))
        return latest.join(stored, key).select(comparisons).filter(~is_unchanged)

    return union_all(
        [
            find_stale_attributes(
                sales.filter(col("customer_id") != UNKNOWN), *CUSTOMER_DETAILS
            ),
            find_stale_attributes(sales, *PRODUCT_DETAILS),
            find_stale_attributes(sales, *SALESPERSON_DETAILS),
        ]
    )
